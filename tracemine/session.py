"""Session settings and the shared work folder."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

LOG = logging.getLogger(__name__)

# Settings every job of the library relies on: UTC session time (times are
# compared and printed as UTC instants) and adaptive execution, which turns
# joins against small derived tables into broadcast joins only after their
# real size is known.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tracemine",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on: UTC times, and JSON objects in which a
    field may occur twice."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and work tables.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Jobs that write tables or streaming
    checkpoints place them below this folder, which on a cluster is on
    shared storage that survives the loss of an executor.  When neither is
    set, a folder below the warehouse directory is registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        else:
            # Unset: use the session's warehouse folder (shared storage on a
            # cluster) and register it, so that DataFrame.checkpoint works too.
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            sc.setCheckpointDir(f"{warehouse}/_checkpoints")
            LOG.warning("no checkpoint folder configured; using %s/_checkpoints", warehouse)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tracemine/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, name: str) -> str:
    """A stable folder below the checkpoint root for a named table of ``job``.

    Used for tables that a rerun must find again (idempotent writes).
    """
    return f"{checkpoint_root(spark)}/tracemine/{job}/{name}"

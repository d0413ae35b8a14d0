"""The model store: one model document per (device, object view), last write wins.

Every write replaces a key's whole document; single edges are never
patched, because edges and end activities can disappear as data arrives.
The store is a versioned table partitioned by device.  Version N is the
previous version merged with batch N; a replayed batch N finds its version
committed and changes nothing, and replaying rows that are already in the
store leaves every key's winner as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.sinks.export import ISO_OPTIONS
from tracemine.sinks.tables import VersionedTable

STORE_KEY = ["device", "objectView"]
STORE_COLUMNS = ["device", "objectView", "write_id", "processedEvents", "startTime", "endTime",
                 "model", "written_at"]


def latest_per_key(writes: DataFrame) -> DataFrame:
    """The last write per (device, objectView) by (written_at, write_id); null devices are not stored."""
    order = F.struct("written_at", "write_id")
    return (writes.where(F.col("device").isNotNull())
            .groupBy(*STORE_KEY)
            .agg(F.max_by(F.struct(*[c for c in STORE_COLUMNS if c not in STORE_KEY]), order)
                 .alias("_w"))
            .select(*STORE_KEY, "_w.*"))


def upsert_latest_models(spark: SparkSession, store_root: str, batch: DataFrame,
                         batch_id: int) -> DataFrame:
    """Merge one batch of model writes into the store as version ``batch_id``; returns the store.

    Usable as a ``foreachBatch`` function (bind ``spark`` and
    ``store_root``).  The merge is a partial (map-side) aggregation per key,
    so a device with many writes is no heavier than many devices.
    """
    store = VersionedTable(spark, store_root)
    target = store.version(batch_id)
    if not target.committed():
        rows = batch.select(*STORE_COLUMNS)
        prev = store.latest_before(batch_id)
        if prev is not None:
            rows = rows.unionByName(_rows(store.version(prev).read()))
        # the folder names only sort the files: a device such as 007 would come back as a number
        target.write(latest_per_key(rows).withColumn("device_text", F.col("device")), partition_by=["device"])
    return read_store(spark, store_root, batch_id)


def read_store(spark: SparkSession, store_root: str, version: int | None = None) -> DataFrame:
    """The stored models as of ``version`` (default: the latest)."""
    store = VersionedTable(spark, store_root)
    v = store.latest() if version is None else version
    return _rows(store.version(v).read())


def _rows(stored: DataFrame) -> DataFrame:
    """Stored rows with the device as it was written."""
    return stored.drop("device").withColumnRenamed("device_text", "device").select(*STORE_COLUMNS)


def model_writes_from_nets(nets: DataFrame, version: int) -> DataFrame:
    """Store rows for heuristic-net documents produced by micro-batch ``version``.

    The key is the view and the device of its latest event; the model is the
    full document (ISO times, nulls kept).  ``write_id`` is the micro-batch, so
    later batches win.
    """
    body = F.to_json(F.struct("sourceNodes", "sinkNodes", "edges", "nodes"), ISO_OPTIONS)
    return nets.select("device", "objectView", F.lit(version).cast("long").alias("write_id"),
                       "processedEvents", "startTime", "endTime", body.alias("model"),
                       F.lit(None).cast("timestamp").alias("written_at"))

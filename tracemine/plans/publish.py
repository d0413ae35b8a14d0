"""Export and publishing jobs: JSON documents, the model store and the model topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracemine.plans import mining
from tracemine.session import job_dir, new_work_dir
from tracemine.sinks import export as E
from tracemine.sinks import store as S
from tracemine.sinks import topic as TP
from tracemine.sinks.tables import input_fingerprint
from tracemine.sources.tables import read_model_writes


def export_dfg_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view's directly-follows graph as one JSON document."""
    return E.json_documents(mining.directly_follows_graph(spark, tables_dir))


def export_net_full_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view's heuristic net as one full JSON document with ISO times."""
    return E.json_documents(mining.heuristic_net(spark, tables_dir))


def export_net_compact_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view's heuristic net in the compact form of the model topic."""
    return E.compact_json(mining.heuristic_net(spark, tables_dir))


def upsert_latest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the model writes to the model store (last write wins per device and view).

    The store lives below the checkpoint root under a digest of the input,
    so running the job again replays the same batch and changes nothing.
    """
    writes = read_model_writes(spark, tables_dir)
    root = job_dir(spark, "model_store", input_fingerprint(spark, writes))
    store = S.upsert_latest_models(spark, root, writes, batch_id=0)
    return store.select("device", "objectView", "write_id", "processedEvents", "startTime",
                        "endTime", "model")


def write_model_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every model write as a keyless JSON record; returns the published records."""
    folder = new_work_dir(spark, "model_topic")
    TP.publish_folder(TP.model_write_records(read_model_writes(spark, tables_dir)), folder)
    return spark.read.parquet(folder)

"""Ingestion jobs over a folder of source tables.

Each function takes ``(spark, tables_dir)``.  Message topics are read from a
table with the columns of Spark's Kafka source (``topic_records``); a live
deployment reads the same columns with ``spark.readStream.format("kafka")``
(see ``tracemine.streaming.sources``) and applies the same decoders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemine.operators import counts as C
from tracemine.operators import dfg as D
from tracemine.operators.log import envelope_rejections, filter_events as _filter_events
from tracemine.operators.log import flatten_events as _flatten
from tracemine.operators.sequence import small_checkpoint
from tracemine.session import job_dir
from tracemine.sinks.tables import CommittedTable, input_fingerprint
from tracemine.sources import changes as CH
from tracemine.sources import events_json as J
from tracemine.sources import tables as TB
from tracemine.streaming import sources as SS

# Parameters of the sample jobs: the event topic's start, the device of the
# exported files, and the device and cutoff of the filtered latency view.
TOPIC_START = "2026-03-02T00:00:00Z"
FILE_DEVICE = "gw-dock-01"
FILTER_DEVICE = "gw-hall2-03"
FILTER_UNTIL = "2026-03-16T00:00:00Z"

LOG = logging.getLogger(__name__)

LOG_TABLE_COLUMNS = ["object_view", "case_id", "event_id", "activity", "event_time", "device",
                     "source_partition", "source_offset", "rel_pos"]


def read_event_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes decoded from the event topic's records from the start timestamp on.

    Records that do not decode are written aside (below the checkpoint root,
    under a digest of the input) and counted in the log; ``topic_rejects``
    reads them back.
    """
    records = TB.read_topic_records(spark, tables_dir)
    rejects = CommittedTable(spark, job_dir(spark, "topic_rejects",
                                            input_fingerprint(spark, records, TOPIC_START)))
    selected = (records.where(F.col("topic") == F.lit("ocel-events"))
                .where(F.col("timestamp") >= F.lit(TOPIC_START).cast("timestamp")))
    if not rejects.committed():
        rejects.write(J.undecodable_records(selected))
        LOG.info("event topic: %d undecodable records set aside at %s",
                 rejects.read().count(), rejects.committed())
    return J.read_event_topic(records, "ocel-events", TOPIC_START)


def topic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The undecodable event-topic records set aside by ``read_event_topic``."""
    records = TB.read_topic_records(spark, tables_dir)
    return CommittedTable(spark, job_dir(spark, "topic_rejects",
                                         input_fingerprint(spark, records, TOPIC_START))).read()


def read_alarm_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device alarms decoded from the alarm topic, event time on alarmTime (5 s delay)."""
    return SS.alarms_from_records(TB.read_topic_records(spark, tables_dir), "device-alarms")


def read_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the exported event files, stamped with the files' device."""
    return J.decode_event_files(TB.read_event_file_table(spark, tables_dir), FILE_DEVICE)


def explode_event_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event of each line of JSON event arrays."""
    return J.explode_event_batches(TB.read_event_batches(spark, tables_dir))


def filter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages that count as new events."""
    return CH.filter_changes(TB.read_change_messages(spark, tables_dir))


def events_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events carried by the kept change messages, device from the collection."""
    return CH.events_from_changes(filter_changes(spark, tables_dir))


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of one device up to an inclusive event-time cutoff."""
    return _filter_events(TB.read_envelopes(spark, tables_dir), FILTER_DEVICE, FILTER_UNTIL)


def dfg_from_batches(batches: DataFrame) -> DataFrame:
    """Directly-follows graph per view from lines of JSON event arrays.

    Events are flattened with (batch_id, pos) as their source position, so
    case order is event time, then batch_id, pos and rel_pos.
    """
    events = J.explode_event_batches(batches, exact_attributes=False)
    order = ["event_time", "batch_id", "pos", "rel_pos"]
    log = _flatten(CH.as_envelopes(events, ["batch_id", "pos"]), position=("batch_id", "pos"),
                   with_attributes=False)
    counts = C.step_counts(C.case_steps(log, order=order), order=order)
    return D.directly_follows_graph(small_checkpoint(counts))


def batch_lines_dfg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directly-follows graph per view of the uploaded event batches."""
    return dfg_from_batches(TB.read_event_batches(spark, tables_dir))


def build_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate envelopes, set the unusable ones aside, and write the log.

    The log table is partitioned by object view; rejected envelopes and
    relationship entries go to a quarantine table with a reason.  Both live
    below the checkpoint root under a digest of the input files, so a rerun
    over the same input finds the committed tables and leaves them as they
    are.  Returns the log table's rows.
    """
    envelopes = TB.read_envelopes(spark, tables_dir)
    root = job_dir(spark, "event_log", input_fingerprint(spark, envelopes))
    quarantine = CommittedTable(spark, f"{root}/quarantine")
    quarantine.write(envelope_rejections(envelopes))
    log = CommittedTable(spark, f"{root}/log")
    # the view is also kept as a column: a folder name can't hold an empty one
    log.write(_flatten(envelopes, with_attributes=False).select(*LOG_TABLE_COLUMNS, F.col("object_view").alias("view")),
              partition_by=["object_view"])
    schema = T.StructType([
        T.StructField("case_id", T.StringType()), T.StructField("event_id", T.StringType()),
        T.StructField("activity", T.StringType()), T.StructField("event_time", T.TimestampType()),
        T.StructField("device", T.StringType()), T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()), T.StructField("rel_pos", T.IntegerType()),
        T.StructField("view", T.StringType()), T.StructField("object_view", T.StringType())])
    return log.read(schema).drop("object_view").withColumnRenamed("view", "object_view").select(*LOG_TABLE_COLUMNS)


def quarantined_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table written by ``build_event_log`` for the same input."""
    envelopes = TB.read_envelopes(spark, tables_dir)
    root = job_dir(spark, "event_log", input_fingerprint(spark, envelopes))
    return CommittedTable(spark, f"{root}/quarantine").read()


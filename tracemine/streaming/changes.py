"""The change feed of the event collections as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.functions.times import instant
from tracemine.operators.log import flatten_events
from tracemine.sinks.tables import file_system
from tracemine.sources import changes as CH
from tracemine.streaming.sources import CHANGE_TIME_DELAY

ARRIVAL = ["clusterTime", "_id", "rel_pos"]
LOG_DDL = ("object_view string, case_id string, event_id string, activity string, event_time timestamp, "
           "device string, clusterTime timestamp, _id string, rel_pos int")


def change_messages(stream: DataFrame) -> DataFrame:
    """Every delivered message with ns split, event time on the document's time (5 ms delay)."""
    doc_time = instant(F.try_variant_get(F.try_parse_json("fullDocument"), "$.time", "variant"))
    return (stream.select("_id", "operationType", "fullDocument",
                          F.col("ns.db").alias("db"), F.col("ns.coll").alias("coll"),
                          "clusterTime", doc_time.alias("_event_time"))
            .withWatermark("_event_time", CHANGE_TIME_DELAY))


def log_of_changes(messages: DataFrame) -> DataFrame:
    """Log rows of the inserts and updates in a batch of change messages (ns split or not)."""
    if "coll" not in messages.columns:
        messages = messages.select("*", F.col("ns.db").alias("db"), F.col("ns.coll").alias("coll"))
    kept = messages.where(F.col("operationType").isin(*CH.NEW_EVENT_OPERATIONS))
    events = CH.events_from_changes(kept, exact_attributes=False)
    return flatten_events(CH.as_envelopes(events, ["clusterTime", "_id"]),
                          position=("clusterTime", "_id"), with_attributes=False)


def start_log(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append the log rows of the message stream to a Parquet folder, each exactly once.

    However few messages a micro-batch may have, it costs little: what mines the log follows
    the folder (``read_log``) and takes the rows of many of them at once.
    """
    writer = (log_of_changes(messages).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """The stream of log rows that ``start_log`` writes to ``out``."""
    fs, folder = file_system(spark, out)
    fs.mkdirs(folder)
    return spark.readStream.schema(LOG_DDL).parquet(out)


def start_copy(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append the message stream to a Parquet folder, exactly once per delivered message."""
    writer = (messages.drop("_event_time").writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

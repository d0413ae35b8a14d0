"""Streaming sources: message topics, change feeds and file-backed feeds.

With a broker, ``kafka_records`` reads topic records with Spark's Kafka
source.  ``folder_stream`` reads a folder of Parquet files as a stream (new
files become new micro-batches, in the order they appear), which serves as
a file-backed topic or change feed where no broker or database is
available; both give DataFrames with the same columns, so the decoders of
``tracemine.sources`` apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemine.sources import events_json as J

EVENT_TIME_DELAY = "5 seconds"     # event topic and alarm topic
CHANGE_TIME_DELAY = "5 milliseconds"  # change feed
FILE_TIME_DELAY = "750 days"       # exported files


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: str,
                  starting_timestamp_ms: int | None = None) -> DataFrame:
    """Records of Kafka topics (key, value, topic, partition, offset, timestamp)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics))
    if starting_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    return reader.load()


def envelopes_from_records(records: DataFrame, topic: str = "ocel-events",
                           starting=None) -> DataFrame:
    """Decoded envelopes of a record stream, event time on document.time with a 5 s delay.

    Records that do not decode are left out; ``start_setting_aside`` keeps them.
    """
    decoded = J.read_event_topic(records, topic, starting)
    return (decoded.withColumn("_event_time", F.col("document.time"))
            .withWatermark("_event_time", EVENT_TIME_DELAY))


def start_setting_aside(records: DataFrame, folder: str, checkpoint: str,
                        topic: str = "ocel-events", starting=None, available_now: bool = True):
    """Start a query that keeps the records of ``topic`` that do not decode, as sent, in ``folder``.

    With the rows of ``envelopes_from_records`` these are all records of the topic, each once,
    also when the query is restarted from its checkpoint.
    """
    selected = records.where(F.col("topic") == F.lit(topic))
    if starting is not None:
        selected = selected.where(F.col("timestamp") >= F.lit(starting).cast("timestamp"))
    writer = (J.undecodable_records(selected).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(folder)


def alarms_from_records(records: DataFrame, topic: str = "device-alarms") -> DataFrame:
    """Decoded alarms, event time on alarmTime with a 5 s delay."""
    return J.read_alarm_topic(records, topic).withWatermark("alarmTime", EVENT_TIME_DELAY)


def mongodb_change_stream(spark: SparkSession, connection_uri: str, database: str,
                          collection: str) -> DataFrame:
    """Change messages of a MongoDB collection, with MongoDB's Spark connector.

    The connector must be on the classpath; its change-stream rows carry the
    same fields (``_id``, ``operationType``, ``fullDocument``, ``ns``,
    ``clusterTime``) that ``tracemine.streaming.changes`` reads.
    """
    return (spark.readStream.format("mongodb")
            .option("spark.mongodb.connection.uri", connection_uri)
            .option("spark.mongodb.database", database)
            .option("spark.mongodb.collection", collection)
            .option("spark.mongodb.change.stream.publish.full.document.only", "false")
            .load())

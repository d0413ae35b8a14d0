"""Read the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` from the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event envelopes (``ocel_envelopes``): document, device, stage times, offsets."""
    return read_table(spark, tables_dir, "ocel_envelopes")


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of the event and alarm topics (``topic_records``)."""
    return read_table(spark, tables_dir, "topic_records")


def read_change_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed messages of the event collections (``change_messages``)."""
    return read_table(spark, tables_dir, "change_messages")


def read_event_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each hold a JSON array of events (``event_batches``)."""
    return read_table(spark, tables_dir, "event_batches")


def read_event_file_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported event files as (file_name, content) rows (``event_files``)."""
    return read_table(spark, tables_dir, "event_files")


def read_model_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model documents as they were sent to the model store (``model_writes``)."""
    return read_table(spark, tables_dir, "model_writes")

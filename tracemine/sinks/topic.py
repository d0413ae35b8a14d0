"""Publishing model documents as keyless JSON records on a topic, at least once.

With a broker, ``publish_kafka`` writes the records with Spark's Kafka
sink.  ``publish_folder`` appends the same columns to a Parquet folder,
which serves as a file-backed topic where no broker is available; a
replayed micro-batch may append its records again (at-least-once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.sinks.export import compact_net, model_record_value


def model_write_records(writes: DataFrame) -> DataFrame:
    """One record per stored model write: (write_id, key=null, value=JSON text)."""
    return writes.select("write_id", F.lit(None).cast("binary").alias("key"),
                         model_record_value().alias("value"))


def net_records(net: DataFrame) -> DataFrame:
    """One record per heuristic net row in the compact form: (objectView, key=null, value)."""
    c = compact_net(net)
    return c.select("objectView", F.lit(None).cast("binary").alias("key"),
                    F.to_json(F.struct(*c.columns), {"ignoreNullFields": "false"}).alias("value"))


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append records (``key``, ``value``) to a Kafka topic."""
    (records.select("key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_folder(records: DataFrame, folder: str) -> None:
    """Append records to a file-backed topic folder."""
    records.write.mode("append").parquet(folder)

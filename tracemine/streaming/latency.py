"""Running stage-latency means over a stream of envelopes.

A global streaming aggregation (partial aggregation per micro-batch, one
state row) in complete mode; each micro-batch's result is committed as a
version and, optionally, printed.  No window and no late-row drop apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.operators.latency import LATENCY_COLUMNS, stage_latencies
from tracemine.sinks.tables import VersionedTable

MEANS = ["n_events"] + ["avg_" + c for c in LATENCY_COLUMNS]


def running_means(envelopes: DataFrame) -> DataFrame:
    """The streaming aggregate: count and mean of every stage latency."""
    return stage_latencies(envelopes).agg(
        F.count(F.lit(1)).alias("n_events"), *[F.avg(c).alias("avg_" + c) for c in LATENCY_COLUMNS])


def start(envelopes: DataFrame, root: str, checkpoint: str, console: bool = False,
          available_now: bool = True):
    """Start the query; ``console`` prints each update of the means."""
    spark = envelopes.sparkSession
    table = VersionedTable(spark, root)

    def body(batch: DataFrame, batch_id: int) -> None:
        target = table.version(batch_id)
        if not target.committed():
            target.write(batch.select(*MEANS))
        if console:
            batch.show(truncate=False)

    writer = (running_means(envelopes).writeStream.outputMode("complete").foreachBatch(body)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest(spark: SparkSession, root: str) -> DataFrame:
    table = VersionedTable(spark, root)
    return table.version(table.latest()).read()

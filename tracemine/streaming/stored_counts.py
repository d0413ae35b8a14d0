"""Step counts merged per micro-batch, and source batches folded into them.

The stored ``step_counts`` is a versioned table: version N is the previous
version plus the steps of micro-batch N, written once, so a replayed
micro-batch changes nothing and a restart continues from the last committed
version.  Cases themselves are continued by ``case_fold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.operators import counts as C
from tracemine.operators.log import flatten_events
from tracemine.schemas import CASE_ORDER
from tracemine.sinks.tables import VersionedTable
from tracemine.streaming.case_fold import follow_cases


def merge_step_counts(spark: SparkSession, root: str, steps: DataFrame, version: int,
                      order: Sequence[str], fresh: bool = True) -> DataFrame:
    """Version ``version`` of the stored step counts: the previous version plus these steps."""
    counts_t = VersionedTable(spark, f"{root}/step_counts")
    target = counts_t.version(version)
    if not target.committed():
        batch_counts = C.step_counts(steps, order=order) if fresh else None
        prev = counts_t.latest_before(version)
        parts = [p for p in [batch_counts,
                             counts_t.version(prev).read() if prev is not None else None]
                 if p is not None]
        merged = C.merge_counts(*parts) if len(parts) > 1 else parts[0]
        target.write(merged)
    return counts_t.version(version).read()


def latest_step_counts(spark: SparkSession, root: str) -> DataFrame:
    counts_t = VersionedTable(spark, f"{root}/step_counts")
    return counts_t.version(counts_t.latest()).read()


def start_offset_batches(envelopes: DataFrame, root: str, checkpoint: str,
                         rows_per_batch: int = 4096, available_now: bool = True):
    """Fold a stream of envelope source batches into stored step counts.

    Source batch b holds the envelopes with floor(source_offset /
    rows_per_batch) = b and must arrive within one micro-batch, which may
    hold several: each case takes them one after the other.  A source batch
    delivered again is recognised per case and adds nothing.  Step counts are
    versioned by micro-batch id, so a replayed micro-batch changes nothing either.
    """
    spark = envelopes.sparkSession
    log = (flatten_events(envelopes, with_attributes=False)
           .withColumn("_source_batch",
                       F.floor(F.col("source_offset") / F.lit(rows_per_batch)).cast("long")))

    def body(batch: DataFrame, batch_id: int) -> None:
        steps = follow_cases(spark, root, batch, batch_id, CASE_ORDER, "_source_batch")
        merge_step_counts(spark, root, steps, batch_id, CASE_ORDER)

    writer = (log.writeStream.outputMode("append").foreachBatch(body)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

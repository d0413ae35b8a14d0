"""Log rows released in event-time order by timers.

``reorder`` with the policy ``timer`` drops late rows and publishes the others.  Here they wait,
and each view has a timer, set for its earliest waiting row.  Once the watermark has passed it, the
timer goes off: the view's rows before the watermark are released in order, and the timer is set
anew.  Timers and waiting rows are tables with a version per micro-batch, so a micro-batch that is
run again releases the same rows, and a row costs no more than its share of a join and a sort.

The watermark here is at most that of ``reorder``: it follows the rows that were kept.  A row
that ``reorder`` keeps is never behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemine.sinks.tables import VersionedTable, publish_once, published
from tracemine.streaming.reorder import DELAY_US, KEPT_DDL, ORDER

#: Event time of a view that one task puts in order.
SLICE_US = 3600 * 1_000_000
ROW = ["object_view", *ORDER, "case_id", "event_id", "activity", "device"]


def _numbered(released: DataFrame, totals: VersionedTable, version: int, slice_us: int) -> DataFrame:
    """Released rows with ``pos``, their rank in the view over all micro-batches.

    All earlier micro-batches hold earlier rows only, so their number is added; within the
    micro-batch rows are ranked by slice, and the numbers of earlier slices are added.
    """
    released = released.withColumn("slice", F.floor(F.unix_micros("event_time") / slice_us))
    before = Window.partitionBy("object_view").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (released.groupBy("object_view", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("object_view", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    last = totals.latest_before(version)
    if last is not None:
        slices = (slices.join(totals.version(last).read(), "object_view", "left")
                  .withColumn("earlier", F.col("earlier") + F.coalesce("done", F.lit(0))).drop("done"))
    rank = F.row_number().over(Window.partitionBy("object_view", "slice").orderBy(*ORDER))
    return (released.withColumn("rank", rank).join(slices, ["object_view", "slice"])
            .withColumn("pos", F.col("rank") + F.col("earlier")).drop("slice", "rank", "earlier"))


def _set_timers(waiting: DataFrame, before: DataFrame | None) -> DataFrame:
    """One row per view: ``at_us``, the time of its earliest waiting row, and ``latest_us``, that of the latest row so far."""
    time = F.unix_micros("event_time")
    timers = waiting.groupBy("object_view").agg(F.min(time).alias("at_us"), F.max(time).alias("latest_us"))
    if before is not None:
        timers = (timers.unionByName(before.withColumn("at_us", F.lit(None).cast("long")))
                  .groupBy("object_view").agg(F.min("at_us").alias("at_us"), F.max("latest_us").alias("latest_us")))
    return timers


def start(spark: SparkSession, root: str, checkpoint: str, delay_us: int = DELAY_US, slice_us: int = SLICE_US,
          available_now: bool = True):
    """Start releasing the rows that ``reorder`` publishes below ``root``.

    ``reorder.read_output(spark, root, "released")`` has them, with ``pos``, their rank in the view.
    """
    kept = spark.readStream.schema(KEPT_DDL).parquet(published(f"{root}/waiting"))
    timers, held, out, totals = (VersionedTable(spark, f"{root}/{name}") for name in ("timers", "held", "released", "released_totals"))

    def body(batch: DataFrame, version: int) -> None:
        # streams run without adaptive execution: each small shuffle below would have all its partitions
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        waiting, last = batch.select(*ROW), held.latest_before(version)
        if last is not None:
            waiting = waiting.unionByName(held.version(last).read())
        last = timers.latest_before(version)
        timers.version(version).write(_set_timers(waiting, None if last is None else timers.version(last).read()))
        timer = timers.version(version).read()
        latest = timer.agg(F.max("latest_us")).first()[0]

        # a row that is still to come may be as early as the watermark, so rows at the watermark wait for it
        watermark = F.lit(latest).cast("long") - delay_us
        expired = F.broadcast(timer.where(F.col("at_us") < watermark).select("object_view"))
        due = waiting.join(expired, "object_view", "left_semi").where(F.unix_micros("event_time") < watermark)
        out.version(version).write(_numbered(due, totals, version, slice_us))
        # the row that closes the feed has no view
        held.version(version).write(waiting.where(F.col("object_view").isNotNull() & (F.unix_micros("event_time") >= watermark)))
        counts = out.version(version).read().groupBy("object_view").agg(F.max("pos").alias("done"))
        last = totals.latest_before(version)
        if last is not None:
            counts = counts.unionByName(totals.version(last).read()).groupBy("object_view").agg(F.max("done").alias("done"))
        totals.version(version).write(counts)

    writer = kept.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close(spark: SparkSession, root: str) -> None:
    """Let all waiting rows go when the query runs next, as the input has ended.

    Adds one row without a view, later than all others by more than the watermark's delay.
    """
    state = VersionedTable(spark, f"{root}/state")
    last = state.latest()
    if last is None:
        return
    final = state.version(last).read().select((F.col("max_time") + F.expr("INTERVAL 1 DAY")).alias("event_time"))
    row = spark.createDataFrame([], KEPT_DDL).unionByName(final, allowMissingColumns=True)
    publish_once(spark, row, f"{root}/waiting", last + 1)

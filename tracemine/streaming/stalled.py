"""Alerts on open orders that have had no event for a long time.

Released log rows (see ``reorder``) are followed per order.  An alert is issued while the order
stands still, and completed by the order's next event.  The watermark follows the start of the
released windows: whatever happened before it has been released, so an alert is never issued for
an order whose next event is only waiting to be put in order.

The last row of each order is a table with a version per micro-batch (see ``case_fold``).  Each
micro-batch continues the orders that have new rows, with joins and windows, and then looks for
open orders whose time has run out, so an order costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemine.operators.counts import CASE
from tracemine.sinks.tables import VersionedTable, publish_once, published
from tracemine.streaming.case_fold import KnownCases
from tracemine.streaming.reorder import DELAY_US, ORDER, RELEASED_DDL

#: Time without an event after which an order counts as stalled.
PATIENCE_US = 8 * 3600 * 1_000_000
#: Activities that close an order, in lower case.
CLOSING = ("delivered", "order cancelled")
ALERT_DDL = "case_id string, since_us long, activity string, device string, resumed_us long"
#: The last row that counts of an order, whether it closed the order, and whether an alert is out.
LAST = [*CASE, "time_us", "activity", "device", "closing", "alerted"]


def _trails(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """The rows of open orders up to the one that closes them, from the last known row on, with
    ``next_us``, the time of the order's next row."""
    rows = rows.withColumn("alerted", F.lit(False)).select(*LAST, *ORDER)
    if known is not None:
        known = known.join(rows.select(*CASE).distinct(), CASE, "left_semi")
        rows = (rows.join(known.where("closing"), CASE, "left_anti")
                .unionByName(known.where("NOT closing").select(*LAST), allowMissingColumns=True))
    in_turn = Window.partitionBy(*CASE).orderBy(F.col("source_offset").isNotNull(), *ORDER)
    closed = F.max("closing").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("closed", F.coalesce(closed, F.lit(False))).where("NOT closed")
            .withColumn("next_us", F.lead("time_us").over(in_turn)).select(*LAST, "next_us"))


def start(spark: SparkSession, released: str, out: str, checkpoint: str, patience_us: int = PATIENCE_US, available_now: bool = True):
    """Start alerts on a feed of released log rows; ``alerts`` reads what was written to ``out``."""
    clock, trails, found = (VersionedTable(spark, f"{out}/{name}") for name in ("clock", "trails", "alerts"))
    orders = KnownCases(spark, out)

    def body(batch: DataFrame, version: int) -> None:
        # streams run without adaptive execution: each small shuffle below would have all its partitions
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        earlier = clock.latest_before(version)
        starts = batch.select(F.unix_micros("window_start").alias("us"))  # all views move the watermark on
        if earlier is not None:
            starts = starts.unionByName(clock.version(earlier).read())
        clock.version(version).write(starts.agg(F.max("us").alias("us")))
        watermark = F.lit(clock.version(version).read().first()["us"]).cast("long") - DELAY_US

        known = orders.before(version)
        closing = F.coalesce(F.lower(F.trim("activity")).isin(*CLOSING), F.lit(False))
        rows = (batch.where(F.lower("object_view") == "order").withColumn("object_view", F.lit("order"))
                .withColumn("time_us", F.unix_micros("event_time")).withColumn("closing", closing))
        trails.version(version).write(_trails(rows, known))
        trail = trails.version(version).read()

        moved = trail.where("next_us IS NULL").select(*LAST, F.lit(True).alias("moved"))
        standing = moved.withColumn("alerted", F.lit(False))
        if known is not None:
            still = known.where("NOT closing AND NOT alerted").join(moved, CASE, "left_anti")
            standing = standing.unionByName(still.select(*LAST, F.lit(False).alias("moved")))
        overdue = ~F.col("closing") & (F.col("time_us") + patience_us < watermark)
        standing = standing.withColumn("alerted", F.coalesce(overdue, F.lit(False)))
        orders.note(standing.where("moved OR alerted").select(*CASE, F.lit(version).alias("version"), *LAST[2:]), version)

        resumed = trail.where(F.col("next_us") - F.col("time_us") > patience_us)
        stalled = orders.changed.version(version).read().where("alerted").withColumn("next_us", F.lit(None).cast("long"))
        columns = ["case_id", F.col("time_us").alias("since_us"), "activity", "device", F.col("next_us").alias("resumed_us")]
        found.version(version).write(resumed.select(*columns).unionByName(stalled.select(*columns)))

    writer = (spark.readStream.schema(RELEASED_DDL).parquet(published(released))
              .writeStream.foreachBatch(body).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close(spark: SparkSession, ordered: str, released: str) -> None:
    """Move the watermark on to its final value once ``reorder.finish`` has released all rows.

    ``ordered`` is the root of ``reorder``.  Adds one row without a view to the feed.
    """
    state = VersionedTable(spark, f"{ordered}/state")
    last = state.latest()
    if last is not None:
        final = state.version(last).read().select(F.col("max_time").alias("window_start"))
        publish_once(spark, spark.createDataFrame([], RELEASED_DDL).unionByName(final, allowMissingColumns=True), released, last + 2)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per alert: the order, since when, its last activity and device, and when it moved on."""
    found = VersionedTable(spark, f"{out}/alerts")
    rows = found.read() if found.versions() else spark.createDataFrame([], ALERT_DDL)
    return (rows.groupBy("case_id", "since_us", "activity", "device").agg(F.max("resumed_us").alias("resumed_us"))
            .select("case_id", F.timestamp_micros("since_us").alias("stalled_since"), "activity", "device",
                    F.timestamp_micros("resumed_us").alias("resumed_at")))

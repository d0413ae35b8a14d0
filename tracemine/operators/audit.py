"""Audits of arrival disorder: steps that run backwards and events behind the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators.log import flatten_events
from tracemine.operators.ordered import BUCKET_US, previous_max
from tracemine.operators.sequence import SPLIT_ROWS, sequence_steps

ARRIVAL = ["ingestionTime", "source_partition", "source_offset"]
WATERMARK_DELAY_US = 5 * 1_000_000


def order_violations(envelopes: DataFrame, split_rows: int | None = SPLIT_ROWS) -> DataFrame:
    """Log rows whose event time is earlier than that of the row arriving just before, per case.

    Arrival order within a case: ingestionTime, source_partition,
    source_offset, rel_pos; rows without ingestionTime are left out.  An
    unsorted streaming miner would see a negative gap at each such row.
    """
    log = flatten_events(envelopes.where(F.col("ingestionTime").isNotNull()),
                         with_attributes=False, carry=["ingestionTime"])
    steps = sequence_steps(
        log, ["object_view", "case_id"], ARRIVAL + ["rel_pos"],
        lags=[("prev_event_id", "event_id", 1), ("prev_activity", "activity", 1),
              ("prev_event_time", "event_time", 1)],
        step_col=None, split_rows=split_rows)
    return (steps.where(F.col("event_time") < F.col("prev_event_time"))
            .select("object_view", "case_id", "event_id", "activity", "event_time",
                    "prev_event_id", "prev_activity", "prev_event_time",
                    (F.unix_micros("prev_event_time") - F.unix_micros("event_time"))
                    .alias("back_us")))


def with_watermark_before(envelopes: DataFrame, delay_us: int = WATERMARK_DELAY_US,
                          width_us: int = BUCKET_US) -> DataFrame:
    """Envelopes read in arrival order, each with the watermark in force before it.

    The watermark before a row is the largest document time among all rows
    that arrived earlier, minus ``delay_us``; rows without ingestionTime are
    not read.
    """
    arrived = (envelopes.where(F.col("ingestionTime").isNotNull())
               .withColumn("event_time", F.col("document.time")))
    marked = previous_max(arrived, ARRIVAL, "event_time", width_us, name="_max_before")
    return marked.withColumn(
        "watermark", F.timestamp_micros(F.unix_micros("_max_before") - F.lit(delay_us))
    ).drop("_max_before")


def late_events(envelopes: DataFrame, delay_us: int = WATERMARK_DELAY_US,
                width_us: int = BUCKET_US) -> DataFrame:
    """Envelopes whose event time is strictly earlier than the watermark before them."""
    marked = with_watermark_before(envelopes, delay_us, width_us)
    return (marked.where(F.col("event_time") < F.col("watermark"))
            .select("source_partition", "source_offset",
                    F.col("document.id").alias("event_id"), "device", "event_time", "watermark",
                    (F.unix_micros("watermark") - F.unix_micros("event_time"))
                    .alias("lateness_us")))

"""Latency of the stages of the upstream event chain.

Each envelope carries the times at which it passed the stages of the chain
that produced it.  Stage latencies are differences of consecutive stage
times, each time first cut to whole milliseconds; the total spans ingestion
to sink (the upstream leg is reported on its own, not in the total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators.log import filter_events
from tracemine.operators.ordered import BUCKET_US, running_sums

# (output column, later stage time, earlier stage time)
STAGES = [
    ("upstream_ms", "ingestionTime", "sendTime"),
    ("scoping_ms", "scopeTime", "ingestionTime"),
    ("abstraction_ms", "abstractionTime", "scopeTime"),
    ("enrichment_ms", "enrichmentTime", "abstractionTime"),
    ("correlation_ms", "correlationTime", "enrichmentTime"),
    ("sink_ms", "sinkTime", "correlationTime"),
    ("total_ms", "sinkTime", "ingestionTime"),
]
LATENCY_COLUMNS = [name for name, _, _ in STAGES]
REQUIRED_TIMES = ["sendTime", "ingestionTime", "scopeTime", "abstractionTime",
                  "enrichmentTime", "correlationTime", "sinkTime"]
MEAN_COLUMNS = ["avg_" + name for name in LATENCY_COLUMNS]


def stage_latencies(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed milliseconds per stage for envelopes that carry all seven stage times."""
    complete = envelopes
    for c in REQUIRED_TIMES:
        complete = complete.where(F.col(c).isNotNull())
    return complete.select(
        "source_partition", "source_offset", "device",
        F.col("document.id").alias("event_id"), *keep,
        *[(F.unix_millis(later) - F.unix_millis(earlier)).alias(name)
          for name, later, earlier in STAGES])


def latency_summary(latencies: DataFrame) -> DataFrame:
    """One row: the number of envelopes and the mean of every stage latency."""
    return latencies.agg(F.count(F.lit(1)).alias("n_events"),
                         *[F.avg(c).alias("avg_" + c) for c in LATENCY_COLUMNS])


def running_latency(latencies: DataFrame, arrival: tuple[str, ...] = (
        "ingestionTime", "source_partition", "source_offset"),
                    width_us: int = BUCKET_US) -> DataFrame:
    """After each envelope in arrival order, the cumulative mean of every stage latency.

    ``latencies`` must carry the ``arrival`` columns (see ``stage_latencies``
    with ``keep``).
    """
    sums = running_sums(latencies, list(arrival), LATENCY_COLUMNS, width_us)
    return sums.select(F.col("_n").cast("long").alias("n_events"),
                       *[(F.col(f"_sum_{c}") / F.col("_n")).alias("avg_" + c)
                         for c in LATENCY_COLUMNS])


def device_latency_until(envelopes: DataFrame, device: str, until) -> DataFrame:
    """Stage latency means of one device's envelopes up to an event-time cutoff.

    Always one row; with no qualifying envelope the count is 0 and the means
    are null.
    """
    summary = latency_summary(stage_latencies(filter_events(envelopes, device, until)))
    return summary.select(F.lit(device).alias("device"), "n_events", *MEAN_COLUMNS)

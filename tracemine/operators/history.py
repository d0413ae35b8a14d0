"""The model as it stood at a series of cutoffs.

Case order sorts by event time first, so keeping the log rows before a
cutoff keeps a prefix of every case, and the steps of that prefix are the
full log's steps before the cutoff.  Step counts are therefore computed
once per period and added up for each cutoff, instead of mining the log
once per cutoff.  The output grows with cutoffs times model size, so
cutoffs should be coarse (days, not seconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators import counts as C
from tracemine.operators import heuristics as H


def counts_as_of(steps: DataFrame, first_cutoff, last_cutoff, every: str = "1 day",
                 view: str = "object_view") -> DataFrame:
    """Step counts keyed by (as_of, view) for cutoffs first_cutoff, +every, ..., last_cutoff.

    A step counts towards every cutoff strictly after its event time.
    """
    first = F.lit(first_cutoff).cast("timestamp")
    last = F.lit(last_cutoff).cast("timestamp")
    step = F.expr(f"INTERVAL {every}")
    # The first cutoff after the event: cutoffs are first + k * every.
    span = F.unix_micros(F.col("event_time")) - F.unix_micros(first)
    every_us = F.unix_micros(first + step) - F.unix_micros(first)
    k = F.when(span < 0, F.lit(0)).otherwise(F.floor(span / every_us) + 1)
    periods = (steps.withColumn("_period", F.timestamp_micros(F.unix_micros(first) + k * every_us))
               .where(F.col("_period") <= last))
    per_period = C.step_counts(periods, key=[view, "_period"])
    exploded = per_period.withColumn("as_of", F.explode(F.sequence("_period", last, step)))
    return C.merge_counts(exploded.drop("_period"), key=["as_of", view])


def model_history(steps: DataFrame, first_cutoff, last_cutoff, every: str = "1 day",
                  threshold: float = H.DEPENDENCY_THRESHOLD) -> DataFrame:
    """Net edges at each cutoff with frequency, dependency and the view's rows so far."""
    key = ["as_of", "object_view"]
    counts = counts_as_of(steps, first_cutoff, last_cutoff, every)
    edges = H.net_edges(counts, threshold, key)
    header = C.model_header(counts, key).select(*key, "processed_events")
    return (edges.join(header, key)
            .select("as_of", "object_view", "source", "target", "frequency", "dependency",
                    "processed_events"))

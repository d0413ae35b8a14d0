"""Running a user's discovery algorithm per object view, stamped with the view's header.

A miner is a function from a DataFrame of case steps (one row per log row
with ``prev_activity``, ``prev2_activity``, ``gap_us`` and ``step_no``) to a
DataFrame with an ``object_view`` column.  Each of its rows gets the header
of its view; views for which the miner returns nothing are left out.  Miners
are DataFrame functions, so they scale with the steps.  On a stream, any
function of the step counts can be passed as the ``model`` of
``tracemine.streaming.models``; ``tracemine.streaming.live_miner`` runs code
that looks at the events of a case one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators import counts as C

Miner = Callable[[DataFrame], DataFrame]


def run_miner(steps: DataFrame, counts: DataFrame, miner: Miner,
              view: str = "object_view") -> DataFrame:
    """The miner's rows, each after the model header of its view.

    The rows stay rows: a miner may return one per case, too many for a list per view.
    """
    header = C.model_header(counts, [view]).select(
        view, F.struct(F.col(view).alias("objectView"), F.col("start_time").alias("startTime"),
                       F.col("end_time").alias("endTime"),
                       F.col("processed_events").alias("processedEvents"), "device").alias("_header"))
    found = miner(steps)
    rest = [c for c in found.columns if c != view]
    return found.join(header, view).select("_header.*", *rest)


def rework_miner(steps: DataFrame) -> DataFrame:
    """Sample miner: per view and activity, steps that repeat the previous or second-previous activity."""
    repeat = ((F.col("activity") == F.col("prev_activity"))
              | (F.col("activity") == F.col("prev2_activity")))
    return (steps.where(repeat).groupBy("object_view", "activity")
            .agg(F.count(F.lit(1)).alias("repeats")))

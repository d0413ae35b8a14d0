"""Case steps, the step-count aggregate and the counts derived from it.

``case_steps`` gives every log row its two predecessors in case order and
the time since the previous one.  ``step_counts`` folds the steps once into
counts of (prev2, prev, activity) per view; it is small (bounded by the
activity vocabulary, not by the data) and every model is derived from it
with group-bys and joins, so the log itself is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemine.operators.sequence import SPLIT_ROWS, sequence_steps
from tracemine.schemas import CASE_ORDER

VIEW = ["object_view"]
CASE = ["object_view", "case_id"]


def case_steps(log: DataFrame, order: Sequence[str] = CASE_ORDER,
               case: Sequence[str] = CASE,
               split_rows: int | None = SPLIT_ROWS) -> DataFrame:
    """Each log row with ``step_no``, ``prev_activity``, ``prev2_activity`` and ``gap_us``.

    ``gap_us`` is the event time minus the previous row's event time in
    microseconds (null on a case's first step).  Rows keep their input
    columns.
    """
    steps = sequence_steps(
        log, case, order,
        lags=[("prev_activity", "activity", 1), ("prev2_activity", "activity", 2),
              ("_prev_time", "event_time", 1)],
        step_col="step_no", split_rows=split_rows)
    gap = F.unix_micros("event_time") - F.unix_micros("_prev_time")
    return steps.withColumn("gap_us", gap).drop("_prev_time")


def step_counts(steps: DataFrame, key: Sequence[str] = VIEW,
                order: Sequence[str] = CASE_ORDER) -> DataFrame:
    """Counts of (prev2_activity, prev_activity, activity) per model key.

    Nulls are values of their own: a null ``prev_activity`` marks a case
    start.  ``gap_us_sum`` is an exact ``decimal(38,0)`` sum; ``first_time``
    and ``last_time`` bound the event times.  ``last`` is the latest row in
    case order (its order columns and device), so that model headers can
    name the device of the latest event.
    """
    key = list(key)
    last = F.struct(*[F.col(c) for c in order], F.col("device"))
    return (steps.groupBy(*key, "prev2_activity", "prev_activity", "activity")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("gap_us").cast("decimal(38,0)")).alias("gap_us_sum"),
                 F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time"),
                 F.max(last).alias("last")))


def activity_counts(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Occurrences of each activity per key, repeats included."""
    return (counts.groupBy(*key, "activity")
            .agg(F.sum("n").cast("long").alias("occurrences")))


def pair_stats(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Directly-follows pairs with their frequency and summed gap."""
    return (counts.where(F.col("prev_activity").isNotNull())
            .groupBy(*key, F.col("prev_activity").alias("source"), F.col("activity").alias("target"))
            .agg(F.sum("n").cast("long").alias("frequency"),
                 F.sum("gap_us_sum").alias("gap_us_sum")))


def directly_follows(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """n(a, b): how often ``target`` directly follows ``source`` in a case, self-pairs included."""
    return pair_stats(counts, key).select(*key, "source", "target", "frequency")


def mean_duration_s(gap_us_sum, n):
    """Mean gap in seconds from an exact microsecond sum, divided once."""
    return F.col(gap_us_sum).cast("double") / (F.col(n).cast("double") * F.lit(1e6))


def transition_durations(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Mean time from ``source`` to the ``target`` that directly follows it."""
    return pair_stats(counts, key).select(
        *key, "source", "target", F.col("frequency").alias("n"),
        mean_duration_s("gap_us_sum", "frequency").alias("mean_duration_s"))


def start_activities(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """How many cases start with each activity."""
    return (counts.where(F.col("prev_activity").isNull())
            .groupBy(*key, "activity").agg(F.sum("n").cast("long").alias("n_cases")))


def end_activities(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """How many cases currently end with each activity, open cases included.

    Every row but a case's last has exactly one successor, so the cases
    ending in ``a`` are occurrences(a) minus the pairs leaving ``a``.
    """
    key = list(key)
    out = (pair_stats(counts, key).groupBy(*key, F.col("source").alias("activity"))
           .agg(F.sum("frequency").alias("_out")))
    return (activity_counts(counts, key).join(out, key + ["activity"], "left")
            .select(*key, "activity",
                    (F.col("occurrences") - F.coalesce(F.col("_out"), F.lit(0)))
                    .cast("long").alias("n_cases"))
            .where(F.col("n_cases") > 0))


def triple_follows(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Runs of three consecutive activities; all three positions are compared."""
    return (counts.where(F.col("prev2_activity").isNotNull())
            .groupBy(*key, F.col("prev2_activity").alias("first"),
                     F.col("prev_activity").alias("middle"), F.col("activity").alias("last"))
            .agg(F.sum("n").cast("long").alias("frequency")))


def return_patterns(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """m(a, b): occurrences of the short loop a, b, a with a different from b."""
    return (triple_follows(counts, key)
            .where((F.col("first") == F.col("last")) & (F.col("first") != F.col("middle")))
            .select(*key, F.col("first").alias("a"), F.col("middle").alias("b"),
                    F.col("frequency").alias("m")))


def model_header(counts: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """First and latest event time, number of log rows and the latest row's device."""
    return (counts.groupBy(*key)
            .agg(F.min("first_time").alias("start_time"),
                 F.max("last_time").alias("end_time"),
                 F.sum("n").cast("long").alias("processed_events"),
                 F.max("last").alias("_last"))
            .select(*key, "start_time", "end_time", "processed_events",
                    F.col("_last.device").alias("device")))


def case_summary(steps: DataFrame, case: Sequence[str] = CASE) -> DataFrame:
    """Per case: event count, first time, and the last row's time, activity, predecessor, device.

    A plain aggregation with partial (map-side) aggregation, so one very
    long case costs no more than many short ones.  The last row is the one
    with the highest ``step_no``, which also orders exact repeats.
    """
    last = F.struct(F.col("step_no"), F.col("event_time"), F.col("activity"),
                    F.col("prev_activity"), F.col("device"))
    return (steps.groupBy(*case)
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.min("event_time").alias("first_time"),
                 F.max(last).alias("_last"))
            .select(*case, "n_events", "first_time",
                    F.col("_last.event_time").alias("last_time"),
                    F.col("_last.activity").alias("last_activity"),
                    F.col("_last.prev_activity").alias("prev_activity"),
                    F.col("_last.device").alias("last_device")))


def merge_counts(*tables: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Merge step-count tables of disjoint inputs by sum, min and max."""
    key = list(key)
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return (union.groupBy(*key, "prev2_activity", "prev_activity", "activity")
            .agg(F.sum("n").cast("long").alias("n"),
                 F.sum("gap_us_sum").cast("decimal(38,0)").alias("gap_us_sum"),
                 F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time"),
                 F.max("last").alias("last")))


def step_rank(df: DataFrame, partition: Sequence[str], order: Sequence[str],
              name: str = "pos") -> DataFrame:
    """A 1-based rank column by ``order`` within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))

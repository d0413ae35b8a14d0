"""Forecast of a case's next activity from the last two activities of its path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight, in observations, of what a shorter path says against counts for the longer one.
PRIOR = 10.0


def _likeliest(chances: DataFrame, *key: str) -> DataFrame:
    """Per key the activity with the highest ``chance``, the first by code point of several."""
    return chances.groupBy(*key).agg(F.min_by(F.struct("next_activity", "chance"), F.struct(-F.col("chance"), "next_activity")).alias("guess"))


def next_activities(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Learn forecasts from the step counts of past cases.

    Returns three tables, all bounded by the activity vocabulary, with the ``guess`` (activity
    and chance) per view, previous activity and activity; per view and activity; and per view.
    The chances after a longer path lean on those after its last activity, and these on the
    activity's share of the view, the more so the fewer cases went that way.
    """
    total = F.sum("n")
    shares = counts.groupBy("object_view", F.col("activity").alias("next_activity")).agg(total.alias("n"))
    views = counts.groupBy("object_view").agg(total.alias("all_n"))
    shares = shares.join(views, "object_view").select("object_view", "next_activity", (F.col("n") / F.col("all_n")).alias("chance"))

    after = counts.where("prev_activity is not null").groupBy(
        "object_view", F.col("prev2_activity").alias("before"), F.col("prev_activity").alias("now"), F.col("activity").alias("next_activity")
    ).agg(total.alias("n"))
    one = after.groupBy("object_view", "now", "next_activity").agg(total.alias("n"))
    one = (one.join(after.groupBy("object_view", "now").agg(total.alias("all_n")), ["object_view", "now"])
           .join(shares, ["object_view", "next_activity"])
           .select("object_view", "now", "next_activity", ((F.col("n") + PRIOR * F.col("chance")) / (F.col("all_n") + PRIOR)).alias("chance")))

    paths = after.groupBy("object_view", "before", "now").agg(total.alias("all_n"))
    a, b = paths.join(one, ["object_view", "now"]).alias("a"), after.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("object_view", "before", "now", "next_activity")]
    two = a.join(b, same, "left").select(
        "a.object_view", "a.before", "a.now", "a.next_activity",
        ((F.coalesce("b.n", F.lit(0)) + PRIOR * F.col("a.chance")) / (F.col("a.all_n") + PRIOR)).alias("chance"))
    return _likeliest(two, "object_view", "before", "now"), _likeliest(one, "object_view", "now"), _likeliest(shares, "object_view")


def forecast(steps: DataFrame, learnt: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Each case step with the activity that is likeliest to follow and its probability.

    A path that was never gone on from is judged by its last activity, and that by its view; both
    columns are null in views that nothing was learnt about.
    """
    two, one, view = (table.withColumnRenamed("guess", name) for table, name in zip(learnt, ("two", "one", "view")))
    s = steps.alias("s")
    joined = (s.join(two.alias("t"), (F.col("s.object_view") == F.col("t.object_view")) & (F.col("s.activity") == F.col("t.now"))
                     & F.col("s.prev_activity").eqNullSafe(F.col("t.before")), "left")
              .join(one.alias("o"), (F.col("s.object_view") == F.col("o.object_view")) & (F.col("s.activity") == F.col("o.now")), "left")
              .join(view.alias("v"), F.col("s.object_view") == F.col("v.object_view"), "left"))
    return joined.select("s.*", F.coalesce("two", "one", "view").alias("guess")).select(
        *steps.columns, "guess.next_activity", F.col("guess.chance").alias("probability"))

"""The directly-follows graph per view as one nested document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators import counts as C


def _count_map(df: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
    return (df.groupBy(*key)
            .agg(F.map_from_entries(F.sort_array(F.collect_list(
                F.struct(F.col("activity"), F.col(value).cast("long"))))).alias(name)))


def directly_follows_graph(counts: DataFrame, compat: bool = False,
                           view: str = "object_view") -> DataFrame:
    """Header, every directly-follows pair, start and end counts per view.

    ``directlyFollows`` is sorted by (source, target); maps and lists are
    never null.  With ``compat`` each end count is one lower (activities with a
    true count of 1 stay, at 0), for comparison with models that count that way.
    """
    key = [view]
    pairs = (C.directly_follows(counts, key).groupBy(*key)
             .agg(F.sort_array(F.collect_list(F.struct("source", "target", "frequency")))
                  .alias("directlyFollows")))
    ends = C.end_activities(counts, key)
    if compat:
        ends = ends.withColumn("n_cases", F.col("n_cases") - 1)
    starts = _count_map(C.start_activities(counts, key), key, "n_cases", "startActivities")
    ends = _count_map(ends, key, "n_cases", "endActivities")
    header = C.model_header(counts, key)
    empty_map = F.create_map().cast("map<string,bigint>")
    return (header.join(pairs, key, "left").join(starts, key, "left").join(ends, key, "left")
            .select(F.col(view).alias("objectView"),
                    F.col("start_time").alias("startTime"), F.col("end_time").alias("endTime"),
                    F.col("processed_events").alias("processedEvents"), "device",
                    F.coalesce("directlyFollows",
                               F.array().cast("array<struct<source:string,target:string,"
                                              "frequency:bigint>>")).alias("directlyFollows"),
                    F.coalesce("startActivities", empty_map).alias("startActivities"),
                    F.coalesce("endActivities", empty_map).alias("endActivities")))

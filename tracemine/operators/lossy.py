"""Frequent items per view with a stated undercount (the lossy-counting guarantee).

For error bound e and N items of a view, every reported item carries
``count <= f <= count + error`` with ``0 <= error <= e*N``; every item with
true frequency f > e*N is reported and no unreported item exceeds e*N.

Counts here are exact (error 0): a partial, map-side aggregation already
keeps each task's memory bounded by spilling, and exact counts meet the
guarantee with the tightest possible error.  Only items above e*N are
reported, so the output per view holds at most 1/e rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemine.operators.ordered import running_sums

ERROR_BOUND = 0.001


def frequent_items(items: DataFrame, view: str, item_cols: Sequence[str],
                   error_bound: float = ERROR_BOUND,
                   weight: str | None = None) -> DataFrame:
    """Items whose frequency within their view exceeds ``error_bound`` times the view's N.

    ``items`` has one row per occurrence, or per group of occurrences when
    ``weight`` names a count column.
    """
    w = F.col(weight) if weight else F.lit(1)
    counts = items.groupBy(view, *item_cols).agg(F.sum(w).cast("long").alias("count"))
    # N per view is a one-row-per-view aggregate, joined back (broadcast when
    # small); a window per view would put all of a view's items on one task.
    totals = counts.groupBy(view).agg(F.sum("count").alias("_n"))
    return (counts.join(totals, view)
            .where(F.col("count") > F.col("_n") * F.lit(error_bound))
            .select(view, *item_cols, "count", F.lit(0).cast("long").alias("error")))


# Buckets per chunk of the per-item fold (bounds the rows one window task sorts).
FOLD_CHUNK = 100_000


def evicting_counts(items: DataFrame, view: str, item_cols: Sequence[str],
                    order: Sequence[str], error_bound: float = ERROR_BOUND,
                    chunk: int = FOLD_CHUNK) -> DataFrame:
    """Lossy counting (Manku and Motwani, 2002) of items per view, computed in parallel.

    The stream of a view is its rows in ``order`` (the first column a
    timestamp).  Buckets hold w = ceil(1/e) rows; an entry is created with
    error b - 1 in bucket b and dropped at a bucket's end when count + error
    is at most b.  The result is the set of entries left after the last row,
    with their (count, error); the same guarantee as ``frequent_items``
    holds, with errors up to e*N.

    Instead of one sequential pass: each item's counts per bucket are folded
    with prefix sums and prefix minima (an entry restarts in bucket b exactly
    when the rows counted before b, minus b, reach a new minimum), computed
    per chunk of buckets and stitched with a small per-chunk table, so no
    item, however frequent, is folded on one task.
    """
    keys = [view] + list(item_cols)
    width = math.ceil(1 / error_bound)
    positioned = running_sums(items.select(view, *item_cols, *order), order, [],
                              partition=[view])
    per_bucket = (positioned
                  .withColumn("_b", (F.floor((F.col("_n") - 1) / F.lit(width)) + 1).cast("long"))
                  .groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
                  .withColumn("_ch", F.floor(F.col("_b") / F.lit(chunk)).cast("long")))
    w_in = Window.partitionBy(*keys, "_ch").orderBy("_b")
    before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    local = per_bucket.select(
        "*", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_in_prev"))
    local = local.select("*", (F.col("_in_prev") - F.col("_b")).alias("_lg"))
    local = local.select("*", F.min("_lg").over(before).alias("_in_min"))

    chunks = local.groupBy(*keys, "_ch").agg(F.sum("_c").alias("_tc"),
                                             F.min("_lg").alias("_tmin"))
    w_ch = Window.partitionBy(*keys).orderBy("_ch").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("*", F.coalesce(F.sum("_tc").over(w_ch), F.lit(0)).alias("_off"))
    chunks = chunks.select(*keys, "_ch", "_off",
                           F.min(F.col("_off") + F.col("_tmin")).over(w_ch).alias("_ch_min"))

    rows = local.join(chunks, keys + ["_ch"])
    s_prev = F.col("_off") + F.col("_in_prev")
    prev_min = F.least(F.col("_ch_min"), F.col("_off") + F.col("_in_min"))
    restart = prev_min.isNull() | ((F.col("_off") + F.col("_lg")) <= prev_min)
    per_item = (rows.groupBy(*keys)
                .agg(F.sum("_c").alias("_total"),
                     F.max(F.when(restart, F.struct(F.col("_b"), s_prev.alias("_s"))))
                     .alias("_r")))
    totals = positioned.groupBy(view).agg(F.max("_n").alias("_n"))
    last_full = F.floor(F.col("_n") / F.lit(width))
    count = F.col("_total") - F.col("_r._s")
    error = F.col("_r._b") - 1
    return (per_item.join(totals, view)
            .where(count + error > last_full)
            .select(*keys, count.cast("long").alias("count"), error.cast("long").alias("error")))

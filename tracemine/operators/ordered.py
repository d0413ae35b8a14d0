"""Running aggregates over one global order, computed in parallel.

A running sum or maximum over all rows in arrival order would need a single
window over the whole table, i.e. one task.  Here the order is cut into
time buckets of its first (timestamp) column, busy buckets into finer
slices: each piece runs its own window, and a small table of per-piece
totals (bounded by the time span over the bucket width, plus N over
BUCKET_ROWS) supplies what all earlier pieces contributed.  That table is
joined back by broadcast; the running total over it is the only
unpartitioned window, and it runs over that small table, not over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Coarse time buckets of a global order (one hour, in microseconds); a bucket
# holding more than BUCKET_ROWS rows is cut into that many finer sub-buckets.
BUCKET_US = 3600 * 1_000_000
BUCKET_ROWS = 2_000_000


def _with_buckets(df: DataFrame, ts: str, width_us: int, max_rows: int,
                  partition: Sequence[str] = ()) -> DataFrame:
    """Add ``_bucket`` and ``_sub``: the coarse time bucket and its adaptive sub-bucket.

    Rows per coarse bucket are counted first (a table with one row per
    bucket, bounded by the time span over the bucket width, so it may be
    broadcast); a bucket above ``max_rows`` is cut into equal time slices
    holding about ``max_rows`` rows each, so a burst cannot put a large share
    of all rows on one task.
    """
    t_us = F.unix_micros(F.col(ts))
    coarse = F.floor(t_us / F.lit(width_us)).cast("long")
    d = df.withColumn("_bucket", coarse)
    keys = list(partition) + ["_bucket"]
    slices = (d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*keys, F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(max_rows)))
                      .cast("long").alias("_k")))
    sub = F.floor((t_us - F.col("_bucket") * F.lit(width_us)) * F.col("_k")
                  / F.lit(width_us)).cast("long")
    return d.join(F.broadcast(slices), keys).withColumn("_sub", sub).drop("_k")


def running_sums(df: DataFrame, order: Sequence[str], values: Sequence[str],
                 width_us: int = BUCKET_US, max_rows: int = BUCKET_ROWS,
                 partition: Sequence[str] = ()) -> DataFrame:
    """Add ``_n`` and ``_sum_<v>``: count and sums over all rows up to and including this one.

    With ``partition``, each partition has its own running totals.
    """
    order = list(order)
    part = list(partition)
    b = ["_bucket", "_sub"]
    d = _with_buckets(df, order[0], width_us, max_rows, part)
    w = Window.partitionBy(*part, *b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.select("*", F.count(F.lit(1)).over(w).alias("_in_n"),
                     *[F.sum(v).over(w).alias(f"_in_{v}") for v in values])
    totals = d.groupBy(*part, *b).agg(F.count(F.lit(1)).alias("_t_n"),
                                      *[F.sum(v).alias(f"_t_{v}") for v in values])
    wp = Window.partitionBy(*part).orderBy(*b).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*part, *b,
                           *[F.coalesce(F.sum(f"_t_{c}").over(wp), F.lit(0)).alias(f"_p_{c}")
                             for c in ["n"] + list(values)])
    out = inner.join(F.broadcast(prefix), part + b)
    return out.select(*df.columns,
                      (F.col("_in_n") + F.col("_p_n")).alias("_n"),
                      *[(F.col(f"_in_{v}") + F.col(f"_p_{v}")).alias(f"_sum_{v}") for v in values])


def previous_max(df: DataFrame, order: Sequence[str], value: str,
                 width_us: int = BUCKET_US, name: str = "_prev_max",
                 max_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows strictly before this one."""
    order = list(order)
    b = ["_bucket", "_sub"]
    d = _with_buckets(df, order[0], width_us, max_rows)
    w = Window.partitionBy(*b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.select("*", F.max(value).over(w).alias("_in_max"))
    totals = d.groupBy(*b).agg(F.max(value).alias("_t_max"))
    wp = Window.orderBy(*b).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*b, F.max("_t_max").over(wp).alias("_p_max"))
    return (inner.join(F.broadcast(prefix), b)
            .select(*df.columns, F.greatest("_in_max", "_p_max").alias(name)))

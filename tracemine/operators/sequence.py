"""Predecessors and positions within ordered groups, safe against one huge group.

``lag`` over ``Window.partitionBy(case)`` sends every row of a case to one
task.  In an object-centric log one object (a packing machine, a key
customer) can relate to a large share of all events, so a plain window
would put that share on a single task.  ``sequence_steps`` therefore:

1. counts rows per group with a partial aggregation and finds the groups
   with more than ``split_rows`` rows (at most N / ``split_rows`` of them);
2. runs the plain window over the other groups (when no group is larger,
   that is the whole plan: one shuffle);
3. range-partitions the rows of the large groups by group and order, which
   cuts them into pieces of about half of ``split_rows`` rows each, however
   their times are spread: rows of one instant are cut by the later order
   columns.  The pieces are written to the shared work folder, so that they
   stay the same when an executor is lost;
4. runs the window per (group, piece) and repairs the first ``depth`` rows
   of each piece from the last rows of the pieces before it, using a small
   table that holds only the first and last ``depth`` rows of every piece,
   and adds the row counts of earlier pieces to the step numbers.

Passing ``split_rows=None`` skips the count pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemine.session import checkpoint_root, new_work_dir


def small_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small table, computing it once.

    ``checkpoint`` writes its input in a second job; persisting the (small)
    input first keeps that job from recomputing it.  A narrow coalesce to the
    default parallelism keeps the number of checkpoint files in line with
    the cluster rather than with the shuffle partition count.
    """
    checkpoint_root(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    cached = df.coalesce(max(1, parallelism)).persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


# The most rows of one group that a single task sorts; larger groups are cut.
SPLIT_ROWS = 4_000_000


def cut_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], pieces: int) -> DataFrame:
    """Store the rows with ``_piece``: ranges of (keys, order) with about equally many rows.

    Within a group, a later piece holds only later rows.
    """
    folder = new_work_dir(df.sparkSession, "ordered_pieces")
    (df.repartitionByRange(pieces, *keys, *order)
     .withColumn("_piece", F.spark_partition_id()).write.parquet(folder))
    return df.sparkSession.read.parquet(folder)


def sequence_steps(df: DataFrame,
                   keys: Sequence[str],
                   order: Sequence[str],
                   lags: Sequence[tuple[str, str, int]],
                   step_col: str | None = "step_no",
                   split_rows: int | None = SPLIT_ROWS) -> DataFrame:
    """Add lagged columns and a 1-based step number within each group.

    ``lags`` lists ``(output, column, k)``: ``output`` is ``column`` of the
    row ``k`` places earlier in the group's order, null where there is none.
    The result has the input columns plus the lag columns and ``step_col``.
    """
    keys = list(keys)
    order = list(order)
    lag_cols = [(name, F.lag(src, k)) for name, src, k in lags]

    if split_rows is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        extra = [fn.over(w).alias(name) for name, fn in lag_cols]
        if step_col:
            extra.append(F.row_number().over(w).cast("long").alias(step_col))
        return df.select("*", *extra)

    # At most N / split_rows groups, collected like any broadcast side.
    large = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > F.lit(split_rows)).dropna(subset=keys))
    found = large.collect()
    if not found:
        return sequence_steps(df, keys, order, lags, step_col, split_rows=None)
    large = df.sparkSession.createDataFrame(found, large.schema).select(*keys)
    others = sequence_steps(df.join(large, keys, "left_anti"), keys, order, lags, step_col,
                            split_rows=None)
    pieces = 2 * -(-sum(row["_n"] for row in found) // split_rows)
    cut = cut_by_order(df.join(large, keys, "left_semi"), keys, order, pieces)

    depth = max([k for _, _, k in lags] + [1])
    w = Window.partitionBy(*keys, "_piece").orderBy(*order)
    one = F.lit(1)
    back = sum((F.lead(one, k).over(w).isNotNull().cast("int") for k in range(1, depth + 1)),
               F.lit(0))
    main = cut.select("*", *[fn.over(w).alias(name) for name, fn in lag_cols],
                      F.row_number().over(w).alias("_rn"), back.alias("_back"))

    # First and last `depth` rows of every piece.
    srcs = list(dict.fromkeys(src for _, src, _ in lags if src not in keys))
    ends = (main.where((F.col("_rn") <= depth) | (F.col("_back") < depth))
            .select(*keys, "_piece", *srcs, "_rn", "_back"))
    w_all = Window.partitionBy(*keys).orderBy("_piece", "_rn")
    heads = (ends.select(*keys, "_piece", "_rn",
                         *[fn.over(w_all).alias(name + "__fix") for name, fn in lag_cols])
             .where(F.col("_rn") <= depth))
    sizes = ends.where(F.col("_back") == 0).select(*keys, "_piece", F.col("_rn").alias("_size"))
    w_prev = (Window.partitionBy(*keys).orderBy("_piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*keys, "_piece",
                           F.coalesce(F.sum("_size").over(w_prev), F.lit(0)).alias("_offset"))

    fixed = (main.join(offsets, keys + ["_piece"], "left")
             .join(heads, keys + ["_piece", "_rn"], "left"))
    result = [F.col(c) for c in df.columns]
    is_head = F.col("_rn") <= depth
    for name, _ in lag_cols:
        result.append(F.when(is_head, F.col(name + "__fix")).otherwise(F.col(name)).alias(name))
    if step_col:
        result.append((F.col("_rn") + F.coalesce(F.col("_offset"), F.lit(0)))
                      .cast("long").alias(step_col))
    return others.unionByName(fixed.select(*result))

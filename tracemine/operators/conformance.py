"""How well cases follow a net that was mined before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators import counts as C
from tracemine.operators import heuristics as H

PAIR = ["object_view", "prev_activity", "activity"]


def allowed_steps(counts: DataFrame) -> DataFrame:
    """Pairs of activities that may follow each other: the edges of the net of ``counts``, and in
    both orders the activities that it shows as concurrent."""
    edges = H.net_edges(counts)
    branches = H.and_joins(counts, edges).unionByName(H.and_splits(counts, edges))
    pairs = [edges.select("object_view", F.col("source").alias("prev_activity"), F.col("target").alias("activity"))]
    for first, second in (("branch_1", "branch_2"), ("branch_2", "branch_1")):
        pairs.append(branches.select("object_view", F.col(first).alias("prev_activity"), F.col(second).alias("activity")))
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).distinct()


def case_conformance(steps: DataFrame, allowed: DataFrame) -> DataFrame:
    """Per case how many of its steps deviate from ``allowed``, and the first that does.

    A case's first event is no step.  Where ``allowed`` has nothing for a view, all steps deviate.
    """
    deviates = F.col("known").isNull()
    return (steps.where(F.col("prev_activity").isNotNull())
            .join(allowed.withColumn("known", F.lit(True)), PAIR, "left")
            .groupBy(*C.CASE).agg(F.count(F.lit(1)).alias("n_steps"), F.count_if(deviates).alias("n_deviating"),
                                  F.min(F.when(deviates, F.col("step_no"))).alias("first_deviation"))
            .select(*C.CASE, "n_steps", "n_deviating", (1 - F.col("n_deviating") / F.col("n_steps")).alias("fitness"),
                    "first_deviation"))

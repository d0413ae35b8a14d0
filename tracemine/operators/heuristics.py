"""The heuristic net, derived from step counts with joins.

Definitions follow Weijters, van der Aalst and Alves de Medeiros, *Process
Mining with the HeuristicsMiner Algorithm* (2006).  All thresholds are
inclusive.  ``compat=True`` selects two variant measures, for comparison
with models computed that way: the AND-split denominator counts edges
*into* the node, and the length-two loop measure ignores the reverse
pattern.

All inputs here are per-view tables bounded by the activity vocabulary
(pairs of activities), never by the number of events; joins between them
are broadcast by adaptive execution once their size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators import counts as C

VIEW = ["object_view"]

DEPENDENCY_THRESHOLD = 0.6
AND_THRESHOLD = 0.6
LOOP_THRESHOLD = 0.0


def dependency_measures(pairs: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Dependency of every observed pair.

    (n(a,b) - n(b,a)) / (n(a,b) + n(b,a) + 1) for a != b, and
    n(a,a) / (n(a,a) + 1) for a self-pair.  ``pairs`` needs ``source``,
    ``target`` and ``frequency``; its other columns are kept.
    """
    key = list(key)
    rev = pairs.select(*key, F.col("source").alias("target"), F.col("target").alias("source"),
                       F.col("frequency").alias("_rev"))
    n = F.col("frequency").cast("double")
    r = F.coalesce(F.col("_rev"), F.lit(0)).cast("double")
    dep = (F.when(F.col("source") == F.col("target"), n / (n + 1))
           .otherwise((n - r) / (n + r + 1)))
    return (pairs.join(rev, key + ["source", "target"], "left")
            .withColumn("dependency", dep).drop("_rev"))


def net_edges(counts: DataFrame, threshold: float = DEPENDENCY_THRESHOLD,
              key: Sequence[str] = VIEW) -> DataFrame:
    """Pairs whose dependency reaches ``threshold``, with frequency and mean duration."""
    pairs = C.pair_stats(counts, key)
    return (dependency_measures(pairs, key)
            .where(F.col("dependency") >= F.lit(threshold))
            .select(*key, "source", "target", "frequency",
                    C.mean_duration_s("gap_us_sum", "frequency").alias("mean_duration_s"),
                    "dependency"))


def net_nodes(counts: DataFrame, edges: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Activities on a kept edge, with their occurrence count over the whole log."""
    key = list(key)
    ends = edges.select(*key, F.explode(F.array("source", "target")).alias("activity"))
    return C.activity_counts(counts, key).join(ends, key + ["activity"], "left_semi")


def node_bindings(nodes: DataFrame, edges: DataFrame, key: Sequence[str] = VIEW) -> DataFrame:
    """Each node's sorted, distinct predecessors and successors over kept edges."""
    key = list(key)
    empty = F.array().cast("array<string>")
    ins = (edges.groupBy(*key, F.col("target").alias("activity"))
           .agg(F.sort_array(F.collect_set("source")).alias("input_bindings")))
    outs = (edges.groupBy(*key, F.col("source").alias("activity"))
            .agg(F.sort_array(F.collect_set("target")).alias("output_bindings")))
    return (nodes.join(ins, key + ["activity"], "left").join(outs, key + ["activity"], "left")
            .select(*key, "activity", "occurrences",
                    F.coalesce("input_bindings", empty).alias("input_bindings"),
                    F.coalesce("output_bindings", empty).alias("output_bindings")))


def _and_measures(edges: DataFrame, pairs: DataFrame, key: list[str], node: str, branch: str,
                  threshold: float) -> DataFrame:
    """AND evidence between neighbours b < c of each node, over the ``frequency`` of their edges.

    Starts from the pairs {b, c} that follow each other somewhere in the log: all others have
    measure 0 and are never reported.
    """
    if threshold <= 0:
        raise ValueError("the AND threshold must be above 0")
    together = (pairs.where(F.col("source") != F.col("target"))
                .groupBy(*key, F.least("source", "target").alias("branch_1"),
                         F.greatest("source", "target").alias("branch_2"))
                .agg(F.sum("frequency").cast("double").alias("_together")))

    def side(name: str) -> DataFrame:
        return edges.select(*key, F.col(node).alias("activity"), F.col(branch).alias(name),
                            F.col("frequency").cast("double").alias(f"_{name}"))

    measure = F.col("_together") / (F.col("_branch_1") + F.col("_branch_2") + 1)
    return (together.join(side("branch_1"), key + ["branch_1"])
            .join(side("branch_2"), key + ["activity", "branch_2"])
            .select(*key, "activity", "branch_1", "branch_2", measure.alias("measure"))
            .where(F.col("measure") >= F.lit(threshold)))


def and_joins(counts: DataFrame, edges: DataFrame, threshold: float = AND_THRESHOLD,
              key: Sequence[str] = VIEW, pairs: DataFrame | None = None) -> DataFrame:
    """AND-join evidence between input pairs {b, c} of node a.

    (n(b,c) + n(c,b)) / (n(b,a) + n(c,a) + 1) over the unfiltered
    directly-follows counts, kept where it reaches ``threshold``.  ``pairs``
    may pass those counts in when they are already computed.
    """
    key = list(key)
    pairs = C.directly_follows(counts, key) if pairs is None else pairs
    return _and_measures(edges, pairs, key, "target", "source", threshold)


def and_splits(counts: DataFrame, edges: DataFrame, threshold: float = AND_THRESHOLD,
               key: Sequence[str] = VIEW, compat: bool = False,
               pairs: DataFrame | None = None) -> DataFrame:
    """AND-split evidence between output pairs {b, c} of node a.

    (n(b,c) + n(c,b)) / (n(a,b) + n(a,c) + 1); with ``compat`` the
    denominator is n(b,a) + n(c,a) + 1 (edges into the node).
    """
    key = list(key)
    pairs = C.directly_follows(counts, key) if pairs is None else pairs
    if compat:
        back = pairs.select(*key, F.col("target").alias("source"), F.col("source").alias("target"),
                            "frequency")
        edges = (edges.select(*key, "source", "target").join(back, key + ["source", "target"], "left")
                 .fillna(0, ["frequency"]))
    return _and_measures(edges, pairs, key, "source", "target", threshold)


def length_two_loops(counts: DataFrame, nodes: DataFrame, threshold: float = LOOP_THRESHOLD,
                     key: Sequence[str] = VIEW, compat: bool = False,
                     pairs: DataFrame | None = None) -> DataFrame:
    """Short loops a, b, a at net nodes a.

    v = m(a,b) + m(b,a) (``compat``: m(a,b) alone); measure = v / (v + 1),
    kept where it reaches ``threshold``.  ``frequency`` is n(a,b), the value
    the net stores for the loop.  ``b`` need not be a node.
    """
    key = list(key)
    rp = C.return_patterns(counts, key)
    rev = rp.select(*key, F.col("b").alias("a"), F.col("a").alias("b"), F.col("m").alias("_mr"))
    v = F.col("m").cast("double")
    if not compat:
        v = v + F.coalesce(F.col("_mr"), F.lit(0)).cast("double")
    pairs = (C.directly_follows(counts, key) if pairs is None else pairs).select(
        *key, F.col("source").alias("a"), F.col("target").alias("b"), "frequency")
    node_keys = nodes.select(*key, F.col("activity").alias("a"))
    return (rp.join(rev, key + ["a", "b"], "left")
            .join(node_keys, key + ["a"], "left_semi")
            .withColumn("measure", v / (v + 1))
            .where(F.col("measure") >= F.lit(threshold))
            .join(pairs, key + ["a", "b"], "left")
            .select(*key, F.col("a").alias("activity"), F.col("b").alias("via"), "measure",
                    F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency")))


def _by_activity(left, right):
    """Comparator ordering node structs by activity (maps cannot be sorted)."""
    return (F.when(left["activity"] < right["activity"], -1)
            .when(left["activity"] > right["activity"], 1).otherwise(0))


def heuristic_net(counts: DataFrame,
                  dependency_threshold: float = DEPENDENCY_THRESHOLD,
                  and_threshold: float = AND_THRESHOLD,
                  loop_threshold: float = LOOP_THRESHOLD,
                  compat: bool = False,
                  view: str = "object_view") -> DataFrame:
    """The whole net per view as one nested row, in the exported document's shape.

    Header (``startTime``, ``endTime``, ``processedEvents``, ``objectView``,
    ``device``), ``sourceNodes`` and ``sinkNodes`` (the sets of start and end
    activities, which may name activities that are not nodes), ``edges`` and
    ``nodes`` with bindings, AND measures and length-two loops.  A view
    without edges keeps its row with empty lists.
    """
    key = [view]
    edges = net_edges(counts, dependency_threshold, key)
    pairs = C.directly_follows(counts, key)
    nodes = net_nodes(counts, edges, key)
    bindings = node_bindings(nodes, edges, key)
    joins = and_joins(counts, edges, and_threshold, key, pairs=pairs)
    splits = and_splits(counts, edges, and_threshold, key, compat=compat, pairs=pairs)
    loops = length_two_loops(counts, nodes, loop_threshold, key, compat=compat, pairs=pairs)

    def measures(df):
        return (df.groupBy(*key, "activity")
                .agg(F.sort_array(F.collect_list(F.struct(
                    F.col("branch_1").alias("source"), F.col("branch_2").alias("target"),
                    F.col("measure").alias("value")))).alias("m")))

    loop_maps = (loops.groupBy(*key, "activity")
                 .agg(F.map_from_entries(F.sort_array(F.collect_list(
                     F.struct("via", F.col("frequency").cast("double"))))).alias("loops")))
    empty_m = F.array().cast("array<struct<source:string,target:string,value:double>>")
    node_rows = (bindings
                 .join(measures(joins).withColumnRenamed("m", "_in"), key + ["activity"], "left")
                 .join(measures(splits).withColumnRenamed("m", "_out"), key + ["activity"], "left")
                 .join(loop_maps, key + ["activity"], "left")
                 .groupBy(*key)
                 .agg(F.array_sort(F.collect_list(F.struct(
                     F.col("activity"),
                     F.col("occurrences").alias("occurences"),
                     F.col("input_bindings").alias("inputBindings"),
                     F.col("output_bindings").alias("outputBindings"),
                     F.coalesce("_in", empty_m).alias("andMeasurementsIn"),
                     F.coalesce("_out", empty_m).alias("andMeasurementsOut"),
                     F.coalesce("loops", F.create_map().cast("map<string,double>"))
                     .alias("loopsLengthTwo"))), _by_activity).alias("nodes")))
    edge_rows = (edges.groupBy(*key)
                 .agg(F.sort_array(F.collect_list(F.struct(
                     F.col("source").alias("sourceNode"), F.col("target").alias("targetNode"),
                     F.col("mean_duration_s").alias("duration"),
                     F.col("frequency").alias("dfgValue"),
                     F.col("dependency").alias("dependencyValue")))).alias("edges")))
    starts = (C.start_activities(counts, key).groupBy(*key)
              .agg(F.sort_array(F.collect_list("activity")).alias("sourceNodes")))
    ends = (C.end_activities(counts, key).groupBy(*key)
            .agg(F.sort_array(F.collect_list("activity")).alias("sinkNodes")))
    header = C.model_header(counts, key)
    empty_s = F.array().cast("array<string>")
    return (header.join(starts, key, "left").join(ends, key, "left")
            .join(edge_rows, key, "left").join(node_rows, key, "left")
            .select(F.col("start_time").alias("startTime"), F.col("end_time").alias("endTime"),
                    F.col("processed_events").alias("processedEvents"),
                    F.col(view).alias("objectView"), "device",
                    F.coalesce("sourceNodes", empty_s).alias("sourceNodes"),
                    F.coalesce("sinkNodes", empty_s).alias("sinkNodes"),
                    F.coalesce("edges", F.array().cast(edge_rows.schema["edges"].dataType))
                    .alias("edges"),
                    F.coalesce("nodes", F.array().cast(node_rows.schema["nodes"].dataType))
                    .alias("nodes")))

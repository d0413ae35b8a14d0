"""Batch mining jobs over a folder of envelope tables.

Each function takes ``(spark, tables_dir)``, reads ``ocel_envelopes`` from
that folder and returns a DataFrame.  They share one plan shape:

    scan -> flatten -> [shuffle by case] ordered steps -> step_counts
         -> small joins -> model tables

The log is shuffled once (by case); everything after ``step_counts`` works
on tables bounded by the activity vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.operators import counts as C
from tracemine.operators import custom as CU
from tracemine.operators import dfg as D
from tracemine.operators import heuristics as H
from tracemine.operators import history as HI
from tracemine.operators import lossy as L
from tracemine.operators.log import flatten_events as _flatten
from tracemine.operators.sequence import sequence_steps, small_checkpoint
from tracemine.schemas import CASE_ORDER
from tracemine.session import job_dir
from tracemine.sinks.tables import CommittedTable, input_fingerprint
from tracemine.sources.tables import read_envelopes

STEP_COLUMNS = ["object_view", "case_id", "step_no", "event_id", "activity", "event_time",
                "device", "prev_activity", "prev2_activity", "gap_us"]
COUNT_COLUMNS = ["object_view", "prev2_activity", "prev_activity", "activity", "n",
                 "gap_us_sum", "first_time", "last_time"]


def event_log(spark: SparkSession, tables_dir: str, with_attributes: bool = False) -> DataFrame:
    """The flat log of the envelopes in ``tables_dir``."""
    return _flatten(read_envelopes(spark, tables_dir), with_attributes=with_attributes)


def steps_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_steps(event_log(spark, tables_dir))


def counts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step counts of the log, checkpointed to the shared checkpoint folder.

    The table is small (bounded by the activity vocabulary) and feeds many
    joins; cutting the lineage here keeps every model branch from
    re-running the scan and the case shuffle.
    """
    return small_checkpoint(C.step_counts(steps_of(spark, tables_dir)))


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log row per relationship entry of every envelope, attributes included."""
    return event_log(spark, tables_dir, with_attributes=True)


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its 1-based position in case order."""
    ordered = sequence_steps(event_log(spark, tables_dir), C.CASE, CASE_ORDER, lags=[])
    return ordered.select("object_view", "case_id", "step_no", "event_id", "activity",
                          "event_time", "device", "source_partition", "source_offset", "rel_pos")


def case_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its two predecessors in its case and the gap to the previous one."""
    return steps_of(spark, tables_dir).select(*STEP_COLUMNS)


def case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: events, first time, and the last row's time, activity, predecessor and device."""
    return C.case_summary(steps_of(spark, tables_dir))


def step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The step-count aggregate every model is derived from, stored as a table.

    The table lives below the checkpoint root under a digest of the input,
    written once; later runs over the same input read it back.
    """
    envelopes = read_envelopes(spark, tables_dir)
    table = CommittedTable(spark, job_dir(spark, "step_counts",
                                          input_fingerprint(spark, envelopes)))
    if not table.committed():
        table.write(counts_of(spark, tables_dir).select(*COUNT_COLUMNS))
    return table.read().select(*COUNT_COLUMNS)


def stored_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored step-count table written by ``step_counts`` for the same input."""
    envelopes = read_envelopes(spark, tables_dir)
    return CommittedTable(spark, job_dir(spark, "step_counts",
                                         input_fingerprint(spark, envelopes))).read()


def model_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.model_header(counts_of(spark, tables_dir))


def activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.activity_counts(counts_of(spark, tables_dir))


def directly_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.directly_follows(counts_of(spark, tables_dir))


def transition_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.transition_durations(counts_of(spark, tables_dir))


def start_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.start_activities(counts_of(spark, tables_dir))


def end_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.end_activities(counts_of(spark, tables_dir))


def triple_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.triple_follows(counts_of(spark, tables_dir))


def return_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.return_patterns(counts_of(spark, tables_dir))


def dependency_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = C.pair_stats(counts_of(spark, tables_dir))
    return H.dependency_measures(pairs).select("object_view", "source", "target",
                                               "frequency", "dependency")


def net_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.net_edges(counts_of(spark, tables_dir))


def net_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    return H.net_nodes(counts, H.net_edges(counts))


def node_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    edges = H.net_edges(counts)
    return H.node_bindings(H.net_nodes(counts, edges), edges)


def and_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    return H.and_joins(counts, H.net_edges(counts))


def and_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    return H.and_splits(counts, H.net_edges(counts))


def and_splits_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    return H.and_splits(counts, H.net_edges(counts), compat=True)


def length_two_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    edges = H.net_edges(counts)
    return H.length_two_loops(counts, H.net_nodes(counts, edges))


def length_two_loops_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_of(spark, tables_dir)
    edges = H.net_edges(counts)
    return H.length_two_loops(counts, H.net_nodes(counts, edges), compat=True)


def directly_follows_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.directly_follows_graph(counts_of(spark, tables_dir))


def directly_follows_graph_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.directly_follows_graph(counts_of(spark, tables_dir), compat=True)


def heuristic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full heuristic net per view as one nested document row."""
    return H.heuristic_net(counts_of(spark, tables_dir))


def heuristic_net_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heuristic net with the compat AND-split denominator and forward-only loop measure."""
    return H.heuristic_net(counts_of(spark, tables_dir), compat=True)



def lossy_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities above 0.1% of their view's log rows, with count and undercount."""
    counts = counts_of(spark, tables_dir)
    return (L.frequent_items(counts, "object_view", ["activity"], weight="n")
            .withColumnRenamed("activity", "item"))


def lossy_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy cases: cases above 0.1% of their view's log rows."""
    return L.frequent_items(event_log(spark, tables_dir), "object_view", ["case_id"])


def lossy_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directly-follows pairs above 0.1% of their view's steps."""
    pairs = C.directly_follows(counts_of(spark, tables_dir))
    return L.frequent_items(pairs, "object_view", ["source", "target"], weight="frequency")


def lossy_triple_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-activity runs above 0.1% of their view's triple steps."""
    triples = C.triple_follows(counts_of(spark, tables_dir))
    return L.frequent_items(triples, "object_view", ["first", "middle", "last"],
                            weight="frequency")


# Daily cutoffs of the model history: every 00:00 UTC in this range, inclusive.
HISTORY_FIRST = "2026-03-03T00:00:00Z"
HISTORY_LAST = "2026-03-31T00:00:00Z"


def model_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net's edges at every daily cutoff, with the view's rows before the cutoff."""
    return HI.model_history(steps_of(spark, tables_dir), HISTORY_FIRST, HISTORY_LAST)


def custom_miner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-supplied miner (here: rework per activity) run per view with the view's header."""
    steps = steps_of(spark, tables_dir)
    return CU.run_miner(steps, counts_of(spark, tables_dir), CU.rework_miner)


DEVICE_VIEW = ["device", "object_view"]


def device_net_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heuristic-net edges per (device, object view): each device's events form its own cases.

    The default models are keyed by view alone, so all devices share one
    model; here a case is (device, view, object) and every model key carries
    the device.  Rows without a device belong to no device's model.
    """
    log = event_log(spark, tables_dir).where(F.col("device").isNotNull())
    steps = C.case_steps(log, case=["device", "object_view", "case_id"])
    counts = small_checkpoint(C.step_counts(steps, key=DEVICE_VIEW))
    return H.net_edges(counts, key=DEVICE_VIEW)


def evicting_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity frequencies per view by lossy counting with eviction (error bound 0.001).

    The stream of a view is its log rows in case order; the report keeps the
    algorithm's own (count, error) entries, computed in parallel.
    """
    log = event_log(spark, tables_dir)
    return (L.evicting_counts(log, "object_view", ["activity"], CASE_ORDER)
            .withColumnRenamed("activity", "item"))

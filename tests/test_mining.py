"""Batch mining jobs against reference SQL on the sample tables."""

import pytest

from tests.compare import assert_same, duck
from tracemine.plans import mining as M
from tracemine.plans import mining_sql as Q

CASES = [
    ("flatten_events", Q.FLATTEN_EVENTS_SQL),
    ("order_events", Q.ORDER_EVENTS_SQL),
    ("case_steps", Q.CASE_STEPS_SQL),
    ("case_summary", Q.CASE_SUMMARY_SQL),
    ("step_counts", Q.STEP_COUNTS_SQL),
    ("model_header", Q.MODEL_HEADER_SQL),
    ("activity_counts", Q.ACTIVITY_COUNTS_SQL),
    ("directly_follows", Q.DIRECTLY_FOLLOWS_SQL),
    ("transition_durations", Q.TRANSITION_DURATIONS_SQL),
    ("start_activities", Q.START_ACTIVITIES_SQL),
    ("end_activities", Q.END_ACTIVITIES_SQL),
    ("triple_follows", Q.TRIPLE_FOLLOWS_SQL),
    ("return_patterns", Q.RETURN_PATTERNS_SQL),
    ("dependency_measures", Q.DEPENDENCY_MEASURES_SQL),
    ("net_edges", Q.NET_EDGES_SQL),
    ("net_nodes", Q.NET_NODES_SQL),
    ("node_bindings", Q.NODE_BINDINGS_SQL),
    ("and_joins", Q.AND_JOINS_SQL),
    ("and_splits", Q.AND_SPLITS_SQL),
    ("and_splits_compat", Q.AND_SPLITS_COMPAT_SQL),
    ("length_two_loops", Q.LENGTH_TWO_LOOPS_SQL),
    ("length_two_loops_compat", Q.LENGTH_TWO_LOOPS_COMPAT_SQL),
    ("lossy_activity_counts", Q.LOSSY_ACTIVITY_COUNTS_SQL),
    ("lossy_case_counts", Q.LOSSY_CASE_COUNTS_SQL),
    ("lossy_pair_counts", Q.LOSSY_PAIR_COUNTS_SQL),
    ("lossy_triple_counts", Q.LOSSY_TRIPLE_COUNTS_SQL),
    ("model_history", Q.MODEL_HISTORY_SQL),
    ("directly_follows_graph", Q.DIRECTLY_FOLLOWS_GRAPH_SQL),
    ("directly_follows_graph_compat", Q.DIRECTLY_FOLLOWS_GRAPH_COMPAT_SQL),
    ("device_net_edges", Q.DEVICE_NET_EDGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    con = duck(tables, ["ocel_envelopes"])
    assert_same(getattr(M, name)(spark, tables), con, sql)

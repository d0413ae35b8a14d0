"""Golden values on small logs built here, worked out from the measures' definitions."""

import datetime as dt
from fractions import Fraction

import pytest

from tracemine.operators import counts as C
from tracemine.operators import dfg as D
from tracemine.operators import heuristics as H
from tracemine.operators import latency as L
from tracemine.operators import lossy as LO

BASE = dt.datetime(2024, 1, 1)


def _log(spark, traces):
    """One case per trace, one event per letter, 60 s apart, in view 'v'."""
    rows, offset = [], 0
    for case_no, trace in enumerate(traces):
        for pos, activity in enumerate(trace):
            rows.append(("v", f"c{case_no}", f"e{offset}", activity,
                         BASE + dt.timedelta(seconds=60 * pos), "d1", 0, offset, 0))
            offset += 1
    return spark.createDataFrame(rows, "object_view string, case_id string, event_id string, "
                                       "activity string, event_time timestamp, device string, "
                                       "source_partition int, source_offset long, rel_pos int")


def _counts(spark, traces):
    return C.step_counts(C.case_steps(_log(spark, traces)))


F1 = ["ae"] * 5 + ["abce"] * 10 + ["acbe"] * 10 + ["abe", "ace"] + ["ade"] * 10 + \
    ["adde"] * 2 + ["addde"]
F2 = ["sabae"] * 3 + ["sacae"] * 2 + ["sababe"]


def _close(x, frac):
    return abs(x - float(frac)) < 1e-12


@pytest.fixture(scope="module")
def f1(spark):
    return _counts(spark, F1).cache()


@pytest.fixture(scope="module")
def f2(spark):
    return _counts(spark, F2).cache()


def test_f1_counts(f1):
    occ = {r.activity: r.occurrences for r in C.activity_counts(f1).collect()}
    assert occ == {"a": 40, "b": 21, "c": 21, "d": 17, "e": 40}
    assert {r.activity: r.n_cases for r in C.start_activities(f1).collect()} == {"a": 40}
    assert {r.activity: r.n_cases for r in C.end_activities(f1).collect()} == {"e": 40}
    assert all(_close(r.mean_duration_s, 60) for r in C.transition_durations(f1).collect())


def test_f1_edges(f1):
    edges = {(r.source, r.target): (r.frequency, r.dependency)
             for r in H.net_edges(f1).collect()}
    want = {("a", "b"): (11, Fraction(11, 12)), ("a", "c"): (11, Fraction(11, 12)),
            ("b", "e"): (11, Fraction(11, 12)), ("c", "e"): (11, Fraction(11, 12)),
            ("a", "d"): (13, Fraction(13, 14)), ("d", "e"): (13, Fraction(13, 14)),
            ("a", "e"): (5, Fraction(5, 6)), ("d", "d"): (4, Fraction(4, 5))}
    assert set(edges) == set(want)
    for k, (n, dep) in want.items():
        assert edges[k][0] == n and _close(edges[k][1], dep)


@pytest.mark.parametrize("compat", [False, True])
def test_f1_and_measures(f1, compat):
    edges = H.net_edges(f1)
    splits = {(r.activity, r.branch_1, r.branch_2): r.measure
              for r in H.and_splits(f1, edges, compat=compat).collect()}
    joins = {(r.activity, r.branch_1, r.branch_2): r.measure
             for r in H.and_joins(f1, edges).collect()}
    if compat:
        want_splits = {("a", "b", "c"): 20, ("a", "b", "e"): 11, ("a", "c", "e"): 11,
                       ("a", "d", "e"): 13, ("d", "d", "e"): Fraction(13, 5)}
    else:
        want_splits = {("a", "b", "c"): Fraction(20, 23), ("a", "b", "e"): Fraction(11, 17),
                       ("a", "c", "e"): Fraction(11, 17), ("a", "d", "e"): Fraction(13, 19),
                       ("d", "d", "e"): Fraction(13, 18)}
    want_joins = {("d", "a", "d"): Fraction(13, 18), ("e", "a", "b"): Fraction(11, 17),
                  ("e", "a", "c"): Fraction(11, 17), ("e", "a", "d"): Fraction(13, 19),
                  ("e", "b", "c"): Fraction(20, 23)}
    assert set(splits) == set(want_splits)
    assert all(_close(splits[k], v) for k, v in want_splits.items())
    assert set(joins) == set(want_joins)
    assert all(_close(joins[k], v) for k, v in want_joins.items())


def test_f1_compat_end_counts(f1):
    graph = D.directly_follows_graph(f1, compat=True).first()
    assert dict(graph.endActivities) == {"e": 39}
    assert dict(D.directly_follows_graph(f1).first().endActivities) == {"e": 40}


@pytest.mark.parametrize("compat,want", [
    (False, {("a", "b"): (Fraction(5, 6), 5), ("a", "c"): (Fraction(2, 3), 2)}),
    (True, {("a", "b"): (Fraction(4, 5), 5), ("a", "c"): (Fraction(2, 3), 2)}),
])
def test_f2_length_two_loops(f2, compat, want):
    edges = H.net_edges(f2)
    assert {(r.source, r.target) for r in edges.collect()} == {("s", "a"), ("a", "e")}
    nodes = H.net_nodes(f2, edges)
    assert {r.activity for r in nodes.collect()} == {"s", "a", "e"}
    loops = {(r.activity, r.via): (r.measure, r.frequency)
             for r in H.length_two_loops(f2, nodes, compat=compat).collect()}
    assert set(loops) == set(want)
    for k, (m, n) in want.items():
        assert _close(loops[k][0], m) and loops[k][1] == n


def test_f2_loop_threshold(f2):
    edges = H.net_edges(f2)
    nodes = H.net_nodes(f2, edges)
    kept = {(r.activity, r.via) for r in H.length_two_loops(f2, nodes, 0.82).collect()}
    assert kept == {("a", "b")}
    assert H.length_two_loops(f2, nodes, 0.82, compat=True).count() == 0


def test_f2_triples_keep_their_middle(f2):
    rp = {(r.a, r.b): r.m for r in C.return_patterns(f2).collect()}
    assert rp == {("a", "b"): 4, ("a", "c"): 2, ("b", "a"): 1}


def test_f4_latency_means(spark):
    offsets = [(0, 100, 110, 130, 160, 200, 250), (0, 300, 330, 340, 350, 370, 400),
               (0, -40, -20, 10, 30, 60, 100)]
    names = ["sendTime", "ingestionTime", "scopeTime", "abstractionTime", "enrichmentTime",
             "correlationTime", "sinkTime"]
    rows = [(0, i, (f"e{i}", None, None, None, None), "d1",
             *[BASE + dt.timedelta(milliseconds=o) for o in offs])
            for i, offs in enumerate(offsets)]
    env = spark.createDataFrame(rows, "source_partition int, source_offset long, "
                                      "document struct<id:string,type:string,time:timestamp,"
                                      "attributes:array<struct<name:string,value:string>>,"
                                      "relationships:array<struct<objectId:string,"
                                      "qualifier:string>>>, device string, "
                                + ", ".join(f"{n} timestamp" for n in names))
    s = L.latency_summary(L.stage_latencies(env)).first()
    assert s.n_events == 3
    assert [s[c] for c in L.MEAN_COLUMNS] == [120, 20, 20, 20, 30, 40, 130]
    running = L.running_latency(L.stage_latencies(env, keep=("ingestionTime",))).collect()
    last = max(running, key=lambda r: r.n_events)
    assert [last[c] for c in L.MEAN_COLUMNS] == [120, 20, 20, 20, 30, 40, 130]
    assert sorted(r.n_events for r in running) == [1, 2, 3]


def test_f6_frequent_items_guarantee(spark):
    items = spark.createDataFrame([("v", x) for x in "aabcaadd"], "object_view string, item string")
    got = {r.item: (r["count"], r.error)
           for r in LO.frequent_items(items, "object_view", ["item"], 0.25).collect()}
    true = {"a": 4, "b": 1, "c": 1, "d": 2}
    n, eps = 8, 0.25
    for item, f in true.items():
        if f > eps * n:
            assert item in got
        if item in got:
            count, error = got[item]
            assert count <= f <= count + error and 0 <= error <= eps * n

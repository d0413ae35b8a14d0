"""The nested heuristic-net document agrees with the individual model operators."""

import pytest

from tests.compare import _norm
from tracemine.operators import counts as C
from tracemine.operators import heuristics as H
from tracemine.plans import mining


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("compat", [False, True])
def test_net_document_parts(spark, data_root, folder, compat):
    counts = mining.counts_of(spark, f"{data_root}/{folder}")
    edges = H.net_edges(counts)
    nodes = H.net_nodes(counts, edges)
    want_edges = {(r.object_view, r.source, r.target):
                  _norm((r.mean_duration_s, r.frequency, r.dependency)) for r in edges.collect()}
    want_nodes = {(r.object_view, r.activity): (r.occurrences, tuple(r.input_bindings),
                                                tuple(r.output_bindings))
                  for r in H.node_bindings(nodes, edges).collect()}
    want_in = {(r.object_view, r.activity, r.branch_1, r.branch_2): _norm(r.measure)
               for r in H.and_joins(counts, edges).collect()}
    want_out = {(r.object_view, r.activity, r.branch_1, r.branch_2): _norm(r.measure)
                for r in H.and_splits(counts, edges, compat=compat).collect()}
    want_loops = {(r.object_view, r.activity, r.via): float(r.frequency)
                  for r in H.length_two_loops(counts, nodes, compat=compat).collect()}
    starts = {(r.object_view, r.activity) for r in C.start_activities(counts).collect()}
    ends = {(r.object_view, r.activity) for r in C.end_activities(counts).collect()}
    header = {r.object_view: r for r in C.model_header(counts).collect()}

    got_edges, got_nodes, got_in, got_out, got_loops = {}, {}, {}, {}, {}
    got_starts, got_ends = set(), set()
    net = H.heuristic_net(counts, compat=compat).collect()
    assert {r.objectView for r in net} == set(header)
    for doc in net:
        v = doc.objectView
        h = header[v]
        assert (doc.startTime, doc.endTime, doc.processedEvents, doc.device) == \
            (h.start_time, h.end_time, h.processed_events, h.device)
        got_starts |= {(v, a) for a in doc.sourceNodes}
        got_ends |= {(v, a) for a in doc.sinkNodes}
        assert list(doc.sourceNodes) == sorted(doc.sourceNodes)
        for e in doc.edges:
            got_edges[(v, e.sourceNode, e.targetNode)] = _norm((e.duration, e.dfgValue,
                                                                e.dependencyValue))
        assert [n.activity for n in doc.nodes] == sorted(n.activity for n in doc.nodes)
        for n in doc.nodes:
            got_nodes[(v, n.activity)] = (n.occurences, tuple(n.inputBindings),
                                          tuple(n.outputBindings))
            for m in n.andMeasurementsIn:
                got_in[(v, n.activity, m.source, m.target)] = _norm(m.value)
            for m in n.andMeasurementsOut:
                got_out[(v, n.activity, m.source, m.target)] = _norm(m.value)
            for via, val in n.loopsLengthTwo.items():
                got_loops[(v, n.activity, via)] = val
    assert got_edges == want_edges
    assert got_nodes == want_nodes
    assert got_in == want_in
    assert got_out == want_out
    assert got_loops == want_loops
    assert got_starts == starts and got_ends == ends

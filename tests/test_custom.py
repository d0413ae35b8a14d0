"""A user's miner, and the graph of uploaded event lines; all values are made up."""

from tracemine.operators.custom import rework_miner
from tracemine.plans import mining
from tracemine.plans.ingest import dfg_from_batches


def test_miner_rows_carry_their_view(spark, sf001):
    found = mining.custom_miner(spark, sf001).collect()
    expected = rework_miner(mining.steps_of(spark, sf001)).collect()
    headers = {r.object_view: r for r in mining.model_header(spark, sf001).collect()}
    assert expected and sorted((r.objectView, r.activity, r.repeats) for r in found) == sorted(map(tuple, expected))
    assert all(r.processedEvents == headers[r.objectView].processed_events for r in found)


def test_graph_of_event_lines(spark):
    def event(number: int, kind: str) -> str:
        return (f'{{"id":"e{number}","type":"{kind}","time":"2026-03-02T00:0{number}:00Z","attributes":[],'
                '"relationships":[{"objectId":"o1","qualifier":"order"}]}')

    lines = [(1, "gw", None, f'[{event(2, "pack")},{event(1, "pick")}]'), (2, "gw", None, f'[{event(3, "ship")}]'), (3, "gw", None, "[")]
    batches = spark.createDataFrame(lines, "batch_id long, device string, received_at timestamp, payload string")
    graph = dfg_from_batches(batches).collect()
    assert len(graph) == 1
    text = str(graph[0].asDict(recursive=True))
    assert "pick" in text and "pack" in text and "ship" in text

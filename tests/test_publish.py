"""Exports, the model store and the model topic."""

import datetime as dt
import json

from tests.compare import _norm, assert_same, duck
from tracemine.plans import mining, publish
from tracemine.plans import publish_sql as Q
from tracemine.sinks import store as S


def _iso(v):
    return v.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if v is not None else None


def test_upsert_matches_sql(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        tables = f"{data_root}/{folder}"
        assert_same(publish.upsert_latest_models(spark, tables),
                    duck(tables, ["model_writes"]), Q.UPSERT_LATEST_MODELS_SQL)


def test_upsert_replay_changes_nothing(spark, tmp_path):
    rows = [("d1", "order", 1, 1), ("d1", "order", 2, 2), ("d2", "order", 3, 3),
            ("d1", "item", 4, 1)]
    writes = spark.createDataFrame(
        [(w, 0, d, v, p, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2),
          dt.datetime(2024, 1, 1, 0, 0, w), "{}") for d, v, w, p in rows],
        "write_id long, batch_id long, device string, objectView string, processedEvents long, "
        "startTime timestamp, endTime timestamp, written_at timestamp, model string")
    root = str(tmp_path / "store")
    first = S.upsert_latest_models(spark, root, writes, 0)
    got = sorted((r.device, r.objectView, r.processedEvents) for r in first.collect())
    assert got == [("d1", "item", 1), ("d1", "order", 2), ("d2", "order", 3)]
    again = S.upsert_latest_models(spark, root, writes.limit(2), 0)
    assert sorted((r.device, r.objectView, r.processedEvents) for r in again.collect()) == got
    later = S.upsert_latest_models(spark, root, writes.where("write_id = 1"), 1)
    assert sorted((r.device, r.objectView, r.processedEvents) for r in later.collect()) == got
    assert sorted({p.name for p in (tmp_path / "store" / "v=000000000001").glob("attempt-*/*")
                   if p.is_dir()}) == ["device=d1", "device=d2"]


def test_full_json_round_trip(spark, sf001):
    net = {r.objectView: r for r in mining.heuristic_net(spark, sf001).collect()}
    for row in publish.export_net_full_json(spark, sf001).collect():
        doc = json.loads(row.json)
        src = net[row.objectView]
        assert doc["startTime"] == _iso(src.startTime)
        assert doc["processedEvents"] == src.processedEvents
        assert [e["sourceNode"] for e in doc["edges"]] == [e.sourceNode for e in src.edges]
        assert len(doc["nodes"]) == len(src.nodes)
        for n, m in zip(doc["nodes"], src.nodes):
            assert n["loopsLengthTwo"] == dict(m.loopsLengthTwo)
            assert [(a["source"], a["target"]) for a in n["andMeasurementsOut"]] == \
                [(a.source, a.target) for a in m.andMeasurementsOut]


def test_compact_json_drops_node_measures(spark, sf001):
    for row in publish.export_net_compact_json(spark, sf001).collect():
        doc = json.loads(row.json)
        assert isinstance(doc["startTime"], float)
        for n in doc["nodes"]:
            assert set(n) == {"activity", "occurences", "inputBindings", "outputBindings"}


def test_dfg_json_round_trip(spark, sf001):
    graphs = {r.objectView: r for r in mining.directly_follows_graph(spark, sf001).collect()}
    for row in publish.export_dfg_json(spark, sf001).collect():
        doc = json.loads(row.json)
        g = graphs[row.objectView]
        assert doc["endActivities"] == dict(g.endActivities)
        assert doc["startActivities"] == dict(g.startActivities)
        assert [(p["source"], p["target"], p["frequency"]) for p in doc["directlyFollows"]] == \
            [tuple(p) for p in g.directlyFollows]
        assert doc["endTime"] == _iso(g.endTime)


def test_model_topic_records(spark, sf001):
    writes = {r.write_id: r for r in spark.read.parquet(f"{sf001}/model_writes.parquet").collect()}
    recs = publish.write_model_topic(spark, sf001).collect()
    assert {r.write_id for r in recs} == set(writes)
    for r in recs:
        assert r.key is None
        doc = json.loads(r.value)
        w = writes[r.write_id]
        model = json.loads(w.model)
        for k, v in model.items():
            assert doc[k] == v
        assert doc["objectView"] == w.objectView and doc["device"] == w.device
        assert doc["processedEvents"] == w.processedEvents
        assert abs(doc["startTime"] - w.startTime.replace(tzinfo=dt.timezone.utc).timestamp()) < 1e-6
        assert _norm(doc["endTime"]) == _norm(
            w.endTime.replace(tzinfo=dt.timezone.utc).timestamp())

"""JSON sources against a plain-Python decoding of the same records, plus edge cases."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.compare import _norm
from tracemine.plans import ingest
from tracemine.sources import changes as CH

EPOCH = dt.datetime(1970, 1, 1)


class _Num(str):
    pass


def _load(text):
    return json.loads(text, parse_float=_Num, parse_int=_Num)


def _text(v):
    if isinstance(v, _Num):
        return str(v)
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_text(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _text(x)
                          for k, x in v.items()) + "}"


def _time(v):
    if isinstance(v, _Num):
        us = int((decimal.Decimal(str(v)) * 1_000_000).to_integral_value(decimal.ROUND_FLOOR))
        return EPOCH + dt.timedelta(microseconds=us)
    if isinstance(v, str):
        m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?Z", v)
        if not m:
            return None
        base = dt.datetime.fromisoformat(m.group(1))
        return base + dt.timedelta(microseconds=int((m.group(2) or "0")[:6].ljust(6, "0")))
    return None


def _str(v):
    if v is None or isinstance(v, str) and not isinstance(v, _Num):
        return v
    return _text(v)


def _event(e):
    if not isinstance(e, dict):
        return None
    attrs = e.get("attributes")
    rels = e.get("relationships")
    return {
        "id": _str(e.get("id")), "type": _str(e.get("type")), "time": _time(e.get("time")),
        "attributes": None if not isinstance(attrs, list) else [
            None if not isinstance(a, dict) else
            {"name": _str(a.get("name")), "value": _text(a["value"]) if "value" in a else None}
            for a in attrs],
        "relationships": None if not isinstance(rels, list) else [
            None if not isinstance(r, dict) else
            {"objectId": _str(r.get("objectId")), "qualifier": _str(r.get("qualifier"))}
            for r in rels],
    }


STAGES = ["eventTime", "sendTime", "ingestionTime", "scopeTime", "abstractionTime",
          "enrichmentTime", "correlationTime", "sinkTime"]


def _expected_topic(path):
    out = []
    start = dt.datetime(2026, 3, 2)
    for r in pq.read_table(path).to_pylist():
        ts = r["timestamp"].replace(tzinfo=None)
        if r["topic"] != "ocel-events" or ts < start or r["value"] is None:
            continue
        try:
            doc = _load(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        row = [r["partition"], r["offset"], ts, _event(doc.get("document")), _str(doc.get("device"))]
        row += [_time(doc.get(s)) for s in STAGES]
        out.append(tuple(_norm(x) for x in row))
    return out


def _spark(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_event_topic_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = _spark(ingest.read_event_topic(spark, tables))
    want = _expected_topic(f"{tables}/topic_records.parquet")
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explode_event_batches_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = _spark(ingest.explode_event_batches(spark, tables))
    want = []
    for r in pq.read_table(f"{tables}/event_batches.parquet").to_pylist():
        p = r["payload"]
        if p is None or not p.lstrip().startswith("["):
            continue
        try:
            arr = _load(p)
        except ValueError:
            continue
        for i, e in enumerate(arr):
            ev = _event(e) or {k: None for k in ["id", "type", "time", "attributes",
                                                 "relationships"]}
            row = [r["batch_id"], i, r["device"], r["received_at"].replace(tzinfo=None),
                   ev["id"], ev["type"], ev["time"], ev["attributes"], ev["relationships"]]
            want.append(tuple(_norm(x) for x in row))
    assert Counter(got) == Counter(want)


def test_read_event_files_matches_python(spark, sf001):
    got = _spark(ingest.read_event_files(spark, sf001))
    want = []
    for r in pq.read_table(f"{sf001}/event_files.parquet").to_pylist():
        for i, e in enumerate(_load(r["content"])):
            ev = _event(e)
            row = [r["file_name"], i, ev["id"], ev["type"], ev["time"], ev["attributes"],
                   ev["relationships"], "gw-dock-01"]
            want.append(tuple(_norm(x) for x in row))
    assert Counter(got) == Counter(want)


def test_changes_keep_inserts_and_updates(spark):
    doc = '{"id":"e1","type":"a","time":"2024-01-01T00:00:00Z","relationships":[]}'
    msgs = spark.createDataFrame(
        [Row(_id=str(i), operationType=op, fullDocument=doc if op != "delete" else None,
             ns=Row(db="shop", coll="d1"), clusterTime=dt.datetime(2024, 1, 1, 0, 0, i))
         for i, op in enumerate(["insert", "update", "replace", "delete", "drop"])],
        "_id string, operationType string, fullDocument string, "
        "ns struct<db:string,coll:string>, clusterTime timestamp")
    events = CH.events_from_changes(CH.filter_changes(msgs)).collect()
    assert sorted(r._id for r in events) == ["0", "1"]
    assert {r.device for r in events} == {"d1"}


def test_undecodable_topic_records_set_aside(spark, sf001):
    decoded = ingest.read_event_topic(spark, sf001).count()
    rejects = ingest.topic_rejects(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/topic_records.parquet").where(
        "topic = 'ocel-events' AND timestamp >= TIMESTAMP '2026-03-02 00:00:00'").count()
    assert decoded + rejects.count() == raw
    assert rejects.count() > 0


def test_read_alarm_topic_matches_python(spark, sf001):
    got = _spark(ingest.read_alarm_topic(spark, sf001))
    want = []
    for r in pq.read_table(f"{sf001}/topic_records.parquet").to_pylist():
        if r["topic"] != "device-alarms" or r["value"] is None:
            continue
        try:
            doc = _load(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        row = [r["partition"], r["offset"], _str(doc.get("alarm")), _str(doc.get("message")),
               _time(doc.get("eventTime")), _time(doc.get("alarmTime"))]
        want.append(tuple(_norm(x) for x in row))
    assert Counter(got) == Counter(want)


def test_attribute_text_keeps_literals(spark):
    # Made-up event: a number with a trailing zero, an exponent, text with an
    # accent and a quote, a nested object, a boolean and a null.
    doc = ('{"id":"e1","type":"a","time":"2024-01-01T00:00:00Z","attributes":['
           '{"name":"p","value":120.40},{"name":"q","value":1E3},'
           '{"name":"r","value":"caf\u00e9 \\"x\\""},{"name":"s","value":{"k":[1,2.50]}},'
           '{"name":"t","value":true},{"name":"u","value":null},{"name":"w"}],'
           '"relationships":[]}')
    msgs = spark.createDataFrame([("1", "insert", doc, Row(db="x", coll="d1"),
                                   dt.datetime(2024, 1, 1))],
                                 "_id string, operationType string, fullDocument string, "
                                 "ns struct<db:string,coll:string>, clusterTime timestamp")
    attrs = CH.events_from_changes(CH.filter_changes(msgs)).first().attributes
    assert [(a.name, a.value) for a in attrs] == [
        ("p", "120.40"), ("q", "1E3"), ("r", '"caf\u00e9 \\"x\\""'),
        ("s", '{"k":[1,2.50]}'), ("t", "true"), ("u", "null"), ("w", None)]

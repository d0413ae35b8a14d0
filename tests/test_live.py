"""Streaming jobs on small built inputs, stopped and restarted half-way, against plain Python."""

import datetime as dt
import itertools
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracemine.session import new_work_dir
from tracemine.sinks.feed import add_files, write_in_order
from tracemine.sinks.tables import VersionedTable, publish_once, published
from tracemine.streaming import case_fold, event_store, live_miner, models, reorder, stalled, stored_counts, timed_release
from tracemine.streaming.sources import folder_stream

START = dt.datetime(2024, 5, 6)
ENVELOPE_DDL = ("source_offset long, source_partition int, document struct<id:string,type:string,time:timestamp,"
                "attributes:array<struct<name:string,value:string>>,relationships:array<struct<objectId:string,qualifier:string>>>, "
                "device string, ingestionTime timestamp")


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture
def envelopes():
    """Made-up envelopes, a second apart: most in order, some late, many at one machine, some at one time."""
    rnd, rows = random.Random(5), []
    for i in range(120):
        time = None if i == 7 else at(i - rnd.choice([0, 0, 0, 3, 4, 5, 6, 40]) + (i % 3) * 1e-4)
        objects = [("press", "machine"), (f"o{i % 9}", "order"), (None, "order")][: 1 + i % 3]
        rows.append((i, i % 2, (f"e{i}", rnd.choice("abc"), time, None, objects), f"d{i % 4}", at(i)))
    return rows


def test_timers_release_kept_rows_in_time_order(spark, envelopes):
    work = new_work_dir(spark, "test-timers")
    df = spark.createDataFrame(envelopes, ENVELOPE_DDL)
    files = write_in_order(df, f"{work}/files", ["ingestionTime"], 30)
    assert len(files) == 4
    for part in (files[:2], files[2:]):
        add_files(spark, part, f"{work}/feed")
        reorder.start(folder_stream(spark, f"{work}/feed", df.schema, 1), f"{work}/out", f"{work}/c1", "timer").awaitTermination()
        timed_release.start(spark, f"{work}/out", f"{work}/c2", slice_us=45_000_000).awaitTermination()
    times = [e[2][2] for e in envelopes if e[2][2]]
    early = reorder.read_output(spark, f"{work}/out", "released")
    assert 0 < early.count() and early.agg(F.max("event_time")).first()[0] <= max(times) - dt.timedelta(seconds=5)
    timed_release.close(spark, f"{work}/out")
    timed_release.start(spark, f"{work}/out", f"{work}/c2", slice_us=45_000_000).awaitTermination()

    latest, kept = None, defaultdict(list)
    for offset, partition, (_, _, time, _, objects), _, _ in envelopes:
        if time and not (latest and time < latest - dt.timedelta(seconds=5)):
            for i, (case, view) in enumerate(objects):
                if case:
                    kept[view].append((time, partition, offset, i))
        latest = max(filter(None, (latest, time)), default=None)
    want = {(view, pos, *row) for view, rows in kept.items() for pos, row in enumerate(sorted(rows), 1)}
    got = reorder.read_output(spark, f"{work}/out", "released").select(
        "object_view", "pos", "event_time", "source_partition", "source_offset", "rel_pos").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_timers_keep_no_streaming_state(spark, envelopes):
    """A state store and a Python worker per shuffle partition would cost more than all rows."""
    work = new_work_dir(spark, "test-timer-tables")
    spark.createDataFrame(envelopes, ENVELOPE_DDL).write.parquet(f"{work}/feed")
    reorder.start(folder_stream(spark, f"{work}/feed", spark.read.parquet(f"{work}/feed").schema), f"{work}/out", f"{work}/c1", "timer").awaitTermination()
    query = timed_release.start(spark, f"{work}/out", f"{work}/c2")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]


class Trails(live_miner.LiveMiner):
    """Counts returns to the first activity of a case, and remembers all activities in a list."""

    findings = "first string, returns long"

    def see(self, event, memory):
        memory.setdefault("seen", []).append(event.activity)
        return [(memory["seen"][0], 1)] if len(memory["seen"]) > 1 and event.activity == memory["seen"][0] else []


@pytest.mark.parametrize("miner", [live_miner.ReworkMiner(), Trails()])
def test_miner_sees_every_row_in_case_order(spark, miner):
    work, rnd = new_work_dir(spark, "test-miner"), random.Random(3)
    # most rows belong to one case
    log = [("machine", "press" if i % 4 else f"m{i % 7}", f"e{i}", rnd.choice("abcdé "), at(i // 3), f"d{i}", 0, i, 0) for i in range(300)]
    log += [("order", "o1", "x", "a", at(1), None, 0, 900, 0)]
    for version, rows in enumerate((log[:90], log[90:200], log[200:])):
        rows = rnd.sample(rows, len(rows))
        released = spark.createDataFrame([(*r, None, None, 1) for r in rows], reorder.RELEASED_DDL)
        publish_once(spark, released.repartition(3), f"{work}/feed", version)
        live_miner.start(spark, f"{work}/feed", miner, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    want, cases = Counter(), defaultdict(list)
    for row in log:
        cases[row[:2]].append(row[3])
    for (view, _), trail in cases.items():
        if isinstance(miner, Trails):
            want[view, trail[0]] += trail[1:].count(trail[0])
        else:
            for activity, n in Counter(trail).items():
                want[view, activity] += n - 1
    rows = live_miner.results(spark, f"{work}/out").collect()
    assert {(r[0], r[1]): r[2] for r in rows} == {k: n for k, n in want.items() if n}
    assert {(r.object_view, r.start_time, r.end_time, r.processed_events, r.device) for r in rows} == {
        ("machine", at(0), at(99), 300, "d299")}
    if not isinstance(miner, Trails):
        repeated = Counter((view, a) for (view, _), trail in cases.items() for a, n in Counter(trail).items() if n > 1)
        assert {(r.object_view, r.activity): r.n_cases for r in rows} == repeated


def event(i: int, activity: str, seconds: float, *cases: str) -> str:
    return json.dumps({"id": f"e{i}", "type": activity, "time": at(seconds).isoformat() + "Z",
                       "relationships": [{"objectId": c, "qualifier": "order"} for c in cases]})


def test_stored_documents_come_first_and_once(spark):
    work, rnd = new_work_dir(spark, "test-store"), random.Random(1)
    stored = [("c1", event(i, rnd.choice("abc"), i, "big", f"o{i % 5}")) for i in range(40)]
    changes = [(f"m{i:03d}", "delete" if i % 10 == 3 else "insert", event(i, rnd.choice("abc"), i // 2, "big", f"o{i % 7}"),
                ("db", "c2"), at(5000 + i // 2)) for i in range(60)]
    ddl = "_id string, operationType string, fullDocument string, ns struct<db:string,coll:string>, clusterTime timestamp"
    feed = spark.createDataFrame(rnd.sample(changes, len(changes)), ddl)
    files = write_in_order(feed, f"{work}/files", ["clusterTime", "_id"], 16)
    assert [spark.read.parquet(f).count() for f in files] == [16, 16, 16, 12]
    documents = spark.createDataFrame(rnd.sample(stored, len(stored)), "coll string, fullDocument string")
    for part in (files[:1], files[1:]):
        add_files(spark, part, f"{work}/feed")
        event_store.start(documents, folder_stream(spark, f"{work}/feed", feed.schema, 1), f"{work}/out", f"{work}/c").awaitTermination()
        documents = documents.select("coll", F.raise_error(F.lit("read again")).cast("string").alias("fullDocument"))
    trails = defaultdict(list)
    for text in [d for _, d in stored] + [m[2] for m in changes if m[1] == "insert"]:
        found = json.loads(text)
        for relation in found["relationships"]:
            trails[relation["objectId"]].append(found["type"])
    pairs = Counter(pair for trail in trails.values() for pair in itertools.pairwise(trail))
    graph = models.latest_models(spark, f"{work}/out").first()
    assert {(p.source, p.target): p.frequency for p in graph.directlyFollows} == pairs
    assert graph.startActivities == Counter(t[0] for t in trails.values())
    assert graph.endActivities == Counter(t[-1] for t in trails.values())
    assert (graph.processedEvents, graph.device) == (sum(map(len, trails.values())), "c2")


def test_small_batches_of_changes_are_mined_at_once(spark):
    work = new_work_dir(spark, "test-small-batches")
    changes = [(f"m{i}", "insert", event(i, "ab"[i % 2], i, "o"), ("db", "c"), at(i)) for i in range(6)]
    feed = spark.createDataFrame(changes, "_id string, operationType string, fullDocument string, ns struct<db:string,coll:string>, clusterTime timestamp")
    add_files(spark, write_in_order(feed, f"{work}/files", ["clusterTime"], 2), f"{work}/feed")
    documents = spark.createDataFrame([("c", event(9, "s", 0, "o"))], "coll string, fullDocument string")
    event_store.start(documents, folder_stream(spark, f"{work}/feed", feed.schema, 1), f"{work}/out", f"{work}/c").awaitTermination()
    assert VersionedTable(spark, f"{work}/out/models").versions() == [0, 1]
    assert models.latest_models(spark, f"{work}/out").first().processedEvents == 7


def test_decoded_rows_are_computed_once(spark, envelopes):
    work, computed = new_work_dir(spark, "test-decoded"), spark.sparkContext.accumulator(0)
    df = spark.createDataFrame(envelopes, ENVELOPE_DDL)
    df.coalesce(1).write.parquet(f"{work}/feed")

    def decode(time):
        computed.add(1)
        return time

    decoded = folder_stream(spark, f"{work}/feed", df.schema).withColumn("ingestionTime", F.udf(decode, "timestamp")("ingestionTime"))
    reorder.start(decoded, f"{work}/out", f"{work}/c", decoded=True).awaitTermination()
    assert computed.value == len(envelopes)


def test_a_version_is_published_once(spark):
    feed = f"{new_work_dir(spark, 'test-feed')}/feed"
    for n in (5, 7):
        publish_once(spark, spark.range(n).repartition(3), feed, 0)
    publish_once(spark, spark.range(2), feed, 1)
    assert spark.read.parquet(published(feed)).count() == 7


def test_alerts_come_while_an_order_is_stalled(spark):
    work, hour, place = new_work_dir(spark, "test-stalled"), 3600, itertools.count()

    def alerts_after(version: int, *events) -> set[tuple]:
        """Publish made-up released rows of (view, order, activity, hour), run the query again and read its alerts."""
        rows = [(view, case, None, activity, at(h * hour), "d", 0, next(place), 0, at(h * hour), at(h * hour + 2400), 1)
                for view, case, activity, h in events]
        publish_once(spark, spark.createDataFrame(rows, reorder.RELEASED_DDL), f"{work}/released", version)
        stalled.start(spark, f"{work}/released", f"{work}/out", f"{work}/checkpoint").awaitTermination()
        found = stalled.alerts(spark, f"{work}/out").collect()
        assert len(found) == len({(r.case_id, r.stalled_since) for r in found})
        return {(r.case_id, (r.stalled_since - START).total_seconds() / hour, r.activity,
                 r.resumed_at and (r.resumed_at - START).total_seconds() / hour) for r in found}

    assert alerts_after(0, ("order", "a", "packed", 0), ("Order", "b", " Delivered ", 0), ("order", "c", "packed", 0), ("order", "c", "packed", 0),
                        ("item", "i", "packed", 0)) == set()
    assert alerts_after(1, ("order", "c", "sent", 8), ("machine", "m", "started", 9)) == {("a", 0, "packed", None)}
    assert alerts_after(2, ("order", "a", "sent", 12), ("order", "b", "returned", 12), ("machine", "m", "started", 16)) == {("a", 0, "packed", 12)}
    assert alerts_after(3, ("order", "a", "delivered", 30), ("machine", "m", "started", 60)) == {
        ("a", 0, "packed", 12), ("a", 12, "sent", 30), ("c", 8, "sent", None)}


def test_an_order_is_stalled_from_the_first_microsecond_on(spark):
    work = new_work_dir(spark, "test-stalled-exact")
    for version, (view, seconds) in enumerate((("order", 0), ("machine", 8 * 3600 + 5), ("machine", 8 * 3600 + 5 + 1e-6))):
        row = (view, "a", None, "packed", at(0), "d", 0, version, 0, at(seconds), at(seconds + 2400), 1)
        publish_once(spark, spark.createDataFrame([row], reorder.RELEASED_DDL), f"{work}/released", version)
        stalled.start(spark, f"{work}/released", f"{work}/out", f"{work}/checkpoint").awaitTermination()
        assert stalled.alerts(spark, f"{work}/out").count() == (version == 2)


def test_timers_run_whatever_state_store_the_session_uses(spark):
    key, work = "spark.sql.streaming.stateStore.providerClass", new_work_dir(spark, "test-state-store")
    before, other = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    row = ("order", "a", "e", "packed", at(0), "d", 0, 0, 0, at(0), at(2400), 1)
    publish_once(spark, spark.createDataFrame([row], reorder.RELEASED_DDL), f"{work}/released", 0)
    spark.conf.set(key, other)
    try:
        stalled.start(spark, f"{work}/released", f"{work}/out", f"{work}/checkpoint").awaitTermination()
        assert spark.conf.get(key) == other
    finally:
        spark.conf.set(key, before)


def test_cases_take_the_source_batches_of_a_micro_batch_in_turn(spark):
    """Time runs backwards from one source batch to the next; the first comes again at the end."""
    work = new_work_dir(spark, "test-source-batches")
    first, second, third = ([(4096 * b + i, 0, (f"e{b}{i}", a, at(100 - 10 * b + i), None, [("o", "order")]), "d", at(0))
                             for i, a in enumerate(activities)] for b, activities in enumerate(("ab", "cd", "e")))
    for rows in (first + second, third + first):
        df = spark.createDataFrame(rows, ENVELOPE_DDL).coalesce(1)
        df.write.mode("append").parquet(f"{work}/feed")
        stored_counts.start_offset_batches(folder_stream(spark, f"{work}/feed", df.schema), f"{work}/out", f"{work}/c").awaitTermination()
    got = stored_counts.latest_step_counts(spark, f"{work}/out").select("prev2_activity", "prev_activity", "activity", "n").collect()
    assert {tuple(r) for r in got} == {(None, None, "a", 1), (None, "a", "b", 1), ("a", "b", "c", 1), ("b", "c", "d", 1), ("c", "d", "e", 1)}


def test_only_large_micro_batches_are_searched_for_long_cases(spark, monkeypatch):
    work, searched = new_work_dir(spark, "test-long-cases"), []
    rows = [("order", f"o{i % 3}", f"e{i}", "abc"[i % 3 - i % 2], at(i), "d", i, 0, 0) for i in range(60)]
    log = spark.createDataFrame(rows, "object_view string, case_id string, event_id string, activity string, event_time timestamp, "
                                      "device string, source_offset long, source_partition int, rel_pos int")
    plain = case_fold.C.case_steps

    def case_steps(*args, split_rows, **options):
        searched.append(split_rows)
        return plain(*args, split_rows=split_rows, **options)

    monkeypatch.setattr(case_fold.C, "case_steps", case_steps)
    found = []
    for limit in (60, 8):
        monkeypatch.setattr(case_fold, "SPLIT_ROWS", limit)
        parts = [case_fold.follow_cases(spark, f"{work}/{limit}", log.where(some), version)
                 for version, some in enumerate(("source_offset < 30", "source_offset >= 30"))]
        found.append(sorted(map(tuple, parts[0].unionByName(parts[1]).collect()), key=repr))
    assert searched == [None, None, 8, 8] and found[0] == found[1] and len(found[0]) == 60


def test_log_rows_from_files_are_not_copied(spark, envelopes):
    work = new_work_dir(spark, "test-copies")
    spark.createDataFrame(envelopes, ENVELOPE_DDL).write.parquet(f"{work}/feed")
    reorder.start(folder_stream(spark, f"{work}/feed", spark.read.parquet(f"{work}/feed").schema), f"{work}/out", f"{work}/c1",
                  on_release=lambda rows, version: publish_once(spark, rows, f"{work}/released", version)).awaitTermination()
    reorder.finish(spark, f"{work}/out", on_release=lambda rows, version: publish_once(spark, rows, f"{work}/released", version))
    models.start_case_steps(spark, f"{work}/released", reorder.RELEASED_DDL, f"{work}/steps", f"{work}/c2").awaitTermination()
    assert models.case_steps(spark, f"{work}/steps").count() == reorder.read_output(spark, f"{work}/out", "released").count()
    assert not VersionedTable(spark, f"{work}/steps/rows").versions()
    assert not VersionedTable(spark, f"{work}/out/on_time").versions()
    late = reorder.read_output(spark, f"{work}/out", "late").count()
    assert 0 < late == len(envelopes) - reorder.read_output(spark, f"{work}/out", "on_time").count()

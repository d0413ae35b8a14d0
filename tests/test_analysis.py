"""Analyses of cases, alarms and deliveries against plain SQL."""

import datetime as dt

import pytest
from tracemine.operators.alarms import alarm_correlation
from tracemine.operators.forecast import forecast, next_activities
from tracemine.operators.linked import linked_objects

FOLDERS = ["sf0.01", "odd"]


def test_events_at_both_ends_of_the_interval_count(spark):
    at = dt.datetime(2024, 1, 1, 12)
    alarms = spark.createDataFrame([(0, i, "d", "hot", "same", at) for i in range(2)] + [(0, 2, None, "x", "x", at), (0, 3, "d", "x", "x", None)],
                                   "partition int, offset long, device string, alarm string, message string, alarmTime timestamp")
    times = [at + dt.timedelta(minutes=20 * sign, microseconds=us) for sign in (-1, 1) for us in (-1, 0, 1)]
    log = spark.createDataFrame([("v", "c", t, "d") for t in times] + [("v", "c", at, None)],
                                "object_view string, case_id string, event_time timestamp, device string")
    rows = alarm_correlation(alarms, log).collect()
    assert sorted((r.offset, r.n_events, r.first_event_time, r.last_event_time) for r in rows) == [
        (i, 4, at - dt.timedelta(minutes=20), at + dt.timedelta(minutes=20)) for i in range(2)]


def _groups(rows) -> set[tuple]:
    """Rows as expected of linked_objects, from (view, case, partition, offset), by merging groups."""
    group, envelopes = {}, {}
    for view, case, *place in rows:
        if view in ("order", "item", "parcel"):
            group.setdefault((view, case), {(view, case)})
            envelopes.setdefault(tuple(place), []).append((view, case))
    for first, *others in envelopes.values():
        for other in others:
            if group[other] is not group[first]:
                merged = group[first] | group[other]
                group.update(dict.fromkeys(merged, merged))
    return {(*thing, *min(members), len(members)) for thing, members in group.items()}


def test_long_chains_and_stars_are_one_group(spark):
    chain = [("order" if n % 2 else "item", f"{n * 37 % 101:03d}", 0, place) for place in range(100) for n in (place, place + 1)]
    star = [("parcel", name, 1, i) for i in range(60) for name in ("hub", f"p{i}")]
    rows = chain + star + [("machine", "m", 0, 5), ("machine", "m", 1, 5), ("order", "alone", 2, 0)]
    log = spark.createDataFrame(rows, "object_view string, case_id string, source_partition int, source_offset long")
    found = set(map(tuple, linked_objects(log).collect()))
    assert found == _groups(rows) and sorted({r[4] for r in found}) == [1, 61, 101]


def test_forecasts_go_by_the_path(spark):
    # made-up cases: what follows b depends on what came before it
    counts = spark.createDataFrame([("v", None, None, "a", 50), ("v", None, None, "c", 60), ("v", None, "a", "b", 50), ("v", None, "c", "b", 60),
                                    ("v", "a", "b", "x", 50), ("v", "c", "b", "y", 60)],
                                   "object_view string, prev2_activity string, prev_activity string, activity string, n long")
    steps = spark.createDataFrame([("v", "a", "b"), ("v", "c", "b"), ("v", "new", "b"), ("v", None, "a"), ("v", "b", "x"), ("w", None, "a")],
                                  "object_view string, prev_activity string, activity string")
    got = {tuple(r)[:3]: r.next_activity for r in forecast(steps, next_activities(counts)).collect()}
    assert got == {("v", "a", "b"): "x", ("v", "c", "b"): "y", ("v", "new", "b"): "y", ("v", None, "a"): "b", ("v", "b", "x"): "b",
                   ("w", None, "a"): None}

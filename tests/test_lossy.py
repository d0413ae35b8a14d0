"""Lossy counting in parallel equals the sequential algorithm on built streams."""

import datetime as dt
import math
import random

import pytest

from tracemine.operators import lossy as LO

BASE = dt.datetime(2024, 1, 1)


def _sequential(stream, eps):
    """The textbook one-pass algorithm: buckets of ceil(1/eps) items, eviction at bucket ends."""
    width = math.ceil(1 / eps)
    entries = {}
    for n, x in enumerate(stream, 1):
        b = math.ceil(n / width)
        if x in entries:
            entries[x][0] += 1
        else:
            entries[x] = [1, b - 1]
        if n % width == 0:
            entries = {k: v for k, v in entries.items() if v[0] + v[1] > b}
    return {k: tuple(v) for k, v in entries.items()}


@pytest.mark.parametrize("eps,chunk", [(0.25, 100_000), (0.1, 3), (0.05, 2), (0.02, 5)])
def test_parallel_equals_sequential(spark, eps, chunk):
    rnd = random.Random(11)
    rows, streams = [], {}
    for view, n in [("order", 300), ("machine", 120)]:
        # One frequent item, a few common ones and a long tail; some equal times.
        stream = [rnd.choice(["a"] * 6 + ["b", "c", "d"] + [f"t{i}" for i in range(30)])
                  for _ in range(n)]
        streams[view] = stream
        for i, x in enumerate(stream):
            rows.append((view, x, BASE + dt.timedelta(seconds=i // 3), i))
    df = spark.createDataFrame(rows, "object_view string, item string, t timestamp, seq long")
    got = {}
    for r in LO.evicting_counts(df, "object_view", ["item"], ["t", "seq"], eps, chunk).collect():
        got.setdefault(r.object_view, {})[r.item] = (r["count"], r.error)
    for view, stream in streams.items():
        mine = got.get(view, {})
        assert mine == _sequential(stream, eps)
        true = {x: stream.count(x) for x in set(stream)}
        for x, f in true.items():
            if f > eps * len(stream):
                assert x in mine
        for x, (count, error) in mine.items():
            assert count <= true[x] <= count + error and 0 <= error <= eps * len(stream)


def test_f6_example(spark):
    rows = [("v", x, BASE + dt.timedelta(seconds=i), i) for i, x in enumerate("aabcaadd")]
    df = spark.createDataFrame(rows, "object_view string, item string, t timestamp, seq long")
    got = {r.item: (r["count"], r.error)
           for r in LO.evicting_counts(df, "object_view", ["item"], ["t", "seq"], 0.25).collect()}
    assert got == {"a": (4, 0), "d": (2, 1)}


def test_evicting_activity_counts_keep_the_guarantee(spark, sf001):
    from tracemine.plans import mining
    got = {(r.object_view, r.item): (r["count"], r.error)
           for r in mining.evicting_activity_counts(spark, sf001).collect()}
    occ = {(r.object_view, r.activity): r.occurrences
           for r in mining.activity_counts(spark, sf001).collect()}
    n = {}
    for (view, _), f in occ.items():
        n[view] = n.get(view, 0) + f
    for (view, item), f in occ.items():
        if f > 0.001 * n[view]:
            assert (view, item) in got
        if (view, item) in got:
            count, error = got[(view, item)]
            assert count <= f <= count + error and 0 <= error <= 0.001 * n[view]

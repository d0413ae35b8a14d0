"""Repeated byte strings, held against a set of every window."""

import hashlib
import random

import numpy as np
import pytest

from tracemine.llm import suffix_dedup
from tracemine.llm.suffix_dedup import remove_repeats, sort_windows


def brute(rows, length=50):
    """Cut windows seen in documents with a smaller id, by a plain dictionary."""
    least = {}
    for i, text in rows:
        body = (text or "").encode()
        for p in range(len(body) - length + 1):
            w = body[p:p + length]
            least[w] = min(least.get(w, i), i)
    out = []
    for i, text in rows:
        body = (text or "").encode()
        gone = [False] * len(body)
        for p in range(len(body) - length + 1):
            if least[body[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and (not p or not gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return sorted(out)


def removed(docs, **options):
    rows = remove_repeats(docs, **options).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    return sorted(tuple(r) for r in rows.collect())


def test_small_cases(table):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=30))
    rows = [passage, "x" + passage[:49], "y" + passage[3:60] + "z", passage[:80] + passage[20:], passage, None, "", "ab" * 400,
            "ab" * 25, "ba" * 25, "ab" * 24 + "a", "é" * 3000, "é" * 24, "é" * 25]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            a = rng.randint(0, len(passage) - 40)
            parts += [" ".join(rng.choices(words, k=rng.randint(0, 20))), passage[a:a + rng.randint(30, 120)]]
        rows.append("".join(parts))
    ids = rng.sample(range(1000), len(rows))
    rows = list(zip(ids, rows))
    assert removed(table(rows)) == brute(rows)


@pytest.mark.parametrize("crowded", [0, 40, 400])
def test_windows_dealt_out_singly(table, monkeypatch, crowded):
    """Common passages with different surroundings and periodic texts, over several blocks."""
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 4000)
    rng = random.Random(crowded)
    passage = "Every document of this set quotes the same long passage somewhere in its middle. "
    rows = ["".join(rng.choices("abcdef ", k=rng.randint(0, 90))) + passage[rng.randint(0, 9):]
            + "".join(rng.choices("xyz", k=rng.randint(0, 60))) for _ in range(150)]
    rows += ["-=" * rng.randint(20, 400) + rng.choice("!?") for _ in range(20)]
    rows = list(zip(rng.sample(range(1000), len(rows)), rows))
    assert removed(table(rows), crowded=crowded) == brute(rows)


def test_sample_table(sample):
    rows = [(r.doc_id, r.text) for r in sample.select("doc_id", "text").collect()]
    assert removed(sample) == brute(rows)


def test_odd_rows(table, spark):
    text = "the same sentence stands in both rows, long enough to count as a repeat."
    # repeated ids don't remove from each other; a missing id comes last
    rows = removed(table([(1, text), (1, text), (2, text)]))
    assert [r[2] for r in rows] == [0, 0, len(text)]
    last = remove_repeats(table([(None, text), (7, text)])).select("row.doc_id", "n_removed").collect()
    assert {r[0]: r[1] for r in last} == {None: len(text), 7: 0}
    assert removed(table([])) == []
    extra = table([text, text]).selectExpr("*", "1 as block", "2 as n_removed", "3 as `odd.name`")
    got = remove_repeats(extra).select("row.*").first()
    assert (got.block, got.n_removed, got["odd.name"]) == (1, 2, 3)


def test_sort_windows():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2, (3000, 7)).astype(np.uint64)
    order, group = sort_windows(keys)
    rows = [tuple(keys[i].tolist()) for i in order]
    assert sorted(order.tolist()) == list(range(3000))
    same = [a == b for a, b in zip(rows, rows[1:])]
    assert same == (group[1:] == group[:-1]).tolist()
    assert rows == sorted(rows)

"""Fingerprints: estimates against exact shingle sets, and the order of documents."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tracemine.llm import queries
from tracemine.llm.fingerprints import fingerprint, likeness, with_next


def alike(a, b):
    """Exact share of common five-word shingles."""
    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_estimates(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for n in (3, 8, 30, 120, 400, 2000):
        for _ in range(12):
            a = rng.choices(words, k=n)
            b = a[:n - rng.randint(0, n // 2)] + rng.choices(words, k=rng.randint(0, n // 3))
            rows.append((" ".join(a), " ".join(b), alike(" ".join(a), " ".join(b))))
    docs = spark.createDataFrame(rows, "a string, b string, exact double").repartition(8)
    got = docs.select("exact", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    error = np.array([e - g for e, g in got])
    assert np.abs(error).mean() < 0.06 and abs(error.mean()) < 0.02 and np.abs(error).max() < 0.3
    assert all(g == 1 for e, g in got if e == 1)


def test_next_documents(table):
    ids = random.Random(1).sample(range(10_000), 300)
    rows = [(i, f"text of {i} " * (i % 9)) for i in ids] + [(20_000, None), (None, "no id")]
    got = with_next(table(rows), {"own": F.col("text")}).collect()
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    assert {r.row.doc_id: r.next.own for r in got} == {a[0]: b[1] for a, b in zip(rows, rows[1:] + rows[:1])}
    assert [r.next.own for r in with_next(table(["one"]), {"own": F.col("text")}).collect()] == ["one"]
    assert with_next(table([]), {"own": F.col("text")}).count() == 0
    assert sorted(r.next.own for r in with_next(table([(1, "a"), (1, "b"), (2, "c")]), {"own": F.col("text")}).collect()) == ["a", "b", "c"]


def test_whole_table(spark, sf0001):
    rows = sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, sf0001).collect()}
    texts = [r.text or "" for r in rows]
    assert len(got) == len(rows)
    for (i, _), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        edited = text[:len(text) - n] + after[:n]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(got[i].near_edited - alike(text, edited)) < 0.3 and abs(got[i].near_next - alike(text, after)) < 0.3

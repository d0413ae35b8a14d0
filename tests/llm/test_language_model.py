"""Language-model scores: plain counts by hand, normalisation, and held-out likelihood."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracemine.llm import language_model as lm
from tracemine.llm import queries


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_likelihood(spark, sf0001):
    got = {r.doc_id: r for r in queries.text_likelihoods(spark, sf0001).collect()}
    docs = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    counts = Counter(w for i, own in docs.items() if not got[i].held_out for w in own)
    total = sum(counts.values())
    assert len(got) == len(docs)
    for i, own in docs.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    word, context, count = lm._counted(rng.zipf(1.5, 4000).clip(max=300).astype(np.uint64), rng.integers(0, 900, 4000).astype(np.uint16),
                                       np.ones(4000, np.int64))
    group = lm.Group(word, context, count)
    customers = np.bincount(group.context, group.count, lm._CONTEXTS)
    def totals(low, mid, top):
        return [np.bincount(group.context, low, lm._CONTEXTS), np.bincount(group.upper & 255, mid, 256), np.array([top.sum()])]
    corpus = lm.Corpus(4000, len(group.words), customers, [0.7, 0.6, 0.5],
                       [totals(np.ones(len(group.pair)), np.ones(len(group.upper)), np.ones(len(group.words)))])
    tables = next(group.sweeps(corpus, 1))
    every = np.arange(-1, len(group.words))
    for c in (0, 5, 899, 60_000):
        p = group.probabilities(corpus, totals(*tables), tables, every, np.full(len(every), c))[0]
        assert p.sum() == pytest.approx(1) and p.min() > 0


def test_seating_matches_one_by_one():
    rng, exact = np.random.default_rng(3), []
    for _ in range(300):
        tables = 1
        for seated in range(1, 500):
            tables += rng.random() < 2.0 / (2.0 + seated - 0.5 * tables)
        exact.append(tables)
    got = lm.seat(np.full(300, 500), np.full(300, 2.0), 0.5, rng)
    assert got.mean() == pytest.approx(np.mean(exact), rel=0.1)


def test_odd_rows(table):
    docs = table([None, "", "One two\x0bthree", "one two three", (9, "same"), (9, "same"), (None, "no id"), "long " * 100_000])
    rows = lm.score(docs, F.col("doc_id") != 3).collect()
    assert len(rows) == 8
    got = {r.doc_id: r for r in rows}
    assert [got[i].n_tokens for i in (0, 1, 2, 3)] == [1, 1, 4, 4] and got[3].n_known == 4
    assert sum(r.doc_id == 9 and r.n_tokens == 2 for r in rows) == 2 and got[7].n_tokens == 100_001
    assert lm.score(table([]), F.lit(True)).count() == 0
    untrained = lm.score(table(["a b"]), F.lit(False)).first()
    assert untrained.n_known == 0 and untrained.base_score == untrained.score == 0

"""Quality scores: accuracy on held-out rows, and defined results for odd ones."""

import numpy as np

from tracemine.llm import quality, queries


def test_held_out_accuracy(spark, sf001):
    scored = queries.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").dropDuplicates(["doc_id"])
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scored.where("score between 0 and 1").count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, len(quality.FEATURES)))
    y = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)).astype(float)
    assert np.mean((quality.fit(x, y, pairs=0).score(x) > 0.5) == y) < 0.65
    model = quality.fit(x, y)
    assert model.pairs[0] == (2, 5) and np.mean((model.score(x) > 0.5) == y) > 0.9


def test_odd_rows(spark, table):
    docs = table([None, "", "x" * 100_000, "fine words stand here", "fine words stand here", (None, "no id")])
    empty = spark.createDataFrame([], "doc_id long, quality int")
    flat = quality.train(docs, empty)
    assert {r[0] for r in docs.select(flat.column("text")).collect()} == {0.5}
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, None), (3, 1), (3, 1), (4, 1), (None, 1), (99, 0)], "doc_id long, quality int")
    scores = docs.withColumn("score", quality.train(docs, labels).column("text")).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert quality.train(docs.limit(0), labels).base == 0.0

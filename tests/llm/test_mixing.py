"""Raked weights meet every marginal; sampling follows them."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tracemine.llm.mixing import kind_of_text, mix, rake


def test_marginals_are_met(spark):
    rows = [("a", "en", "x", 500), ("a", "fr", "x", 100), ("b", "en", "y", 50), ("b", "fr", "x", 80), (None, "en", "y", 30),
            (None, None, "x", 20), ("a", None, "y", 70)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": 0.5, "topic": 1.0}
    got = rake(cells, targets).collect()
    sums = defaultdict(float)
    for r in got:
        for name in targets:
            sums[name, r[name]] += r.weight / 850
    assert [sums["source", k] for k in ("a", "b", None)] == pytest.approx([0.5, 0.3, 0.2], abs=1e-3)
    root = {"en": 580 ** 0.5, "fr": 180 ** 0.5, None: 90 ** 0.5}
    assert [sums["lang", k] for k in root] == pytest.approx([v / sum(root.values()) for v in root.values()], abs=1e-3)
    assert sums["topic", "x"] == pytest.approx(700 / 850, abs=1e-3)


def test_sampling(spark, table):
    docs = table([(i, "word " * (20 + i % 7)) for i in range(6000)]).withColumn(
        "source", F.when(F.col("doc_id") % 4 == 0, "small").otherwise("large")).withColumn("weight", F.lit("own"))
    mixed = mix(docs, F.lit("one"), {"source": {"small": 0.5, "large": 0.5}, "lang": 1.0, "topic": 1.0})
    kept = {r[0]: r[1] for r in mixed.where("kept").groupBy("row.source").agg(F.sum("tokens")).collect()}
    assert mixed.count() == 6000 and kept["small"] / sum(kept.values()) == pytest.approx(0.5, abs=0.03)
    assert mixed.select("row.weight").distinct().collect() == [("own",)]


def test_odd_rows(table):
    docs = table([None, "", "a b", (None, "a b"), (5, "a"), (5, "a")]).withColumn(
        "lang", F.when(F.col("doc_id") == 5, None).otherwise("en"))
    targets = {"source": 0.5, "lang": 0.5, "topic": 0.5}
    rows = mix(docs, kind_of_text(), targets).collect()
    assert len(rows) == 6 and all(0 <= r.probability <= 1 for r in rows)
    assert all(r.kept for r in rows if r.tokens == 0)
    assert mix(table([]), kind_of_text(), targets).count() == 0

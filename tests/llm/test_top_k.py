"""Inner-product search, held against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracemine.llm.top_k import scaled, top_k


def brute(rows, k):
    out = []
    for i, (query, a) in enumerate(rows):
        if query is not None and query % 10 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), v is None, v) for j, (v, b) in enumerate(rows) if j != i]
            out += [(query, n + 1, v, -s) for n, (s, _, v) in enumerate(sorted(scores, key=lambda t: (t[0], t[1], t[2] or 0))[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("slices", [2, 3])
def test_equals_all_pairs(spark, slices):
    rng = np.random.default_rng(slices)
    centres = rng.normal(0, 300, (4, 9))
    rows = [(i, (centres[i % 4] + rng.normal(0, 200, 9)).astype(int).tolist()) for i in range(400)]
    rows += [(i, [0] * 9) for i in range(400, 440)] + [(500, [7]), (500, [7]), (None, [900] * 9), (510, [2**28] * 9)]
    docs = spark.createDataFrame(rows + [(520, None), (530, [None, 1])], "id long, vector array<long>")
    got = top_k(docs, "id % 10 = 0", 10, slices).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 10)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (10, [5, 6])], "id long, vector array<long>")
    assert sorted(map(tuple, top_k(docs, "id % 10 = 0").collect())) == [(0, 1, 10, 17), (0, 2, 1, 11), (10, 1, 1, 39), (10, 2, 0, 17)]
    assert top_k(docs.limit(0), "id % 10 = 0").count() == 0
    floats = spark.createDataFrame([([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None],), (None,)], "x array<float>")
    assert [r[0] for r in floats.select(scaled("x")).collect()] == [[512, -1], None, None, None, None]

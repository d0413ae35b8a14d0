"""Quality classifier: a generalised additive model with pairwise interactions.

Text statistics are cut into bins.  Boosting visits the features in turn, and each visit adds a
shallow tree to that feature's lookup table; afterwards the feature pairs that explain most of
what is left get two-dimensional tables in the same way.  A score is a sum of table entries, so
one can read from the tables what each feature adds.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

#: Labelled documents that a model is fitted on, at most: those with the smallest hashes.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 150, 0.1
THRESHOLD = 0.3

FEATURES = ("bytes", "words", "word_length", "capitals", "digits", "marks", "symbols", "exclamations", "bars",
            "full_stops", "line_breaks", "non_ascii", "different_words", "top_word", "doubled_words", "short_words",
            "repeated_lines")


def _class(chars: str) -> np.ndarray:
    table = np.zeros(256)
    table[list(chars.encode())] = 1
    return table


_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_CLASSES = np.stack([_class(x) for x in (_LOWER, _UPPER, _DIGITS, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", "#$%&*@^~<>=",
                                         "!", "|", ".?", "\n")] + [(np.arange(256) > 127).astype(float)], 1)


def statistics(text: str | None) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``."""
    body = (text or "").encode()
    words = body.split()
    n, size = max(1, len(words)), max(1, len(body))
    low, up, digit, marks, symbols, bang, bar, stop, line, high = (
        np.bincount(np.frombuffer(body, np.uint8), minlength=256) @ _CLASSES).tolist()
    counts = Counter(words)
    lines = body.split(b"\n")
    return [np.log1p(len(body)), np.log1p(len(words)), len(body) / n, up / max(1.0, low + up), digit / size, marks / size,
            symbols / size, bang / n, bar / n, stop / n, line / n, high / size, len(counts) / n ** 0.8,
            max(counts.values(), default=0) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            sum(len(w) < 4 for w in words) / n, 1 - len(set(lines)) / len(lines)]


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by feature pair."""
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[a], x[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], x[:, b], "right")]
        return _probability(total)

    def column(self, text: str | Column) -> Column:
        """Score of a text column."""
        def scores(texts: pa.Array) -> pa.Array:
            if not len(texts):
                return pa.array([], pa.float64())
            return pa.array(self.score(np.array([statistics(t) for t in texts.to_pylist()])))
        return arrow_udf(scores, "double")(text)


def _cuts(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, by bin, of a shallow tree on one feature's gradient sums."""
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
        if gain.max() > 1e-6:
            cut = int(gain.argmax()) + 1
            value = np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return value


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree that cuts each feature of a pair once, and its gain."""
    corner = [np.pad(np.cumsum(np.cumsum(x, 0), 1), ((1, 0), (1, 0))) for x in (g, h)]
    best, leaves = 0.0, np.zeros_like(g)
    for a in range(1, g.shape[0]):
        for b in range(1, g.shape[1]):
            four = [np.array([[c[a, b], c[a, -1] - c[a, b]],
                              [c[-1, b] - c[a, b], c[-1, -1] - c[a, -1] - c[-1, b] + c[a, b]]]) for c in corner]
            gain = _gain(*four).sum() - _gain(g.sum(), h.sum())
            if gain > best:
                best = gain
                sizes = [a, g.shape[0] - a], [b, g.shape[1] - b]
                leaves = np.repeat(np.repeat(four[0] / (four[1] + 1.0), sizes[0], 0), sizes[1], 1)
    return leaves, best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1).  Without rows of both
    labels, the score is the same for every text: the share of label 1, or one half."""
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    if len(np.unique(y)) < 2:
        return AdditiveModel([np.zeros(0)] * len(FEATURES), float(np.log(share / (1 - share))), [np.zeros(1)] * len(FEATURES))
    edges, wide = _cuts(x, BINS), _cuts(x, PAIR_BINS)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], wide)
    place = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    total = np.full(len(y), model.base)
    for _ in range(rounds):
        for j, at in enumerate(place):
            p, n = _probability(total), len(edges[j]) + 1
            step = RATE * _tree(np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n))
            model.tables[j] += step
            total += step[at]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(wide, x.T)]

    def sums(a: int, b: int):
        p, shape = _probability(total), (len(wide[a]) + 1, len(wide[b]) + 1)
        at = coarse[a] * shape[1] + coarse[b]
        return at, [np.bincount(at, w, shape[0] * shape[1]).reshape(shape) for w in (y - p, p * (1 - p))]

    gains = {(a, b): _pair_tree(*sums(a, b)[1])[1] for a, b in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=lambda k: (-gains[k], k))[:pairs]
    model.pair_tables = [np.zeros((len(wide[a]) + 1, len(wide[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 5):
        for table, (a, b) in zip(model.pair_tables, model.pairs):
            at, both = sums(a, b)
            step = RATE * _pair_tree(*both)[0]
            table += step
            total += step.ravel()[at]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to the texts of ``docs`` and ``labels`` (doc_id, quality).

    Uses the ``rows`` labelled ids with the smallest hashes, so the sample is bounded and the
    same on every run.  Null labels and ids without a document take no part.
    """
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    measure = arrow_udf(lambda texts: pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64())),
                        "array<double>")
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", measure("text").alias("x")).toPandas()
             .sort_values(["doc_id", "quality"], kind="stable"))
    x = np.array(found["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, (found["quality"].to_numpy() > 0).astype(float))

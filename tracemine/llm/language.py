"""Language identification with a convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of 256.  Filters two, three and four bytes wide slide
over each window, the strongest answer of each filter is kept, and a softmax layer turns those
into language probabilities.  A document gets the mean over all its windows.

The network is trained in numpy on labelled texts.  For scoring, embeddings and filters are
multiplied out into tables by byte and byte pair, so a filter costs one or two lookups a byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from tracemine.llm.tables import smallest_hashes

WINDOW, WIDTHS, FILTERS, DEPTH = 256, (2, 3, 4), 16, 8
#: Labelled documents that the network is trained on, at most (those with the smallest hashes),
#: and windows taken from each, evenly spread over its text.
TRAINING_ROWS, TRAINING_WINDOWS = 6000, 3
EPOCHS, BATCH, RATE = 6, 64, 0.005
UNKNOWN = "und"


def windows(body: bytes) -> np.ndarray:
    """A text's bytes as rows of one window each, the last filled up with zeros."""
    return np.frombuffer(body + bytes(-len(body) % WINDOW), np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    """The trained network: languages and parameters."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"embedding": rng.normal(0, 0.5, (256, DEPTH)), "bias": np.zeros(len(WIDTHS) * FILTERS),
                        "dense": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), "prior": np.zeros(len(languages))}
        for w in WIDTHS:
            self.weights[w] = rng.normal(0, (w * DEPTH) ** -0.5, (w, DEPTH, FILTERS))
        self.tables = None

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 4) -> None:
        """Adam on cross-entropy, every language with the same total weight."""
        rng, p, step = np.random.default_rng(seed), self.weights, 0
        share = 1 / np.bincount(y, minlength=len(self.languages)).clip(1)
        weight = share[y] / share[y].mean()
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = rng.permutation(len(x))
            for a in range(0, len(x), BATCH):
                rows = order[a:a + BATCH]
                step += 1
                for k, g in self._gradients(x[rows], y[rows], weight[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    p[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict:
        p, n = self.weights, len(x)
        seen, best, pooled = p["embedding"][x], [], []
        for w in WIDTHS:
            answer = sum(seen[:, k:WINDOW - w + 1 + k] @ p[w][k] for k in range(w))
            best.append(answer.argmax(1))
            pooled.append(answer.max(1))
        pooled = np.concatenate(pooled, 1) + p["bias"]
        active = np.maximum(pooled, 0)
        error = _softmax(active @ p["dense"] + p["prior"])
        error[np.arange(n), y] -= 1
        error *= (weight / n)[:, None]
        back = (error @ p["dense"].T) * (pooled > 0)
        out = {"dense": active.T @ error, "prior": error.sum(0), "bias": back.sum(0), "embedding": np.zeros_like(p["embedding"])}
        for i, w in enumerate(WIDTHS):  # only the strongest position of each filter learns
            own, out[w] = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(p[w])
            for k in range(w):
                at = np.take_along_axis(x, best[i] + k, 1)
                out[w][k] = np.einsum("nf,nfd->df", own, p["embedding"][at])
                np.add.at(out["embedding"], at, own[:, :, None] * p[w][k].T[None])
        return out

    def _build_tables(self) -> None:
        """Filter answers by byte pair: for widths 3 and 4, a second table adds the rest."""
        one = {w: [(self.weights["embedding"] @ self.weights[w][k]).astype(np.float32) for k in range(w)] for w in WIDTHS}
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        self.tables = {2: (pair(*one[2]), None), 3: (pair(*one[3][:2]), one[3][2]), 4: (pair(*one[4][:2]), pair(*one[4][2:]))}

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities of windows."""
        if self.tables is None:
            self._build_tables()
        out = np.empty((len(x), len(self.languages)))
        for a in range(0, len(x), BATCH):
            byte = np.ascontiguousarray(x[a:a + BATCH].T).astype(np.intp)
            pair, pooled = byte[:-1] * 256 + byte[1:], []
            for w in WIDTHS:
                head, rest = self.tables[w]
                n = WINDOW - w + 1
                answer = head.take(pair[:n], 0)
                if rest is not None:
                    answer += rest.take((byte if w == 3 else pair)[2:2 + n], 0)
                pooled.append(answer.max(0))
            active = np.maximum(np.concatenate(pooled, 1) + self.weights["bias"], 0)
            out[a:a + BATCH] = _softmax(active @ self.weights["dense"] + self.weights["prior"])
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of one whole text and its probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        body = text.encode()
        found = self.probabilities(windows(body))
        found[-1] *= (len(body) - 1) % WINDOW / WINDOW + 1 / WINDOW  # the last window counts by its bytes
        total = found.sum(0) / found.sum()
        return self.languages[int(total.argmax())], float(min(1.0, total.max()))

    def column(self, text: str | Column) -> Column:
        """Struct column ``lang_pred``, ``score`` of a text column."""
        def guess(texts: pa.Array) -> pa.Array:
            found = [self.predict(t) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                               pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])
        return arrow_udf(guess, "lang_pred string, score double")(text)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Train on the texts and non-null ``lang`` of ``docs``.

    Blank texts take no part, and copies count once.  Without any labelled text the network knows no language and
    answers ``und``.
    """
    def spread(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            cut = windows(text.encode())
            out.append([cut[i].tobytes() for i in sorted({len(cut) * k // TRAINING_WINDOWS for k in range(TRAINING_WINDOWS)})])
        return pa.array(out, pa.list_(pa.binary()))

    labelled = docs.select("text", "lang").where("lang is not null and trim(text) <> ''")
    chosen = (smallest_hashes(labelled, ["text", "lang"], rows)
              .select("lang", arrow_udf(spread, "array<binary>")("text").alias("cut")).orderBy("lang", "cut").toPandas())
    languages = sorted(chosen["lang"].unique())
    network = ByteNetwork(languages)
    if languages:
        pairs = [(w, languages.index(lang)) for lang, cut in zip(chosen["lang"], chosen["cut"]) for w in cut]
        network.fit(np.frombuffer(b"".join(w for w, _ in pairs), np.uint8).reshape(-1, WINDOW), np.array([y for _, y in pairs]))
    return network

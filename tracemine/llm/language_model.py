"""Scoring text with a hierarchical Pitman-Yor language model.

A word's context is the ending of the word before it.  Three levels of Chinese restaurants
share statistics: one restaurant for each two-byte ending, above them one for each last byte,
above those one for the whole corpus, and at the top all words alike.  Each training token is a
customer; how customers sit at tables is sampled, and every table sends one customer to the
restaurant above.  Predictions are averaged over several sampled seatings.

Words are dealt to groups by hash, with all of a word's customers at every level in one group.
Groups only need each other's table counts by restaurant, which is a small table, so one Gibbs
sweep is one pass over all groups.  A seating depends on its seed and the tables before it
alone, so later passes repeat it instead of storing it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemine.llm.suffix_dedup import mixed_bits, powers
from tracemine.llm.tables import pieces, stored, text_bytes

#: Text for each group of words, and of one pass and one message of the array code.
GROUP_BYTES, PASS_BYTES, PART_BYTES = 40 << 20, 1 << 20, 6 << 20
#: Sampled seatings, and how many of the last are averaged.
SWEEPS, AVERAGED = 4, 3
STRENGTH = 1.0

_BASE = 0xD6E8FEB86659FD93
_END = np.uint64(1)
_CONTEXTS = 1 << 16
_SUMS = ("n_tokens", "n_known", "rows", "base_score", "score")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of texts: number of the text, hash of the word, and context.

    Words are split at ASCII white space, A-Z in lower case, and an end follows the last one.
    """
    bodies = [(t or "").encode().lower() + b" " for t in texts]
    data = np.frombuffer(b"".join(bodies), np.uint8)
    edge = np.cumsum([len(b) for b in bodies])
    space = _SPACE[data]
    before = np.append(True, space[:-1])
    start, end = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    total = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers(pow(_BASE, -1, 2**64), len(data))))
    word = mixed_bits((total[end] - total[start]) * powers(_BASE, len(data))[start] + (end - start).astype(np.uint64))
    text = np.searchsorted(edge, start, "right")
    ending = data[end - 1].astype(np.uint16) | np.where(end - start > 1, data[end - 2].astype(np.uint16) << 8, 0).astype(np.uint16)
    # an end token after each text's last word, in place
    after = np.searchsorted(text, np.arange(len(texts)), "right")
    text, word, ending = np.insert(text, after, np.arange(len(texts))), np.insert(word, after, _END), np.insert(ending, after, 0)
    return text, word, np.append(np.uint16(0), ending[:-1]).astype(np.uint16)


def _messages(batches, names: list[str]):
    """Tokens of a stream of rows, some megabytes of text at a time, with the rows' columns."""
    rows: list[tuple] = []
    held = 0

    def message():
        found, first, size = [], 0, 0
        for i, row in enumerate(rows):
            size += len(row[0] or "")
            if size >= PASS_BYTES or i == len(rows) - 1:
                text, word, context = tokens([r[0] for r in rows[first:i + 1]])
                found.append((text + first, word, context))
                first, size = i + 1, 0
        return [np.concatenate(x) for x in zip(*found)], [r[1:] for r in rows]

    for batch in batches:
        for row in zip(*(batch[n].to_pylist() for n in names)):
            rows.append(row)
            held += len(row[0] or "")
            if held >= PART_BYTES:
                yield message()
                rows, held = [], 0
    if rows:
        yield message()


def _pack(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(x.tobytes())


def _unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join([zstandard.ZstdDecompressor().decompress(b) for b in table[name].to_pylist() if b]), kind)


def _slices(key: np.ndarray):
    """Runs of equal values in a sorted array: (value, slice)."""
    edge = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    for a, b in zip(edge, np.append(edge[1:], len(key)).astype(int)):
        yield int(key[a]), slice(a, b)


def _counted(word: np.ndarray, context: np.ndarray, count: np.ndarray):
    """Add up counts by word and context, in order of word and context."""
    order = np.lexsort((context, word))
    word, context, count = word[order], context[order], count[order]
    head = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1]))) if len(word) else np.zeros(0, int)
    return word[head], context[head], np.add.reduceat(count, head) if len(head) else count


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables that customers of each dish take, one sampled seating.

    ``pull`` is the weight of a new table: strength plus discounted tables, times the dish's
    probability in the parent restaurant.  The first 64 customers of a dish sit down one by one,
    later ones in parties of a sixteenth of those seated, who decide alike.
    """
    tables = np.ones(len(customers), np.int64)
    order = np.argsort(-customers, kind="stable")
    falling, seated, most = -customers[order], 1, int(customers.max(initial=0))
    while seated < most:
        rows = order[:np.searchsorted(falling, -seated)]  # dishes with more customers than that
        party = np.minimum(max(1, seated // 16) if seated >= 64 else 1, customers[rows] - seated)
        new = pull[rows] / (pull[rows] + seated - discount * tables[rows])
        tables[rows] += rng.binomial(party, new)
        seated += max(1, seated // 16) if seated >= 64 else 1
    return tables


@dataclass
class Corpus:
    """What groups of words know of each other."""
    tokens: int
    words: int
    customers: np.ndarray
    discounts: list[float]
    #: After each sweep: tables by two-byte ending, by last byte, and of the whole corpus.
    tables: list[list[np.ndarray]] = field(default_factory=list)


class Group:
    """The customers of one group's words, at all levels."""

    def __init__(self, word: np.ndarray, context: np.ndarray, count: np.ndarray):
        self.words, self.of = np.unique(word, return_inverse=True)
        self.context, self.count = context.astype(np.int64), count.astype(np.int64)
        self.pair = self.of * _CONTEXTS + self.context
        self.upper, self.to_upper = np.unique(self.of * 256 + (self.context & 255), return_inverse=True)
        self.to_word = self.upper // 256

    def levels(self, tables: np.ndarray, upper: np.ndarray):
        """Customers that tables send up: by last byte and word, and by word."""
        return (np.bincount(self.to_upper, tables, len(self.upper)).astype(np.int64),
                np.bincount(self.to_word, upper, len(self.words)).astype(np.int64))

    def sweeps(self, corpus: Corpus, seed: int):
        """Each sampled seating: tables at the three levels."""
        low = np.ones(len(self.pair), np.int64)
        mid, top = np.ones(len(self.upper), np.int64), np.ones(len(self.words), np.int64)
        for number, totals in enumerate(corpus.tables):
            rng = np.random.default_rng([seed, number])
            above = self.probabilities(corpus, totals, (low, mid, top), self.of, self.context)
            low = seat(self.count, (STRENGTH + corpus.discounts[0] * totals[0][self.context]) * above[1], corpus.discounts[0], rng)
            sent = np.bincount(self.to_upper, low, len(self.upper)).astype(np.int64)
            mid = seat(sent, (STRENGTH + corpus.discounts[1] * totals[1][self.upper & 255]) * above[2][self.to_word], corpus.discounts[1], rng)
            sent = np.bincount(self.to_word, mid, len(self.words)).astype(np.int64)
            top = seat(sent, np.full(len(sent), (STRENGTH + corpus.discounts[2] * totals[2][0]) / (corpus.words + 1)), corpus.discounts[2], rng)
            yield low, mid, top

    def probabilities(self, corpus: Corpus, totals: list[np.ndarray], tables, word: np.ndarray, context: np.ndarray):
        """Probability of words (numbers in ``words``, -1: unknown) in contexts, that in the
        restaurants by last byte, and that of all known words in the whole corpus."""
        low, mid, top = tables
        a, b, c = corpus.discounts
        up, root = self.levels(low, mid)
        everywhere = (STRENGTH + c * totals[2][0]) / (corpus.words + 1)
        all_mid = STRENGTH + totals[1].sum()
        whole = (root - c * top + everywhere) / all_mid
        base = np.append(whole, everywhere / all_mid)[word]
        last, count_by_last = context & 255, np.bincount(np.arange(_CONTEXTS) & 255, totals[0], 256)
        own = _found(self.upper, word * 256 + last, up - b * mid)
        middle = (own + (STRENGTH + b * totals[1][last]) * base) / (STRENGTH + count_by_last[last])
        own = _found(self.pair, word * _CONTEXTS + context, self.count - a * low)
        return (own + (STRENGTH + a * totals[0][context]) * middle) / (STRENGTH + corpus.customers[context]), middle, whole


def _found(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values by sorted key, zero where there is none."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def _by_restaurant(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (level, restaurant, number) of what isn't zero."""
    level = np.concatenate([np.full(np.count_nonzero(c), i, np.int32) for i, c in enumerate(columns)])
    return pa.RecordBatch.from_arrays([pa.array(level), pa.array(np.concatenate([np.flatnonzero(c) for c in columns])),
                                       pa.array(np.concatenate([c[c != 0] for c in columns]).astype(np.int64))], ["level", "restaurant", "n"])


def _sums(rows: DataFrame, sizes: list[int]) -> list[np.ndarray]:
    """Add up by restaurant; there are some 66,000 restaurants, whatever the corpus."""
    out = [np.zeros(s, np.int64) for s in sizes]
    for level, restaurant, n in rows.groupBy("level", "restaurant").agg(F.sum("n")).collect():
        out[level][restaurant] = n
    return out


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score whole texts with a model learnt from the rows where ``training`` is true.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts plus one) and
    ``score`` (log10 probability by the model).  Words that don't occur in training share the
    probability of one word.  A null or blank text is its end token alone.  Repeated rows are
    scored, and learnt from, as often as they occur.  An empty table gives no rows.
    """
    groups = pieces(text_bytes(docs), GROUP_BYTES)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("uid"),
                       F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches):
        for (_, word, context), _ in _messages(batches, ["text"]):
            word, context, n = _counted(word, context, np.ones(len(word), np.int64))
            order = np.argsort(word % np.uint64(groups), kind="stable")
            word, context, n = word[order], context[order], n[order]
            parts = [(g, _pack(word[s]), _pack(context[s]), _pack(n[s].astype(np.uint32))) for g, s in _slices(word % np.uint64(groups))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), *[pa.binary()] * 3))],
                                             ["number", "word", "context", "n"])

    def add(key, table):
        word, context, n = _counted(_unpack(table, "word", np.uint64), _unpack(table, "context", np.uint16),
                                    _unpack(table, "n", np.uint32).astype(np.int64))
        return pa.table({"number": pa.array([key[0].as_py()], pa.int32()), "tokens": pa.array([int(n.sum())]), "word": [_pack(word)],
                         "context": [_pack(context)], "n": [_pack(n)]})

    counts = stored(rows.where("training").select("text").mapInArrow(count, "number int, word binary, context binary, n binary")
                    .groupBy("number").applyInArrow(add, "number int, tokens long, word binary, context binary, n binary"))

    def group(table) -> Group:
        return Group(_unpack(table, "word", np.uint64), _unpack(table, "context", np.uint16), _unpack(table, "n", np.int64))

    def each(make):
        def batches(found):
            for batch in found:
                for i in range(batch.num_rows):
                    table = pa.Table.from_batches([batch.slice(i, 1)])
                    yield _by_restaurant(make(group(table), table["number"][0].as_py()))
        return counts.mapInArrow(batches, "level int, restaurant long, n long")

    def first(own: Group, _):
        up, root = own.levels(np.ones(len(own.pair)), np.ones(len(own.upper)))
        few = np.array([(c == n).sum() for c in (own.count, up, root) for n in (1, 2)] + [len(own.words)])
        return [np.bincount(own.context, own.count, _CONTEXTS), np.bincount(own.context, minlength=_CONTEXTS),
                np.bincount(own.upper & 255, minlength=256), np.array([len(own.words)]), few]

    customers, low, mid, top, few = _sums(each(first), [_CONTEXTS, _CONTEXTS, 256, 1, 7])
    discounts = [float(np.clip(few[i] / max(1, few[i] + 2 * few[i + 1]), 0.05, 0.95)) for i in (0, 2, 4)]
    corpus = Corpus(int(customers.sum()), int(few[6]), customers, discounts, [[low, mid, top]])
    for _ in range(SWEEPS - 1):
        def last(own: Group, seed: int):
            *_, (low, mid, top) = own.sweeps(corpus, seed)
            return [np.bincount(own.context, low, _CONTEXTS), np.bincount(own.upper & 255, mid, 256), np.array([top.sum()])]
        corpus.tables.append(_sums(each(last), [_CONTEXTS, 256, 1]))

    # groups with very common words are split by document, and each part gets the group's counts
    size = dict(counts.select("number", "tokens").collect())
    parts = [1 + size.get(g, 0) * groups // max(1, 2 * corpus.tokens) for g in range(groups)]
    offset = np.cumsum([0, *parts])

    def deal(batches):
        for (text, word, context), ids in _messages(batches, ["text", "uid"]):
            uid = np.array([i[0] for i in ids], np.int64)
            number = (word % np.uint64(groups)).astype(np.int64)
            number = offset[number] + int(uid[0] & 0xFFFFFF) % np.asarray(parts)[number]
            order = np.lexsort((text, context, word, number))
            text, word, context, number = text[order], word[order], context[order], number[order]
            out = [(g, _pack(word[s]), _pack(context[s]), _pack(text[s].astype(np.uint32)), _pack(uid)) for g, s in _slices(number)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))],
                                             ["part", "word", "context", "text", "uid"])

    def predict(model, found):
        own = group(model)
        seed = model["number"][0].as_py() if model.num_rows else 0
        seatings = [(corpus.tables[min(i + 1, SWEEPS - 1)], t) for i, t in enumerate(own.sweeps(corpus, seed)) if i >= SWEEPS - AVERAGED]

        def mean(number, context):
            return sum(own.probabilities(corpus, totals, tables, number, context)[0] for totals, tables in seatings) / AVERAGED

        learnt = np.append(mean(own.of, own.context), 0.0)
        seen = np.append(np.bincount(own.of, own.count, len(own.words)), 0)
        plain = np.log10((seen + 1) / (corpus.tokens + corpus.words + 1))
        ids, sums = [np.zeros(0, np.int64)], [np.zeros((len(_SUMS), 0))]
        for i in range(found.num_rows):  # one message at a time
            one = found.slice(i, 1)
            word, context = _unpack(one, "word", np.uint64), _unpack(one, "context", np.uint16).astype(np.int64)
            text, uid = _unpack(one, "text", np.uint32), _unpack(one, "uid", np.int64)
            number = np.searchsorted(own.words, word)
            known = np.append(own.words, np.uint64(0))[number] == word if len(own.words) else np.zeros(len(word), bool)
            number = np.where(known, number, -1)
            pair = number * _CONTEXTS + context
            at = np.searchsorted(own.pair, pair)
            new = np.append(own.pair, -1)[at] != pair
            likely = learnt[at]
            other, back = np.unique(pair[new], return_inverse=True)
            likely[new] = mean(other // _CONTEXTS, other % _CONTEXTS)[back]
            own_sums = np.stack([np.bincount(text, w, len(uid)) for w in (None, known, word == _END, plain[number], np.log10(likely))])
            ids.append(uid[own_sums[0] > 0])
            sums.append(own_sums[:, own_sums[0] > 0])
        ids, sums = np.concatenate(ids), np.concatenate(sums, 1)
        # one message for each set of documents, not one row for each document and group
        home = ids % groups
        order = np.argsort(home, kind="stable")
        ids, sums = ids[order], sums[:, order]
        out = [(h, _pack(ids[s]), _pack(np.ascontiguousarray(sums[:, s]))) for h, s in _slices(home[order])]
        return pa.table({n: pa.array([r[i] for r in out], t) for i, (n, t) in
                         enumerate((("home", pa.int32()), ("uid", pa.binary()), ("sums", pa.binary())))})

    def total(table):
        ids, of = np.unique(_unpack(table, "uid", np.int64), return_inverse=True)
        sums = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(b)).reshape(len(_SUMS), -1)
                               for b in table["sums"].to_pylist()], 1)
        return pa.table({"uid": ids} | {n: np.bincount(of, x, len(ids)) for n, x in zip(_SUMS, sums)})

    dealt = rows.select("text", "uid").mapInArrow(deal, "part int, word binary, context binary, text binary, uid binary")
    ranges = F.array(*[F.sequence(F.lit(int(a)), F.lit(int(b) - 1)) for a, b in zip(offset, offset[1:])])
    models = counts.withColumn("part", F.explode(F.get(ranges, F.col("number"))))
    sums = (models.groupBy("part").cogroup(dealt.groupBy("part"))
            .applyInArrow(predict, "home int, uid binary, sums binary")
            .groupBy("home").applyInArrow(total, "uid long, " + ", ".join(f"{c} double" for c in _SUMS)))
    return (rows.select("doc_id", "uid").join(sums, "uid")
            .select("doc_id", *[(F.col(c) / F.col("rows")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                    F.lit(corpus.tokens).cast("long").alias("train_tokens"),
                    *[(F.col(c) / F.col("rows")).alias(c) for c in ("base_score", "score")]))

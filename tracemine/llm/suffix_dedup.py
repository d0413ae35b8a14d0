"""Remove byte strings that an earlier document already holds, by suffix sorting.

Every string of ``length`` bytes (50) that also starts in a document with a smaller
``doc_id`` is removed, wherever it lies; strings are judged on the input texts.

A suffix array over a whole corpus can't be sorted on one machine, so the suffixes are
dealt out by content.  All windows of 50 bytes that share their smallest 16-byte hash (the
*anchor*) stand in one run of text, and equal windows always have equal anchors:

1. each block of documents sends the anchors that it holds, once each;
2. anchors found in two documents or more go back to their blocks;
3. the blocks send the runs of text around those anchors, each different run once with its
   smallest doc_id, so a passage found in every document costs one row a block;
4. where an anchor has several different runs, their suffixes are sorted (deep-shallow
   sorting, ``sort_windows``), which brings equal windows together with their smallest
   doc_id; the blocks get back what an earlier document holds;
5. the blocks mark and cut the covered bytes.

A common passage meets different text at each of its ends, and periodic text makes long runs, so
one anchor can stand for any number of different windows.  Such *crowded* anchors are known after
step 2; their windows are then sent one by one, dealt out by their own content.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemine.llm.tables import LAST_ID, pieces, text_bytes

#: Bytes under one anchor hash.
ANCHOR = 16
#: Text of one block of documents, and of one pass of the array code.
BLOCK_BYTES, PASS_BYTES = 8 << 20, 1 << 18
#: Windows in the different runs of one anchor, over all blocks, from which they are dealt out singly.
CROWDED = 1 << 17
#: Leading 8-byte keys that multikey quicksort compares before blind tries take over.
SHALLOW_KEYS = 2

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = 2**64 - 1


def mixed_bits(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits, in place."""
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _window_minima(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the smallest hash of the 16-byte strings in it."""
    h, span = data.astype(np.uint64), 1
    while span < ANCHOR:
        h = h[:-span] * np.uint64(pow(_BASE, span, 2**64)) + h[span:]
        span *= 2
    h, span, want = mixed_bits(h), 1, length - ANCHOR + 1
    while span * 2 <= want:
        h, span = np.minimum(h[:-span], h[span:]), span * 2
    return np.minimum(h[:len(h) - (want - span)], h[want - span:]) if want > span else h


def runs(texts: list[bytes], length: int):
    """Runs of windows that share an anchor: (text number, start, number of windows,
    anchor, key of the run's content), for texts of ``length`` bytes or more."""
    found, part, size = [], [], 0
    order = [i for i, t in enumerate(texts) if len(t) >= length]
    for at, i in enumerate(order):
        part.append(i)
        size += len(texts[i])
        if size >= PASS_BYTES or at == len(order) - 1:
            found.append(_runs(texts, part, length))
            part, size = [], 0
    if not found:
        return [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    return [np.concatenate(x) for x in zip(*found)]


def _runs(texts: list[bytes], part: list[int], length: int):
    data = np.frombuffer(b"".join([texts[i] for i in part]), np.uint8)
    ends = np.cumsum([len(texts[i]) for i in part])
    starts = np.concatenate([[0], ends[:-1]])
    least = _window_minima(data, length)
    edge = np.zeros(len(least) + 1, bool)
    edge[1:-1] = least[1:] != least[:-1]
    edge[starts] = True
    edge[ends - length + 1] = True  # the first window that leaves its document
    first = np.flatnonzero(edge)
    count = np.diff(np.append(first, len(least)))
    doc = np.searchsorted(ends, first, "right").clip(max=len(part) - 1)
    ok = first + length <= ends[doc]
    first, count, doc = first[ok], count[ok], doc[ok]
    # hash of each run's bytes from prefix sums: sum of byte * base^-position, scaled back
    back = powers(pow(_BASE, -1, 2**64), len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * back)])
    key = (total[first + count + length - 1] - total[first]) * powers(_BASE, len(data))[first]
    key = mixed_bits(key ^ mixed_bits(least[first] + count.astype(np.uint64)))
    return np.asarray(part)[doc], first - starts[doc], count, least[first], key


def sort_windows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order windows given as rows of big-endian 8-byte keys; returns the order and, in that
    order, the number of the group of equal windows that each belongs to.

    Deep-shallow sorting: multikey quicksort orders by the leading keys, one key at a time
    within groups that are equal so far.  Groups that are still undecided share a long prefix;
    each becomes a blind trie, which skips to the first key where its members differ and
    branches there.  All tries grow one level at a time, so the work stays in array code.
    """
    n, width = keys.shape
    order, group = np.arange(n), np.zeros(n, np.int64)

    def split(rows: np.ndarray, by: np.ndarray) -> None:
        """Reorder the positions ``rows`` (whole groups) by key and renumber their groups."""
        again = np.lexsort((by, group[rows]))
        order[rows], by, own = order[rows[again]], by[again], group[rows]
        new = np.append(True, (by[1:] != by[:-1]) | (own[1:] != own[:-1]))
        group[rows] = np.maximum.accumulate(np.where(new, rows, 0))  # named by its first position

    open_ = np.arange(n)
    for depth in range(min(SHALLOW_KEYS, width)):
        if not len(open_):
            return order, group
        split(open_, keys[order[open_], depth])
        same = np.append(group[1:] == group[:-1], False)
        open_ = np.flatnonzero(same | np.append(False, same[:-1]))
    while len(open_):
        head = keys[order[group[open_]]]
        differs = keys[order[open_]] != head
        column = np.where(differs.any(1), differs.argmax(1), width)
        start = np.flatnonzero(np.append(True, group[open_][1:] != group[open_][:-1]))
        branch = np.repeat(np.minimum.reduceat(column, start), np.diff(np.append(start, len(open_))))
        open_, branch = open_[branch < width], branch[branch < width]  # the rest are equal throughout
        if len(open_):
            split(open_, keys[order[open_], branch])
            same = np.append(group[1:] == group[:-1], False)
            open_ = open_[(same | np.append(False, same[:-1]))[open_]]
    return order, group


def _earliest(data: np.ndarray, at: np.ndarray, count: np.ndarray, doc: np.ndarray, length: int):
    """Smallest doc_id that holds each window of the given runs: run numbers, offsets, ids."""
    run = np.repeat(np.arange(len(at)), count)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    start = at[run] + offset
    width = -(-length // 8)
    keys = np.zeros((len(run), width * 8), np.uint8)
    for i in range(length):
        keys[:, i] = data[start + i]
    order, group = sort_windows(keys.view(np.uint64).byteswap(inplace=True))
    head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.minimum.reduceat(doc[run][order], head)
    out = np.empty(len(run), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(head, len(run))))
    return run, offset, out


def _by_bucket(anchor: np.ndarray, buckets: int):
    """Sort rows by bucket; yields (bucket, row numbers)."""
    bucket = (anchor % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for a, b in zip(edges, np.append(edges[1:], len(order)).astype(int)):
        yield int(bucket[order[a]]), order[a:b]


def _array(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ANCHORS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("anchors", pa.binary()), ("shared", pa.binary()),
                      ("long", pa.binary()), ("excess", pa.binary())])
_FOUND = pa.schema([("block", pa.int32()), ("anchors", pa.binary()), ("crowded", pa.binary())])
_RUNS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("anchor", pa.binary()), ("key", pa.binary()),
                   ("doc", pa.binary()), ("windows", pa.binary()), ("data", pa.binary()), ("crowded", pa.binary())])
_EARLIER = pa.schema([("block", pa.int32()), ("key", pa.binary()), ("first", pa.binary()), ("last", pa.binary()),
                      ("doc", pa.binary()), ("crowded", pa.binary())])


def _texts(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    ids = table["id"].to_numpy().astype(np.int64)
    return [t or b"" for t in table["content"].to_pylist()], ids


def _windows_apart(texts, found, crowded, length):
    """Split the runs under ``crowded`` anchors into single windows, each with its own key."""
    many = np.isin(found[3], crowded)
    if not many.any():
        return found
    text, start, count, anchor, _ = (x[many] for x in found)
    size = count + length - 1
    data = np.frombuffer(b"".join([texts[t][s:s + n] for t, s, n in
                                   zip(text.tolist(), start.tolist(), size.tolist())]), np.uint8)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(size) - size, count) + offset
    key = np.zeros(len(at), np.uint64)
    for i in range(length):
        key *= np.uint64(_BASE)
        key += data[i:][at]
    anchor = np.repeat(anchor, count)
    apart = (np.repeat(text, count), np.repeat(start, count) + offset, np.ones(len(at), np.int64), anchor,
             mixed_bits(key ^ mixed_bits(anchor.copy())))
    return [np.concatenate([x[~many], y]) for x, y in zip(found, apart)]


def _unique_runs(texts, ids, length, crowded):
    """Different runs of a block: first occurrence, and the smallest id that holds it."""
    text, start, count, anchor, key = _windows_apart(texts, runs(texts, length), crowded, length)
    _, first, back = np.unique(key, return_index=True, return_inverse=True)
    least = np.full(len(first), LAST_ID)
    np.minimum.at(least, back, ids[text])
    return text, start, count, anchor, key, first, back, least


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True, crowded: int = CROWDED) -> DataFrame:
    """Cut every string of ``length`` bytes that a document with a smaller doc_id also holds.

    Returns one row per input row: ``row`` (a struct of the input's other columns, under their
    own names), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``
    and, if asked for, ``kept``: the remaining
    text, without characters of which a part was cut.  A null text counts as empty.  Rows that
    share a doc_id don't remove from each other.  Rows without a doc_id come after all others.
    An empty table gives no rows.  ``crowded`` changes how the work is dealt out, not the result.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    buckets, usual = pieces(text_bytes(docs), BLOCK_BYTES), length - ANCHOR + 1
    other = [c for c in docs.columns if c != "text"]
    source = docs.select(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(buckets)).cast("int").alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.col("text").cast("binary").alias("content"),
        F.struct(*[F.col(f"`{c}`") for c in other]).alias("row"))

    def anchors(key, table):
        texts, _ = _texts(table)
        text, _, count, anchor, run = runs(texts, length)
        _, first = np.unique(run, return_index=True)
        long, of = np.unique(anchor[first], return_inverse=True)
        excess = np.bincount(of, count[first], len(long)).astype(np.int64) - usual
        long, excess = long[excess > 0], excess[excess > 0]
        long = {b: (long[i].tobytes(), excess[i].tobytes()) for b, i in _by_bucket(long, buckets)}
        order = np.lexsort((text, anchor))
        anchor, text = anchor[order], text[order]
        new = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
        again = np.unique(anchor[1:][(anchor[1:] == anchor[:-1]) & (text[1:] != text[:-1])])
        again = {b: again[i].tobytes() for b, i in _by_bucket(again, buckets)}
        anchor = anchor[new]
        return _rows(_ANCHORS, [(b, key[0].as_py(), anchor[i].tobytes(), again.get(b, b""), *long.get(b, (b"", b"")))
                                for b, i in _by_bucket(anchor, buckets)])

    def repeated(table):
        every = np.sort(_array(table, "anchors", np.uint64))
        long, of = np.unique(_array(table, "long", np.uint64), return_inverse=True)
        windows = np.bincount(of, _array(table, "excess", np.int64), len(long))
        windows += usual * (np.searchsorted(every, long, "right") - np.searchsorted(every, long))
        many = long[windows > crowded]
        twice = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], _array(table, "shared", np.uint64)]))
        out = []
        for block, own in zip(table["block"].to_pylist(), table["anchors"].to_pylist()):
            own = np.frombuffer(own, np.uint64)
            own = own[np.isin(own, twice, assume_unique=True)]
            out.append((block, own.tobytes(), own[np.isin(own, many, assume_unique=True)].tobytes()))
        return _rows(_FOUND, [x for x in out if x[1]])

    def shared_runs(key, table, found):
        texts, ids = _texts(table)
        many = _array(found, "crowded", np.uint64)
        text, start, count, anchor, keys, first, _, least = _unique_runs(texts, ids, length, many)
        wanted = np.isin(anchor[first], _array(found, "anchors", np.uint64))
        first, least = first[wanted], least[wanted]
        out = []
        by = np.where(np.isin(anchor[first], many), keys[first], anchor[first])
        for b, i in _by_bucket(by, buckets):
            f = first[i]
            data = b"".join([texts[t][s:s + n] for t, s, n in
                             zip(text[f].tolist(), start[f].tolist(), (count[f] + length - 1).tolist())])
            out.append((b, key[0].as_py(), anchor[f].tobytes(), keys[f].tobytes(), least[i].tobytes(),
                        count[f].astype(np.uint32).tobytes(), pa.compress(data, "zstd", asbytes=True),
                        b"" if out else many.tobytes()))
        return _rows(_RUNS, out)

    def earlier(table):
        anchor, key, doc = (_array(table, n, t) for n, t in (("anchor", np.uint64), ("key", np.uint64), ("doc", np.int64)))
        count = _array(table, "windows", np.uint32).astype(np.int64)
        sizes = [int((np.frombuffer(w, np.uint32).astype(np.int64) + length - 1).sum()) for w in table["windows"].to_pylist()]
        data = np.frombuffer(b"".join([pa.decompress(d, n, "zstd", asbytes=True)
                                       for d, n in zip(table["data"].to_pylist(), sizes)]), np.uint8)
        block = np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["key"].to_pylist()])
        at = np.cumsum(count + length - 1) - (count + length - 1)
        _, first, back = np.unique(key, return_index=True, return_inverse=True)
        least = np.full(len(first), LAST_ID)
        np.minimum.at(least, back, doc)
        _, of, per = np.unique(anchor[first], return_inverse=True, return_counts=True)
        single = per[of] == 1
        # spans of windows with one smallest id each, by run
        run, low, high, ids = (np.flatnonzero(single), np.zeros(single.sum(), np.int64),
                               count[first[single]] - 1, least[single])
        several = np.flatnonzero(~single)
        if len(several):
            f = first[several]
            r, offset, who = _earliest(data, at[f], count[f], least[several], length)
            edge = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (who[1:] != who[:-1])))
            last = np.append(edge[1:], len(r)) - 1
            run, low, high, ids = (np.concatenate(x) for x in (
                (run, several[r[edge]]), (low, offset[edge]), (high, offset[last]), (ids, who[edge])))
        order = np.argsort(run, kind="stable")
        run, low, high, ids = run[order], low[order], high[order], ids[order]
        begin, end = np.searchsorted(run, back), np.searchsorted(run, back, "right")
        n = end - begin
        sent = np.repeat(np.arange(len(key)), n)
        span = np.arange(len(sent)) - np.repeat(np.cumsum(n) - n, n) + begin[sent]
        useful = ids[span] < doc[sent]
        sent, span = sent[useful], span[useful]
        out = [(b, b"", b"", b"", b"", many) for b, many in
               zip(table["block"].to_pylist(), table["crowded"].to_pylist()) if many]
        order = np.argsort(block[sent], kind="stable")
        sent, span = sent[order], span[order]
        edges = np.flatnonzero(np.append(True, np.diff(block[sent]) != 0)) if len(sent) else []
        for a, b in zip(edges, np.append(edges[1:], len(sent)).astype(int)):
            s, p = sent[a:b], span[a:b]
            out.append((int(block[s[0]]), key[s].tobytes(), low[p].astype(np.uint32).tobytes(),
                        high[p].astype(np.uint32).tobytes(), ids[p].tobytes(), b""))
        return _rows(_EARLIER, out)

    def cut(table, known):
        texts, ids = _texts(table)
        text, start, count, _, keys, first, back, least = _unique_runs(
            texts, ids, length, _array(known, "crowded", np.uint64))
        low, high = (_array(known, n, np.uint32).astype(np.int64) for n in ("first", "last"))
        known_key, doc = _array(known, "key", np.uint64), _array(known, "doc", np.int64)
        own = ids[text]
        whole = np.flatnonzero(least[back] < own)
        begin, end = start[whole], start[whole] + count[whole] + length - 1
        order = np.argsort(known_key, kind="stable")
        a, b = (np.searchsorted(known_key[order], keys, side) for side in ("left", "right"))
        n = b - a
        run = np.repeat(np.arange(len(keys)), n)
        entry = order[np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n) + a[run]]
        useful = doc[entry] < own[run]
        run, entry = run[useful], entry[useful]
        del order, a, b, n, useful, keys, back
        of = np.concatenate([text[whole], text[run]])
        begin = np.concatenate([begin, start[run] + low[entry]])
        end = np.concatenate([end, start[run] + high[entry] + length])
        del text, start, count, own, whole, run, entry
        order = np.argsort(of, kind="stable")
        of, begin, end = of[order], begin[order], end[order]
        edges = np.searchsorted(of, np.arange(len(texts) + 1))
        removed, spans, digests, kept = [], [], [], []
        for i, body in enumerate(texts):
            x, y = edges[i], edges[i + 1]
            gone = fragments = 0
            if x < y:
                depth = np.zeros(len(body) + 1, np.int32)
                np.add.at(depth, begin[x:y], 1)
                np.add.at(depth, end[x:y], -1)
                covered = np.cumsum(depth[:-1]) > 0
                gone = int(covered.sum())
                fragments = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                body = np.frombuffer(body, np.uint8)[~covered].tobytes()
            removed.append(gone)
            spans.append(fragments)
            digests.append(hashlib.sha256(body).hexdigest())
            kept.append(body.decode(errors="ignore"))
        columns = {"row": table["row"], "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                   "kept_sha256": pa.array(digests, pa.string())}
        return pa.table(columns | ({"kept": pa.array(kept, pa.string())} if with_text else {}))

    def spark_schema(schema: pa.Schema) -> str:
        return ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in schema)

    blocks = source.groupBy("block")
    found = (blocks.applyInArrow(anchors, spark_schema(_ANCHORS))
             .groupBy("bucket").applyInArrow(repeated, spark_schema(_FOUND)))
    known = (blocks.cogroup(found.groupBy("block")).applyInArrow(shared_runs, spark_schema(_RUNS))
             .groupBy("bucket").applyInArrow(earlier, spark_schema(_EARLIER)))
    result = T.StructType([source.schema["row"], *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept_sha256", T.StringType()),
                           *[T.StructField("kept", T.StringType())] * with_text])
    return blocks.cogroup(known.groupBy("block")).applyInArrow(cut, result)

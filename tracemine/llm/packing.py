"""Packing token sequences: best-fit decreasing.

Documents are tokenized and end with an end token.  A document longer than a window is first
cut into full windows; what remains is placed, longest first, into the open window that it
fills most tightly, found with a segment tree over remaining capacities.  Each task packs some
ten thousand pieces of its own, so windows left partly open are few.
"""

from __future__ import annotations

from binascii import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.llm.tables import pieces, stored
from tracemine.llm.tokens import encoder, vocabulary

WINDOW, END = 2048, 1
#: Pieces that one task packs together.
GROUP_PIECES = 40_000


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """Place pieces in the given order: window number and offset for each."""
    size = 1 << (window - 1).bit_length()
    tree = [0] * (2 * size)  # open windows below each node; leaf i: those with i tokens left
    open_: list[list[int]] = [[] for _ in range(size)]
    place, offset, used = [], [], 0

    def add(i: int, by: int) -> None:
        i += size
        while i:
            tree[i] += by
            i >>= 1

    for length in lengths:
        i = size + length if length < size else 0
        if i and not tree[i]:
            while i > 1 and (i & 1 or not tree[i + 1]):
                i >>= 1
            i = i + 1 if i > 1 else 0
            while i and i < size:
                i = 2 * i if tree[2 * i] else 2 * i + 1
        if i:
            left = i - size
            number = open_[left].pop()
            add(left, -1)
        else:
            left, number, used = window, used, used + 1
        place.append(number)
        offset.append(window - left)
        left -= length
        if left:
            open_[left].append(number)
            add(left, 1)
    return place, offset


def token_pieces(docs: DataFrame, file_text: str, window: int = WINDOW) -> DataFrame:
    """Cut each document's ids, with the end token, into full windows and a rest."""
    def batches(found):
        encode = encoder(file_text).ids
        for batch in found:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + END.to_bytes(4, "little")
                n = len(ids) // 4
                out += [(doc, s, min(window, n - s), crc32(ids[4 * s:4 * (s + window)]), n) for s in range(0, n, window)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out
                                             else [pa.array([], pa.int64())] * 5, names)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(batches, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document goes.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  A null or empty
    text is its end token alone.  Rows with the same or no doc_id are packed as documents of
    their own.  An empty table gives no rows.
    """
    if window < 2:
        raise ValueError("a window holds two tokens or more")
    parts = stored(token_pieces(docs, vocabulary(tokenizer_file), window))
    groups = pieces(parts.count(), GROUP_PIECES)
    grouped = parts.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def place(table):
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"),
                               ("ids_crc32", "ascending")])
        number, offset = best_fit(table["length"].to_pylist(), window)
        first = table["group"][0].as_py() << 32
        return (table.drop_columns("group").append_column("sequence_id", pa.array(np.array(number, np.int64) + first))
                .append_column("offset", pa.array(offset, pa.int64())))

    return grouped.groupBy("group").applyInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

"""SimHash near-duplicates: fingerprints that differ in few bits, linked into groups.

A fingerprint has a bit set if the bit is set in over half of the hashes of the text's word
shingles.  Fingerprints within ``distance`` bits (3) are linked; a component is whatever can
be reached over links.

Pairs are found with the pigeonhole principle: of six blocks, three changed bits leave three
blocks or more as they were, so a close pair agrees on one of the twenty choices of three
blocks.  Equal fingerprints are one row before that.  Inside a bucket of equal blocks, close
fingerprints are joined into trees, so a bucket gives fewer links than it has rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.llm.tables import stored

BLOCKS = 6
#: Fingerprints of one bucket that are compared pair by pair; larger buckets are split again.
PAIRWISE = 512


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's shingles: words split at ASCII white space, A-Z in lower case."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(parts) - words + 1)
    for at in range(0, total, 1 << 16):  # bounded memory for very long texts
        chunk = parts[at:at + (1 << 16) + words - 1]
        if len(parts) > words:
            shifted = (chunk[i:] for i in range(words))
            shingles = map(b" ".join, zip(*shifted))
        else:
            shingles = [b" ".join(parts)]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(s, seed) for s in shingles], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """One row per input row: ``doc_id`` and ``bits`` (the 64 bits as a long)."""
    def batches(found):
        for batch in found:
            bits = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(batches, "doc_id long, bits long"))


def _masks(first: int = 0, width: int = 64, blocks: int = BLOCKS, distance: int = 3) -> list[int]:
    """One mask per choice of blocks that ``distance`` changed bits can leave untouched."""
    edges = [first + width * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(block, blocks - distance)]


def link_bucket(bits: np.ndarray, distance: int = 3) -> list[tuple[int, int]]:
    """Links that connect the different fingerprints ``bits`` as all close pairs would."""
    parent = np.arange(len(bits))
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def compare(rows: np.ndarray) -> None:
        near = np.bitwise_count(bits[rows][:, None] ^ bits[rows][None, :]) <= distance
        for i, j in zip(*np.nonzero(np.triu(near, 1))):
            a, b = root(rows[i]), root(rows[j])
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(bits[rows[i]]), int(bits[rows[j]])))

    def divide(rows: np.ndarray, blocks: int) -> None:
        if len(rows) <= PAIRWISE or blocks > 16:
            for a in range(0, len(rows), PAIRWISE):  # tiles, if many rows agree on nearly all bits
                for b in range(a, len(rows), PAIRWISE):
                    tile = rows[a:a + PAIRWISE]
                    compare(tile if a == b else np.concatenate([tile, rows[b:b + PAIRWISE]]))
            return
        for mask in _masks(blocks=blocks, distance=distance):
            part = bits[rows] & np.uint64(mask)
            order = np.argsort(part, kind="stable")
            edge = np.flatnonzero(np.diff(part[order])) + 1
            for group in np.split(rows[order], edge):
                if len(group) > 1:
                    divide(group, blocks + 4)

    divide(np.arange(len(bits)), BLOCKS + 2 if len(bits) > PAIRWISE else BLOCKS)
    return links


def near_links(different: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the different fingerprints of column ``bits``."""
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"distance must be from 0 to {BLOCKS - 1}")
    signed = [m - 2**64 if m >= 2**63 else m for m in _masks(distance=distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("kept"))
                     for i, m in enumerate(signed)])
    buckets = (different.select("bits", F.explode(keys).alias("key"))
               .groupBy("key").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1))

    def batches(found):
        for batch in found:
            links = []
            for members in batch["members"]:
                own = np.array(members.as_py(), np.int64).view(np.uint64)
                if len(own) == 2:
                    if int(own[0] ^ own[1]).bit_count() <= distance:
                        links.append((int(own[0]), int(own[1])))
                else:
                    links += link_bucket(np.sort(own), distance)
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
    return buckets.select("members").mapInArrow(batches, "a long, b long").distinct()


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest ``node`` reachable over ``links`` (``a``, ``b``): columns node, root.

    Alternating large-star and small-star steps, each a grouping by node: the number of
    steps grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(edges.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(edges.select(F.col("u").alias("node"), "v"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("root")))


def near_groups(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id in the group.  Null and blank texts have fingerprint
    zero and are linked like any other.  A row without a doc_id gets the group's smallest
    doc_id, or null if the group has none.  An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, words))
    different = rows.groupBy("bits").agg(F.min("doc_id").alias("least"))
    groups = components(different.select(F.col("bits").alias("node")), near_links(different, distance))
    roots = different.join(groups.withColumnRenamed("node", "bits"), "bits")
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(least, "root").select("bits", "component_id")
    return (rows.join(named, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))

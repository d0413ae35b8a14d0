"""Phrases whose words occur together more than apart, found by dynamic itemset counting.

The texts, written once as word numbers, are dealt into shards that are scanned in turn, over and
over.  A phrase is watched from the scan after both its parts (all words but the last, all but the
first) have reached the least count, so longer phrases join in long before the shorter ones are
done.  Once a watched phrase has itself reached the least count, it is counted by its exact words
for one full cycle.
Scanning ends when every phrase has had its cycle.

Watched phrases, most of which turn out rare, are 64-bit hashes.  Which phrases have reached the
least count, and in which scan, is told to all tasks by a table of fixed size.  Two phrases may
share places in it, or a hash: then one is watched or counted needlessly, never missed, and the
final counts are those of exact words.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemine.llm.tables import stored
from tracemine.session import new_work_dir

#: Shards, and so scans in a cycle.
SHARDS = 3
#: The table of phrases that reached the least count has 2**PLACE_BITS bytes.
PLACE_BITS = 25
NEVER = 255
#: Words that are counted together, and bytes of one text that are cut into words together.
BLOCK_WORDS, BLOCK_BYTES = 2_000_000, 8 << 20
STOPS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, marks the end of a piece by a byte that UTF-8 never uses.
_PLAIN = bytes(0xFF if b in STOPS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = pa.schema([("lang", pa.string()), ("numbers", pa.binary()), ("words", pa.binary()), ("hashes", pa.binary())])
FOUND = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("hash", pa.int64()), ("n", pa.int64())])


class _Numbers(dict):
    """Numbers for the words of one language, as they come up; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b"\xff": 0})
        self.texts = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _pieces(text: bytes):
    """A text in parts of about BLOCK_BYTES, cut where pieces end."""
    text, start = text.translate(_PLAIN), 0
    while start < len(text):
        end = text.find(b"\xff", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _blocks(batches):
    """Texts as word numbers, many to a row: one row for each language, with its words and their hashes."""
    def rows():
        for lang, found in langs.items():
            seed = xxhash.xxh64_intdigest(lang)
            hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in found), np.uint64, len(found))
            yield pa.RecordBatch.from_pylist([{"lang": lang, "numbers": np.concatenate(found.texts).tobytes(),
                                               "words": b" ".join(found), "hashes": hashes.tobytes()}], BLOCK)

    langs, total = defaultdict(_Numbers), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["body"]):
            found = langs[lang]
            for part in _pieces(text.as_py()):
                words = part.replace(b"\xff", b" \xff ").split()
                found.texts += [np.fromiter(map(found.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
                total += len(words)
            if total >= BLOCK_WORDS:
                yield from rows()
                langs, total = defaultdict(_Numbers), 0
    yield from rows()


def _tally(words: np.ndarray, at: np.ndarray, length: int):
    """Places where the different phrases of ``length`` words that start at ``at`` first occur, and their counts."""
    key = words[at].astype(np.int64)
    for i in range(1, length):
        key = np.unique(key, return_inverse=True)[1] * (int(words.max()) + 1) + words[at + i]
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    return at[first], times


def _scan(reached: np.ndarray, scan: int, longest: int):
    """What one shard adds: ``hash`` and ``n`` of watched phrases, ``lang``, ``phrase`` and ``n`` of
    counted ones.  The phrase of no words has the number of all words."""
    mask = np.uint64(len(reached) - 1)

    def since(hashes: np.ndarray) -> np.ndarray:
        return np.maximum(reached[hashes & mask], reached[(hashes >> np.uint64(32)) & mask])

    def in_cycle(start: np.ndarray) -> np.ndarray:
        return (start <= scan) & (scan < start.astype(np.int16) + SHARDS)

    def found_in(lang: str, words: np.ndarray, names: list, hashes: np.ndarray):
        single = hashes[words]
        hashes, whole, parts = single, words > 0, np.zeros(len(words), np.uint8)
        phrases = [{"lang": lang, "phrase": "", "n": int(np.count_nonzero(words))}] if scan < SHARDS else []
        for length in range(1, longest + 1):
            if length > 1:
                hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * _MIX + single[length - 1:]
                hashes ^= hashes >> np.uint64(32)
                whole, parts = whole[:-1] & (words[length - 1:] > 0), np.maximum(own[:-1], own[1:])
            own = since(hashes)
            first, times = _tally(words, np.flatnonzero(whole & in_cycle(own)), length)
            for at, n in zip(first.tolist(), times.tolist()):
                phrase = b" ".join([names[w] for w in words[at:at + length].tolist()])
                phrases.append({"lang": lang, "phrase": phrase.decode(errors="replace"), "n": n})
            watched, times = np.unique(hashes[whole & in_cycle(parts) & (own == NEVER)], return_counts=True)
            nothing = pa.nulls(len(watched), pa.string())
            yield pa.RecordBatch.from_arrays([nothing, nothing, pa.array(watched.view(np.int64)), pa.array(times)], schema=FOUND)
        yield pa.RecordBatch.from_pylist(phrases, FOUND)

    def rows(batches):
        for batch in batches:
            for lang, numbers, words, hashes in zip(*batch.columns):
                yield from found_in(lang.as_py(), np.frombuffer(numbers.as_buffer(), np.int32),
                                    words.as_py().split(b" "), np.frombuffer(hashes.as_buffer(), np.uint64))

    return rows


def _mark(reached: np.ndarray, hashes: DataFrame, scan: int) -> bool:
    """Enter phrases that reached the least count; says whether any is new.  What comes to the driver
    is at most the table, a bit a place."""
    last = len(reached) - 1
    places = hashes.select(F.explode(F.array(F.col("hash").bitwiseAND(F.lit(last)),
                                             F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(last)))).alias("place"))
    table = (places.groupBy(F.shiftright("place", 6).alias("row"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toArrow())
    bits = np.unpackbits(table["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(bits)
    place = table["row"].to_numpy()[row] * 64 + bit
    new = place[reached[place] == NEVER]
    reached[new] = scan
    return len(new) > 0


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by a space) and ``n``, and for each language a row
    with the phrase of no words, whose ``n`` is the number of all its words.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    block = "lang string, numbers binary, words binary, hashes binary"
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
     .mapInArrow(_blocks, block).withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int"))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema(f"{block}, shard int").parquet(f"{folder}/texts")
    reached = np.full(1 << PLACE_BITS, NEVER, np.uint8)
    scan, end, watched = 0, SHARDS, None
    while scan < end:
        shared = spark.sparkContext.broadcast(zlib.compress(reached, 1))  # mostly empty
        found = _one_scan(texts.where(F.col("shard") == scan % SHARDS), shared, scan, longest)
        if watched is not None:
            found = found.unionByName(watched)
        (found.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
         .write.parquet(f"{folder}/found/scan={scan}"))
        shared.destroy()
        done = spark.read.parquet(f"{folder}/found/scan={scan}")
        hashes = done.where("hash is not null")
        scan += 1
        if _mark(reached, hashes.where(F.col("n") >= least), scan):
            end = scan + SHARDS
        watched = hashes.where((F.col("n") < least) & (F.col("first") + SHARDS > scan))
    return (spark.read.parquet(f"{folder}/found").where("phrase is not null").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def _one_scan(shard: DataFrame, reached, scan: int, longest: int) -> DataFrame:
    def rows(batches):
        return _scan(np.frombuffer(zlib.decompress(reached.value), np.uint8), scan, longest)(batches)
    return (shard.drop("shard").mapInArrow(rows, "lang string, phrase string, hash long, n long")
            .withColumn("first", F.lit(scan)))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by score.

    A cut of a phrase into two parts that occur l and r times scores 2000000 * a / (l + r), rounded
    down, where a is the phrase's own count; the lowest-scoring cut counts.  A phrase is left out if
    a longer one that holds it occurs ``percent`` per cent as often or more.  Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    A-Z count as lower case; punctuation and line ends separate pieces, which phrases don't cross.
    A null text is empty, a null language is ``und``.  Rows with the same or no doc_id all count.
    An empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs, least, longest))
    words = F.split("phrase", " ")
    phrases = counts.where("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = (phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail")))
    for side, n in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (l + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    starts = F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)
    inside = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("start", F.explode(starts)).select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = counts.where("phrase = ''").select("lang", "n")
    return (left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

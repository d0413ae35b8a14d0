"""Document fingerprints: one-permutation MinHash, in Spark's own functions throughout.

Every five-word shingle is hashed once; the hash's leading bits name a bin, and a bin keeps its
smallest hash.  An empty bin borrows from a full one, picked in an order of its own (optimal
densification), so two texts borrow alike as far as they are alike.  The low eight bits of each
bin are stored, and likeness is corrected for bins that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemine.llm.tables import LAST_ID

#: 2**BIN_BITS bins of eight bits each.
BIN_BITS, WORDS = 7, 5
BINS = 2**BIN_BITS


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as hex digits, two for each bin.

    White space and letter case don't count.  A text of fewer words than a shingle is one
    shingle; a null or blank text has zeros only.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def shingles(w: Column) -> Column:
        heads = F.slice(w, 1, F.greatest(F.size(w) - (WORDS - 1), F.lit(1)))
        return F.transform(heads, lambda h, i: F.xxhash64(h, *[F.get(w, i + k) for k in range(1, WORDS)]))

    def bin_of(h: Column) -> Column:
        return F.shiftright(h, 64 - BIN_BITS)

    def smallest(s: Column) -> Column:
        return F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1))))

    def filled(full: Column) -> Column:
        def value(j: Column, bins: Column) -> Column:
            at = F.array_position(bins, j)
            lender = F.array_min(F.transform(full, lambda h: F.struct(F.xxhash64(j, bin_of(h)), h.alias("h"))))["h"]
            return F.when(at > 0, F.get(full, (at - 1).cast("int"))).otherwise(lender)
        every = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
        sparse = bound(F.transform(full, bin_of), lambda bins: F.transform(every, lambda j: value(j, bins)))
        return F.when(F.size(full) == BINS, full).otherwise(sparse)

    def packed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v.bitwiseAND(F.lit(255))), 2, "0")), "")

    hashes = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.sort_array(shingles(w)))
    full = bound(hashes, smallest)
    return F.lower(bound(full, lambda f: F.when(F.size(f) == 0, "0" * (2 * BINS)).otherwise(packed(filled(f)))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints."""
    places = F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2))
    same = F.size(F.filter(places, lambda i: a.substr(i, F.lit(2)) == b.substr(i, F.lit(2)))) / F.lit(BINS)
    return F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Put values of the next document, by ascending doc_id, beside each document.

    The last document is followed by the first.  Rows with the same doc_id follow each other by
    text, and rows without one come last.  Ranges of ids are sorted apart from each other; the
    first document of each range also visits the range before it.  Returns structs: ``row`` (the
    input row), ``own`` (the values of ``columns``) and ``next`` (those of the next document).
    """
    n = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(n)], 20 * n), F.min(key)).first()
    starts = sorted({*(cuts[0] or []), *([cuts[1]] if cuts[0] else [])}) or [0]
    at = F.size(F.filter(F.lit(starts), lambda s: s <= F.col("key"))) - 1
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"),
                       F.struct(*[c.alias(name) for name, c in columns.items()]).alias("own")).withColumn("at", at)
    first = F.col("key") == F.element_at(F.lit(starts), F.col("at") + 1)
    before = F.when(F.col("at") == 0, len(starts) - 1).otherwise(F.col("at") - 1)
    places = F.array(F.struct(F.col("at").alias("range"), F.lit(0).alias("visit")), F.struct(before.alias("range"), F.lit(1).alias("visit")))
    rows = rows.withColumn("place", F.explode(F.when(first, places).otherwise(F.slice(places, 1, 1))))
    order = Window.partitionBy("place.range").orderBy("place.visit", "key", F.col("row.text"))
    return rows.withColumn("next", F.lead("own").over(order)).where("place.visit = 0").select("row", "own", "next")

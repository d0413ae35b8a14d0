"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix, the middle moved last.

Cuts fall between words, chosen by rank.  An indexable skip list over the words finds the
character where a rank begins: every node of a lane knows how many words and how many code
points it spans, and a search goes down the lanes adding up spans, so it never adds up the
widths of single words before the cut.  Everything else is done in Spark's own functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One node in so many also stands in the next higher lane.
FAN = 8
#: Code points that are looked at together.
CHUNK = 1 << 20
MARKERS = "<[PSM]>"


def word_widths(text: str) -> np.ndarray:
    """Code points of each word with the ASCII white space before it; white space at the end is a word."""
    space = np.empty(len(text) + 1, bool)
    space[-1] = True
    for at in range(0, len(text), CHUNK):
        points = np.frombuffer(text[at:at + CHUNK].encode("utf-32-le"), np.uint32)
        space[at:at + len(points)] = (points == 32) | ((points >= 9) & (points <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    if len(text) and space[-2]:
        ends = np.append(ends, len(text))
    return np.diff(ends, prepend=0)


class SkipList:
    """Finds how many code points stand before the word of a given rank."""

    def __init__(self, widths: np.ndarray, fan: int = FAN):
        words, rng = np.ones(len(widths), np.int64), None
        #: From the lowest lane up: words and code points that a node spans, its place one lane below.
        self.lanes = [(words, widths, None)]
        while len(words) > 2 * fan:
            rng = rng or np.random.default_rng(len(widths))
            raised = rng.random(len(words)) < 1 / fan
            raised[0] = True
            below = np.flatnonzero(raised)
            words, widths = np.add.reduceat(words, below), np.add.reduceat(widths, below)
            self.lanes.append((words, widths, below))

    def before(self, rank: int) -> int:
        node, passed, points = 0, 0, 0
        for words, widths, below in reversed(self.lanes):
            while node < len(words) and passed + words[node] <= rank:
                passed, points, node = passed + words[node], points + widths[node], node + 1
            if passed == rank:
                break
            node = node if below is None else below[node]
        return int(points)


def _places(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Words of each text, and the code points before its two cuts."""
    rows = []
    for body, *draws in zip(text.to_pylist(), first.to_pylist(), second.to_pylist()):
        words = SkipList(word_widths(body))
        n = len(words.lanes[0][0])
        start, end = (words.before(rank) for rank in sorted(draw % (n + 1) for draw in draws))
        rows.append({"n": n, "start": start, "end": end})
    return pa.array(rows, pa.struct([("n", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def transform(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per input row: ``row`` (the input row), ``n`` words, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` as ``spm``
    (``<S>`` suffix ``<P>`` prefix ``<M>`` middle), the others as ``psm`` (``<P>`` prefix
    ``<S>`` suffix ``<M>`` middle).  The draws depend on ``seed`` and ``doc_id`` alone.  Empty
    texts and those that hold a marker stay ``plain``, as they are, with null widths.  A null
    text counts as empty; rows without a doc_id share one draw, and rows with the same one too.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce("text", F.lit("")).alias("body"), F.sha2(name.cast("binary"), 256).alias("digest"))
    draw = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    places = F.arrow_udf(_places, "n long, start long, end long")
    plain = (F.col("body") == "") | F.col("body").rlike(MARKERS) | (draw[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = rows.select("row", "body", form.alias("form"), places("body", draw[0], draw[1]).alias("at"))

    def part(start: Column, end: Column | None = None) -> Column:
        length = F.length("body") if end is None else end - start
        return F.col("body").substr((start + 1).cast("int"), length.cast("int"))

    prefix, middle, suffix = part(F.lit(0), F.col("at.start")), part(F.col("at.start"), F.col("at.end")), part(F.col("at.end"))
    output = (F.when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
              .when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
              .otherwise(F.col("body")))
    moved = F.col("form") != "plain"
    return cut.select("row", F.col("at.n").alias("n"), "form", F.when(moved, F.col("at.start")).alias("prefix_chars"),
                      F.when(moved, F.col("at.end") - F.col("at.start")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, MARKERS, -1)  # an empty part, then one after each marker
    return (F.when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(output))

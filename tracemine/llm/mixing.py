"""Mixing sources to target weights: iterative proportional fitting, then sampling.

Tokens are counted by cell (source, language and topic).  Raking scales the cells in turn until
their sums match the target share of every source, every language and every topic at once.
Documents are then kept with a probability proportional to their cell's weight per token.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemine.llm.tables import stored

#: Raking ends when no marginal is off by more than this share, or after so many rounds.
TOLERANCE, ROUNDS = 1e-4, 40
#: Cells up to which their table is sent to every executor; a larger one is joined by a shuffle.
SMALL_CELLS = 100_000


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping]) -> DataFrame:
    """Scale ``tokens`` of cells so that each named column's sums have their target shares.

    A target is a mapping from value to share, or an exponent: the share that the value has,
    to that power.  Below 1, an exponent brings shares closer together.  Values that a mapping
    leaves out get weight zero.  Null is a value like any other.  Returns the cells with a
    column ``weight`` whose sum is that of ``tokens``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    table = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, target in targets.items():
        sums = cells.groupBy(name).agg((F.sum("tokens") / F.lit(float(total or 1))).alias("share"))
        if isinstance(target, Mapping):
            shares = [F.when(F.col(name).eqNullSafe(F.lit(k)), F.lit(float(v))) for k, v in target.items()]
            wanted = F.coalesce(*shares, F.lit(0.0))
        else:
            wanted = F.when(F.col("share") > 0, F.pow("share", F.lit(float(target)))).otherwise(0.0)
        sums = sums.select(F.col(name).alias("value"), wanted.alias("wanted"))
        norm = sums.agg(F.sum("wanted")).first()[0] or 1.0
        sums = sums.select("value", (F.col("wanted") * (total / norm)).alias(f"target_{name}"))
        table = table.join(sums, table[name].eqNullSafe(sums["value"])).drop("value")
    table = stored(table)
    for _ in range(ROUNDS):
        off = []
        for name in targets:
            now, target = F.sum("weight").over(Window.partitionBy(name)), F.col(f"target_{name}")
            table = table.withColumn("now", now)
            table = table.withColumn(f"off_{name}", F.abs(F.col("now") - target) / F.greatest(target, F.lit(1e-9)))
            table = table.withColumn("weight", F.when(F.col("now") > 0, F.col("weight") * target / F.col("now")).otherwise(0.0))
            off.append(F.max(f"off_{name}"))
        table = stored(table.drop("now"))
        if (table.agg(F.greatest(*off, F.lit(0.0))).first()[0] or 0) <= TOLERANCE:
            break
    return table.select(*cells.columns, "weight")


def mix(docs: DataFrame, topic: Column, targets: Mapping[str, float | Mapping], tokens: Column | None = None,
        seed: int = 7) -> DataFrame:
    """Decide for every document whether it stays in a mixture with the target shares.

    ``targets`` names source, lang and topic, as for ``rake``.  ``tokens`` measures a document;
    by default its words.  Returns ``row`` (a struct of the input row), ``topic``, ``tokens``,
    ``weight`` (per token), ``probability`` and ``kept``.  The probabilities keep as many
    documents as one copy of each allows.  A document's draw depends on its id, text length and
    the seed alone.  Null source, language and topic count as values of their own.  Documents
    without tokens stay out of the shares and are kept.  An empty table gives no rows.
    """
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source"), F.col("lang"),
                       topic.alias("topic"), (words if tokens is None else tokens).cast("long").alias("tokens"),
                       F.xxhash64("doc_id", F.octet_length("text"), F.lit(seed)).alias("draw"))
    names = ["source", "lang", "topic"]
    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    weights = rake(cells, targets).withColumn("weight", F.col("weight") / F.col("tokens"))
    size, top = weights.agg(F.count("*"), F.max("weight")).first()
    weights = weights.select(*[F.col(n).alias(f"cell_{n}") for n in names], "weight")
    if size <= SMALL_CELLS:
        weights = F.broadcast(weights)
    same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"cell_{n}")) for n in names])
    probability = F.when(F.col("tokens") > 0, F.col("weight") / F.lit(top or 1.0)).otherwise(1.0)
    uniform = F.col("draw").cast("double") / F.lit(2.0**64) + 0.5
    return (rows.join(weights, same, "left")
            .select("row", "topic", "tokens", "weight", probability.alias("probability"), "draw")
            .withColumn("kept", uniform <= F.col("probability")).drop("draw"))


def kind_of_text(text: str = "text") -> Column:
    """A topic for tables that have none: what kind of text a document is."""
    text = F.col(text)
    return (F.when(text.isNull() | (F.length(text) < 500), "note")
            .when(text.contains(" | "), "table")
            .when(text.contains("@"), "correspondence")
            .when(text.contains("icense"), "licensed")
            .when(F.length(text) < 5000, "article").otherwise("long read"))

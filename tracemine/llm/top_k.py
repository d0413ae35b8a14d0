"""Exact search for the largest inner products: the three-phase uniform threshold algorithm.

Each vector is cut into slices, and every slice has a list of local scores for each query.  The
score of a pair is the sum of its local scores.

1. The best entries of each local list are gathered.  The k-th best full score among them is a
   safe cutoff: nothing below it can be in the answer.
2. What reaches the cutoff must fall short of the slices' maxima by no more than an even share
   in one slice or more.  Each list sends its entries down to that threshold.
3. Pairs seen in all slices have their score, and raise the cutoff.  Of the others, those that
   could still reach it are looked up and resolved exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemine.llm.tables import pieces, stored

SLICES = 2
#: Queries, and vectors, that one matrix product takes at a time.
QUERY_BLOCK, VECTOR_BLOCK = 512, 2048
_LEAST = -(2**62)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where that can't round."""
    if not a.size or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _packed(rows: DataFrame, block, more: str = "") -> DataFrame:
    """One row per block and slice: row numbers and a matrix of components."""
    def pack(table):
        parts = table["part"].combine_chunks()
        extra = {"limits": pa.array([np.array(table["limit"].to_pylist(), np.int64).tobytes()], pa.binary())} if more else {}
        return pa.table({"slice": table["slice"][:1], "block": table["block"][:1],
                         "rows": pa.array([table["row"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                         "parts": pa.array([parts.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary())} | extra)
    return (rows.withColumn("block", block).groupBy("slice", "block")
            .applyInArrow(pack, "slice int, block int, rows binary, parts binary" + more))


def top_k(vectors: DataFrame, queries: str, k: int = 10, slices: int = SLICES) -> DataFrame:
    """Find for each query row the ``k`` other rows with the highest inner product.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); ``queries`` is a condition on
    ``id``.  Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller
    id.  A row isn't its own neighbour, but another row with the same id is.  Null vectors, and
    vectors with a null component, take no part; short ones count as filled up with zeros.  Rows
    without an id are never queries.  Components must be small enough for scores to fit a long.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    each = max(1, -(-max(width, 1) // slices))
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(each * slices) - F.size("vector")))
    rows = stored(vectors.where("vector is not null and not exists(vector, x -> x is null)")
                  .select("id", full.alias("vector"), F.monotonically_increasing_id().alias("row")))
    parts = F.explode(F.array(*[F.struct(F.lit(j).alias("slice"), F.slice("vector", j * each + 1, each).alias("part"))
                                for j in range(slices)]))
    cut = rows.select("row", "id", parts.alias("p")).select("row", "id", "p.*")
    asked = cut.where(queries)
    total, wanted = rows.agg(F.count("*"), F.count(F.when(F.expr(queries), 1))).first()
    query_blocks = pieces(wanted, QUERY_BLOCK)

    def dealt(n):
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    lists = _packed(cut, dealt(pieces(total, VECTOR_BLOCK))).select(
        "slice", F.col("rows").alias("v_rows"), F.col("parts").alias("v_parts"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"))

    def scored(choose, more=""):
        def batches(found):
            for batch in found:
                for i in range(batch.num_rows):
                    get = {n: batch[n][i].as_py() for n in batch.schema.names}
                    q, v = (np.frombuffer(get[n], np.int64) for n in ("rows", "v_rows"))
                    a, b = (np.frombuffer(get[n], np.int64).reshape(-1, each) for n in ("parts", "v_parts"))
                    score = _product(a, b)
                    x, y = choose(score, q[:, None] == v[None, :], get)
                    yield pa.RecordBatch.from_arrays([pa.array(q[x]), pa.array(v[y]), pa.array(np.full(len(x), get["slice"], np.int32)),
                                                      pa.array(score[x, y])], ["query", "row", "slice", "score"])
        return batches

    def best(score, own, _):
        score = np.where(own, _LEAST, score)
        n = min(k, score.shape[1])
        y = np.argpartition(-score, n - 1, 1)[:, :n]
        x = np.repeat(np.arange(len(score)), n)
        keep = ~own[x, y.ravel()]
        return x[keep], y.ravel()[keep]

    def reaching(score, own, get):
        limit = np.frombuffer(get["limits"], np.int64)
        return np.nonzero((score >= limit[:, None]) & ~own)

    columns = "query long, row long, slice int, score long"
    heads = lists.join(_packed(asked, dealt(query_blocks)), ["slice", "block"]).mapInArrow(scored(best), columns)
    order = Window.partitionBy("query", "slice").orderBy(F.desc("score"), "row")
    heads = stored(heads.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n"))

    def resolved(pairs):
        """Full scores of pairs (query, row)."""
        both = (pairs.join(rows.select("row", F.col("vector").alias("v")), "row")
                .join(rows.select(F.col("row").alias("query"), F.col("vector").alias("q")), "query"))
        product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        return both.select("query", "row", product.alias("score"))

    def kth(pairs, name):
        ranked = pairs.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "row")))
        return ranked.where(F.col("n") == k).select("query", F.col("score").alias(name))

    cutoff = kth(resolved(heads.select("query", "row").distinct()), "cutoff")
    most = heads.groupBy("query", "slice").agg(F.max("score").alias("most"))
    short = most.groupBy("query").agg(F.sum("most").alias("all")).join(cutoff, "query", "left")
    share = F.ceil((F.col("all") - F.col("cutoff")) / F.lit(slices)).cast("long")
    limits = (most.join(short, "query").select(F.col("query").alias("row"), "slice",
                                               F.coalesce(F.col("most") - share - 1, F.lit(_LEAST)).alias("limit")))
    asked = asked.join(limits, ["row", "slice"])
    entries = (lists.join(_packed(asked, dealt(query_blocks), ", limits binary"), ["slice", "block"])
               .mapInArrow(scored(reaching), columns))
    seen = stored(entries.groupBy("query", "row").agg(F.sum("score").alias("score"), F.count("*").alias("lists"),
                                                      F.sum(F.expr("1L << slice")).alias("which")))
    done = seen.where(F.col("lists") == slices).select("query", "row", "score")
    higher = kth(done, "cutoff")
    unseen = limits.groupBy(F.col("row").alias("query")).agg(F.collect_list(F.struct("slice", "limit")).alias("limits"))
    could = F.expr("aggregate(limits, score, (s, l) -> s + if((which >> l.slice) & 1 = 1, 0L, l.limit))")
    rest = (seen.where(F.col("lists") < slices).join(unseen, "query").join(higher, "query", "left")
            .where(F.col("cutoff").isNull() | (could >= F.col("cutoff"))).select("query", "row"))
    found = done.union(resolved(rest))
    names = rows.select("row", "id")
    found = found.join(names, "row").join(names.select(F.col("row").alias("query"), F.col("id").alias("query_id")), "query")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def scaled(vector: str, factor: int = 1024):
    """Integer components floor(factor * x); null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))

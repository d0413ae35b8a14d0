"""Shared helpers: reading the text tables, sizing groups of work, splitting labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.session import checkpoint_root

#: A missing doc_id sorts after every real one.
LAST_ID = 2**63 - 1


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts, counted by Spark."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def pieces(total: int, each: int) -> int:
    """How many groups of about ``each`` bytes hold ``total`` bytes."""
    return max(1, -(-total // each))


def remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % modulus


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def smallest_hashes(df: DataFrame, columns: list[str], most: int) -> DataFrame:
    """Distinct rows with the smallest hashes of ``columns``, at most ``most``: a stable sample.

    The number of distinct hashes is estimated first, and only rows below a cutoff that leaves
    about a quarter more than needed are sorted.  What is gathered thus doesn't grow with the
    table, its partitions or its copies.
    """
    order = F.xxhash64(*columns)
    distinct = df.agg(F.approx_count_distinct(order, 0.02)).first()[0]
    share = min(1.0, 1.25 * most / max(1, distinct) + 100 / max(1, distinct))
    below = df.withColumn("_order", order).where(F.col("_order") <= int((share - 0.5) * (2**64 - 2**12)))
    return below.dropDuplicates(["_order"]).orderBy("_order").limit(most).drop("_order")

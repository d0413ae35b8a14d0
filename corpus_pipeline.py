"""Turn raw documents into packed training sequences.

Stages: drop documents of low quality, keep one of each group of near copies, cut passages that
earlier documents hold, sample to a target mixture, pack.  Each stage works on all documents
that the one before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.llm import mixing, packing, quality, simhash, suffix_dedup
from tracemine.llm.queries import MIXTURE
from tracemine.llm.tables import documents
from tracemine.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.column("text") >= quality.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group, once.

    A document without an id counts under a number made from its text, above all real ids."""
    own = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), own).alias("key"), F.struct("*").alias("row"))
    groups = simhash.near_groups(named.select(F.col("key").alias("doc_id"), "row.text"), words=3, distance=3)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return named.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document holds."""
    columns = {c: F.col(f"row.{c}") for c in docs.columns if c != "text"}
    columns |= {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return suffix_dedup.remove_repeats(docs).select(*[columns[c].alias(c) for c in docs.columns])


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and kinds of text meet their target shares."""
    return mixing.mix(docs, mixing.kind_of_text(), MIXTURE).where("kept").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("mixing sources to target weights", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    folder, docs = new_work_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Exact duplicates over a growing folder of documents, found by a stream with keyed state.

The stream keeps one entry per different text for good, on disk (RocksDB) and in the checkpoint:
the text's digest, how many rows had it, and the id and place (file and row) of the row that
stays.  Texts themselves are not kept.  New files cost as much as they hold, however many came
before, and a restart goes on where the last run ended.

``decisions`` looks every row up.  Rows that share a digest are compared byte for byte; if
texts differ in spite of it, they are told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.llm.tables import stored

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each store takes several MB, however small
}
#: Bytes of files that one micro-batch reads.
BATCH_BYTES = 64 << 30
#: Digests sent to all executors at most; more are not worth it.
FEW = 200_000
#: An entry with one in so many rows is looked up without a shuffle.
SHARE = 1000


def normalised(text: Column) -> Column:
    """A text with A-Z in lower case and every other character as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def sha256(body: Column) -> Column:
    return F.unhex(F.sha2(body.cast("binary"), 256))


def _rows(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), place.alias("place"), normalised(F.col("text")).alias("body"))
            .withColumn("digest", digest(F.col("body"))))


def follow(spark: SparkSession, files: str, checkpoint: str, digest: Callable[[Column], Column] = sha256,
           batch_bytes: int = BATCH_BYTES) -> None:
    """Take in all documents of the Parquet files ``files`` (a pattern) that are new since the last call."""
    session = spark.newSession()  # has settings of its own
    for key, value in (STATE_STORE | {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}).items():
        session.conf.set(key, value)
    docs = (session.readStream.schema(spark.read.parquet(files).schema)
            .option("maxBytesPerTrigger", str(batch_bytes)).parquet(files))
    entries = _rows(docs, digest).groupBy("digest").agg(F.max(F.struct("doc_id", "place")), F.count(F.lit(1)))
    (entries.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def known(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stream's entries: ``digest``, ``keeper`` (doc_id and place of the row that stays), ``n``."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.max").alias("keeper"), F.col("value.count").alias("n"))


def _looked_up(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Each row with its entry; entries that many rows share don't gather those rows in one task."""
    least = (entries.agg(F.sum("n")).first()[0] or 0) / SHARE
    common = entries.where(F.col("n") >= least).select("digest", F.struct("keeper", "n").alias("common"))
    rare = entries.where(F.col("n") < least).select(F.col("digest").alias("key"), F.struct("keeper", "n").alias("rare"))
    return (rows.join(F.broadcast(common), "digest", "left")
            .withColumn("key", F.when(F.col("common").isNull(), F.col("digest"))
                        .otherwise(F.xxhash64("place").cast("string").cast("binary")))  # spreads rows that need no more
            .join(rare, "key", "left").withColumn("entry", F.coalesce("common", "rare")).drop("key", "common", "rare"))


def decisions(spark: SparkSession, files: str, checkpoint: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document that the stream took in: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts the row with the largest doc_id stays.  Rows without a doc_id go before all
    others; of rows with the same doc_id the last one by file and row stays.  Null texts are empty
    texts.  An empty table gives no rows.
    """
    rows, entries = _rows(spark.read.parquet(files), digest), stored(known(spark, checkpoint))
    repeated = entries.where("n > 1").select("digest")
    few = repeated.count() <= FEW
    hits = rows.join(F.broadcast(repeated), "digest", "left_semi") if few else rows
    unlike = stored(hits.select("digest", "body").distinct().groupBy("digest").count().where("count > 1").select("digest"))
    found = _looked_up(rows.drop("body"), entries)
    if not unlike.isEmpty():
        apart = rows.join(unlike, "digest", "left_semi")
        groups = apart.groupBy("digest", "body").agg(F.struct(
            F.max(F.struct("doc_id", "place")).alias("keeper"), F.count(F.lit(1)).alias("n")).alias("entry"))
        found = found.join(unlike, "digest", "left_anti").unionByName(apart.join(groups, ["digest", "body"]).drop("body"))
    return found.select("doc_id", F.col("entry.keeper.doc_id").alias("keep_id"), F.col("entry.n").alias("group_size"),
                        (F.col("place") == F.col("entry.keeper.place")).alias("kept"), "digest")

"""Corpus jobs: each takes (spark, folder of tables) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.llm import (exact_dedup, fill_in_middle, fingerprints, language, language_model, licenses, mixing, packing,
                           phrases, quality, simhash, suffix_dedup, top_k)
from tracemine.llm.tables import documents, remainder
from tracemine.session import new_work_dir


#: Exponents of the observed shares that the mixture aims at.
MIXTURE = {"source": 0.8, "lang": 0.8, "topic": 0.9}


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, in strings of 50 bytes."""
    return (suffix_dedup.remove_repeats(documents(spark, sf_dir).select("doc_id", "text"), with_text=False)
            .select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents that are not held out."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train(docs, labels.where(remainder("doc_id", 5) != 0))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_groups(documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of every document go in sequences of 2048."""
    return packing.pack(documents(spark, sf_dir))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling decision for every document, with smaller sources, languages and kinds of text
    raised towards equal shares."""
    mixed = mixing.mix(documents(spark, sf_dir), mixing.kind_of_text(), MIXTURE)
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "weight", "probability", "kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from labelled documents that are not held out."""
    docs = documents(spark, sf_dir)
    network = language.train(docs.where(remainder("doc_id", 5) != 0))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), network.column("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"), top_k.scaled("embedding").alias("vector"))
    return top_k.top_k(vectors, "id % 100 = 0").select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, whose last quarter is replaced by
    the start of the next document; and how alike document, edited text and next one are."""
    following = fingerprints.with_next(documents(spark, sf_dir).select("doc_id", "text"), {
        "body": F.coalesce("text", F.lit("")), "print": fingerprints.fingerprint(F.col("text"))})
    size = F.length("own.body")
    replaced = F.floor(size / 4).cast("int")
    edited = F.concat(F.col("own.body").substr(F.lit(1), size - replaced), F.col("next.body").substr(F.lit(1), replaced))
    return (following.select("row.doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"),
                             F.col("own.print").alias("fingerprint"), F.col("next.print").alias("following"))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
                    fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "following")
            .withColumn("near_edited", fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", fingerprints.likeness(F.col("fingerprint"), F.col("following"))).drop("following"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents, with their licence family."""
    return licenses.find_notices(documents(spark, sf_dir))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learnt from those not held out."""
    docs = documents(spark, sf_dir)
    scored = language_model.score(docs, remainder("doc_id", 7) != 2)
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for the case of A-Z."""
    files = f"{sf_dir}/documents.parque[t]"  # a stream takes a pattern, but no single file's name
    state = new_work_dir(spark, "exact_duplicates")
    exact_dedup.follow(spark, files, state)
    found = exact_dedup.decisions(spark, files, state)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most exclusively."""
    return phrases.collocations(documents(spark, sf_dir), least=30, longest=4, top=2000)


def fill_in_middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the output
    and of the text rebuilt from it."""
    made = fill_in_middle.transform(documents(spark, sf_dir), seed=42)
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))

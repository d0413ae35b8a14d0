"""Exact duplicates, held against a dictionary of whole texts."""

import random

from pyspark.sql import functions as F

from tracemine.llm import exact_dedup


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def check(found, docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(lowered(text), []).append(doc_id)
    want = []
    for members in groups.values():
        keep = max((m for m in members if m is not None), default=None)
        want += [(m, keep, len(members)) for m in members]
    rows = found.collect()
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=order) == sorted(want, key=order)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept) and sum(r.kept for r in rows) == len(groups)


def test_groups_over_two_runs(spark, table, tmp_path):
    rng = random.Random(8)
    texts = ["", None, " ", "Ab", "aB", "É", "é", "É A", "É a", "x" * 2_000_000, "X" * 2_000_000]
    texts += ["most common"] * 400 + [f"text {rng.randrange(60)}" for _ in range(200)]
    docs = [*enumerate(texts), (3, "ab"), (None, "ab"), (None, "no id"), (None, "no id")]
    rng.shuffle(docs)
    files, state = f"{tmp_path}/docs*", f"{tmp_path}/state"
    for part in (docs[:300], docs[300:]):
        table(part).repartition(3).write.mode("append").parquet(f"{tmp_path}/docs")
        exact_dedup.follow(spark, files, state, batch_bytes=1000)
    exact_dedup.follow(spark, files, state)  # nothing new
    check(exact_dedup.decisions(spark, files, state), docs)


def test_texts_of_one_digest_are_told_apart(spark, table, tmp_path):
    docs = [(i, t) for i, t in enumerate(["one", "two", "six", "One", "four", "five", "nine", "a", "a"])]
    table(docs).write.parquet(f"{tmp_path}/docs")
    files, state, size = f"{tmp_path}/docs*", f"{tmp_path}/state", lambda body: F.length(body).cast("string").cast("binary")
    exact_dedup.follow(spark, files, state, digest=size)
    check(exact_dedup.decisions(spark, files, state, digest=size), docs)


def test_empty_table(spark, table, tmp_path):
    table([]).write.parquet(f"{tmp_path}/docs")
    exact_dedup.follow(spark, f"{tmp_path}/docs*", f"{tmp_path}/state")
    assert exact_dedup.decisions(spark, f"{tmp_path}/docs*", f"{tmp_path}/state").count() == 0

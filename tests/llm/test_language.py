"""Language identification: held-out accuracy and odd texts."""

import numpy as np

from tracemine.llm import language, queries


def test_held_out_accuracy(spark, sf001):
    rows = (queries.document_languages(spark, sf001)
            .join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect())
    held = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and np.mean([r.lang_pred == r.lang for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_tables_give_the_network_s_answers():
    network = language.ByteNetwork(["a", "b", "c"])
    x = np.random.default_rng(1).integers(0, 256, (70, language.WINDOW)).astype(np.uint8)
    p, pooled = network.weights, []
    for w in language.WIDTHS:
        pooled.append(sum(p["embedding"][x][:, k:language.WINDOW - w + 1 + k] @ p[w][k] for k in range(w)).max(1))
    wanted = np.maximum(np.concatenate(pooled, 1) + p["bias"], 0) @ p["dense"] + p["prior"]
    wanted = np.exp(wanted) / np.exp(wanted).sum(1, keepdims=True)
    assert np.allclose(network.probabilities(x), wanted, atol=1e-4)


def test_odd_rows(table):
    docs = table([None, "", " 12 ?! ", "é", "word " * 50_000, "word", (None, "word")])
    network = language.train(docs)
    got = {r[0]: r[1].lang_pred for r in docs.where("doc_id is not null").select("doc_id", network.column("text")).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en", 5: "en"}
    assert language.train(table([])).predict("word") == ("und", 0.0)

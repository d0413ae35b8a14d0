"""The corpus pipeline end to end on a small table; all texts are made up."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path, table):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]

    def prose(n):
        return ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(n)) + "."

    passage = prose(8)
    texts = [prose(20) for _ in range(30)]
    docs = [*texts, texts[0], texts[1] + " End.", prose(10) + passage + prose(10), prose(12) + passage + prose(9),
            *["###$$$ %%% &&& *** " * (60 + i) for i in range(30)], None, ""]
    labels = [(i, int(i < 34)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table([*enumerate(docs), (3, texts[3]), (None, texts[4]), (None, prose(20))])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        docs = stage(spark, docs, str(tmp_path)).persist()
        if number < 4:
            assert docs.columns == before.columns
        if number == 0:
            assert docs.where("text like '%$$$%'").count() == 0
        if number == 1:
            left = [r.text for r in docs.collect()]
            assert all(left.count(t) <= 1 for t in texts) and set(texts) - {texts[1]} <= set(left)
            assert sum(t.removesuffix(" End.") == texts[1] for t in left if t) == 1
        if number == 2:
            assert sum(passage[5:-5] in (r.text or "") for r in docs.collect()) == 1
            assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert docs.where("length > 0").count() == docs.count() > 0

"""Collocations, held against counts of all phrases."""

import random
import re
from collections import Counter

import pytest

from tracemine.llm import phrases


def brute(docs, least, top, longest=4):
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {g: a for g, a in counts.items() if a >= least and len(g) > 2}
    covered = Counter()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                covered[(lang, *words[i:i + k])] = max(a, covered[(lang, *words[i:i + k])])
    rows = {}
    for group, a in found.items():
        if 100 * covered[group] >= 80 * a:
            continue
        lang, *words = group
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        l, r = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
        rows.setdefault(lang, []).append((" ".join(words), a, l, r, sizes[lang], 2_000_000 * a // (l + r)))
    return [(lang, rank, *row) for lang in sorted(rows) for rank, row in
            enumerate(sorted(rows[lang], key=lambda x: (-x[-1], -x[1], x[0].encode()))[:top], 1)]


@pytest.mark.parametrize("least,top,table_bits", [(30, 2000, 25), (3, 40, 8)])
def test_counts_match_all_phrases(spark, monkeypatch, least, top, table_bits):
    monkeypatch.setattr(phrases, "PLACE_BITS", table_bits)  # 256 places: nearly all phrases share one
    rng = random.Random(9)
    words = ["the", "The", "of", "new", "york", "stock", "exchange", "é", "É", "日本", " ", "x\u0001"]
    docs = [("en", None), (None, ""), (None, "new york. New York"), ("en", " \t "), ("en", "a" * 100_000)]
    for lang in ["en", "fr", None] * 60:
        parts = [rng.choice(["new york stock exchange", "of the new", rng.choice(words), rng.choice(words), f"w{rng.randrange(300)}"])
                 for _ in range(rng.randint(1, 60))]
        docs.append((lang, "".join(p + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", " \x0b"]) for p in parts)))
    docs += [("de", "one very common line here")] * 500
    table = spark.createDataFrame(docs, "lang string, text string")
    got = sorted(tuple(r) for r in phrases.collocations(table, least=least, top=top).collect())
    assert got == brute(docs, least, top)


def test_empty_table_and_long_text(spark, monkeypatch):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 5000)
    docs = [("en", "one two three four five. " * 20_000)]
    got = phrases.collocations(spark.createDataFrame(docs, "lang string, text string")).collect()
    assert [tuple(r) for r in got] == brute(docs, 30, 2000)

"""Fill-in-the-middle examples, held against plain slicing by regular expression."""

import hashlib
import random
import re

import numpy as np

from tracemine.llm.fill_in_middle import SkipList, restore, transform, word_widths

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def brute(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(words) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(words), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_plain_slicing_and_can_be_undone(table):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\t ", "one", " one ", "a<P>b c", "a <P", "< S>", "é 日本 🙂\x0b語 ", "a b c d", "<", "x <S"]
    texts += ["".join(rng.choices("ab é🙂<PS> \n\t", k=rng.randint(1, 90))) for _ in range(300)]
    texts += [" ".join(["long"] * 300_000), "y" * 1_100_000 + " z"]
    docs = [*enumerate(texts), (3, "same id"), (None, "no id here")]
    found = transform(table(docs).withColumnRenamed("source", "n"))  # a column named like a result
    rows = found.select("row.doc_id", "row.text", found.n, "form", "prefix_chars", "middle_chars", "output",
                        restore(found.output, found.form).alias("restored")).collect()
    assert len(rows) == len(docs)
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == brute(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert transform(table([])).count() == 0


def test_skip_list_finds_every_rank():
    rng = random.Random(6)
    for size in [0, 1, 16, 17, 1000]:
        widths = np.array([rng.randint(1, 9) for _ in range(size)], np.int64)
        words = SkipList(widths, fan=3)
        assert [words.before(rank) for rank in range(size + 1)] == [0, *np.cumsum(widths)]
    assert word_widths(" a b ").tolist() == [2, 2, 1]

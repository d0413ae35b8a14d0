"""Packing: every id in exactly one piece, and little padding."""

import os
import random
from binascii import crc32

import numpy as np
from tokenizers import Tokenizer

from tracemine.llm.packing import best_fit, pack
from tracemine.llm.tokens import Encoder, vocabulary

ODD = ["", None, "a", " ", "  x", "a  b   c", "a \n b\n\n c", "tab\t x  y", "it's we'll DON'T", "x" * 9000, "日本 語 text",
       "end <|endoftext|> end", "²³ 12½ é1", "a\r\n b", "word " * 5000, " wide space", "🙂 ok"]


def test_ids_are_those_of_the_library(sample):
    library, own = Tokenizer.from_str(vocabulary()), Encoder(vocabulary())
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + [r.text or "" for r in sample.limit(60).collect()]
    texts += ["".join(rng.choices("ab é,.'s\n\t 1² ß", k=40)) for _ in range(800)]
    for text in texts:
        assert own.ids(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_pieces_cover_each_document_once(table):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(table(ODD)).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD)}
    for doc, own in ids.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(own))
            assert r.ids_crc32 == crc32(np.array(own[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert pack(table([])).count() == 0
    assert pack(table([(1, "a"), (1, "a"), (None, "b")])).count() == 3


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    place, offset = best_fit(lengths, 100)
    left = []
    for length, number, at in zip(lengths, place, offset):
        fits = [x for x in left if x >= length]
        if number == len(left):
            assert not fits
            left.append(100)
        assert 100 - at == left[number] and (left[number] == min(fits) if fits else at == 0)
        left[number] -= length
    short = sorted((rng.randint(1, 40) for _ in range(900)), reverse=True)
    assert max(best_fit(short, 100)[0]) + 1 == -(-sum(short) // 100)  # no window more than the tokens need

"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Most words come up again and again, so a byte-level vocabulary is applied word by word with a
bounded cache.  Texts for which that might differ from the library go through the library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Words whose ids one Python worker keeps.
CACHED_WORDS = 400_000

#: How the vocabulary's own pre-tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_single_spaces = re.compile(r"(?<=\S) (?=\S)").split
_beyond_latin = bytes(range(0xCA, 0x100))
_rare_space = b"\t\r\x0b\x0c\x1c\x1d\x1e\x1f"


def vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class _Words(dict):
    """Ids of words that follow a space, four little-endian bytes each."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Turns texts into packed ids."""

    def __init__(self, file_text: str):
        self.library = Tokenizer.from_str(file_text)
        file = json.loads(file_text)
        special = {t["content"] for t in file["added_tokens"]}
        self.special = [s for s in special if s]
        self.words = None
        pre = file["pre_tokenizer"] or {}
        if (file["model"]["type"], pre.get("type"), pre.get("add_prefix_space"), file["normalizer"]) == ("BPE", "ByteLevel", False, None):
            # byte-level files write each byte as a printable character: itself, or 256 and up
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [b for b in range(256) if b not in plain]
            byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
            ranks = {bytes(byte[c] for c in k): i for k, i in file["model"]["vocab"].items() if k not in special}
            self.encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            self.words = _Words(self.encode)

    def ids(self, text: str) -> bytes:
        """All ids of a text, as little-endian unsigned 32-bit numbers."""
        body = text.encode()
        if (self.words is None or any(s in text for s in self.special) or b"\xc2\xa0" in body or b"\xc2\x85" in body
                or len(body.translate(None, _beyond_latin)) < len(body)):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if "  " in text or " \n" in text or "\n " in text or len(body.translate(None, _rare_space)) < len(body):
            words = _single_spaces(text)
        else:
            words = text.split(" ")
        return array("I", self.encode(words[0])).tobytes() + b"".join(map(self.words.__getitem__, words[1:]))


@lru_cache(maxsize=2)
def encoder(file_text: str) -> Encoder:
    """One encoder per worker and vocabulary, so that cached words outlive a task."""
    return Encoder(file_text)

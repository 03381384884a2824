"""Encoding whole texts with a public tokenizer, each distinct piece once.

A byte-level BPE tokenizer splits a text into words, numbers and signs before it
merges anything, and never joins what stands before a space with that space when
a visible character comes first. So a text can be cut there, and equal pieces,
mostly a word with its space, have equal ids everywhere. Every task keeps the ids
of pieces and words it has seen; the tokenizer's model merges only new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

#: Pieces and words that a task remembers; beyond that it starts afresh, which costs time only.
PIECES, WORDS = 700_000, 500_000
#: Longer ones are forgotten after each text.
LONGEST_REMEMBERED = 40

_CUT = re.compile(r"(?<=\S)(?= )")
_ODD_SPACE = re.compile(r"\s ")
#: How the tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(others)}


class _Remembered(dict):
    """Ids by text, worked out when a text is first looked up; long texts are forgotten."""

    def __init__(self, ids: Callable[[str], bytes], most: int):
        super().__init__()
        self._ids, self._most = ids, most

    def __missing__(self, text: str) -> bytes:
        ids = self._ids(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= self._most:
                self.clear()
            self[text] = ids
        return ids


class Encoder:
    """Texts to ids, as the bytes of little-endian unsigned 32-bit numbers. The
    tokenizer's special tokens, where a text spells them out, are their own ids."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        if kind["model"]["type"] != "BPE" or kind["pre_tokenizer"]["type"] != "ByteLevel" or kind["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._model = Tokenizer.from_file(path).model
        self._split = regex.compile(SPLIT).findall
        self._letters = byte_letters()
        self._words = _Remembered(self._merged, WORDS)
        self._pieces = _Remembered(lambda piece: b"".join(map(self._words.__getitem__, self._split(piece))), PIECES)
        #: Pieces that follow a space, which isn't part of their key.
        self._after_space = _Remembered(lambda piece: b"".join(map(self._words.__getitem__, self._split(" " + piece))), PIECES)
        self._special = {t["content"]: array("I", [t["id"]]).tobytes() for t in kind["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

    def _merged(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._specials and self._specials.search(text):
            return b"".join(self._special.get(part) or self._plain(part) for part in self._specials.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return b"".join(map(self._pieces.__getitem__, _CUT.split(text)))
        first, *rest = text.split(" ")
        return (self._pieces[first] if first else b"") + b"".join(map(self._after_space.__getitem__, rest))


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]

"""Token ids of whole texts, with the work done once per distinct word.

A byte-level BPE tokenizer first splits a text with a fixed pattern and then
merges bytes inside each piece.  No piece spans the blank before a word, so the
ids of a text are the ids of its blank-led words, one after the other.  Words
recur, so each task keeps the ids of words it has met; the tokenizers library
encodes only new pieces.  Other tokenizers encode each text whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_WORD_START = re.compile(r" (?=\S)")
# Words a table holds before it starts afresh; those longer than KEPT_CHARS are not kept.
KEPT_WORDS = 600_000
KEPT_CHARS = 64


def _byte_letters() -> str:
    """The letter that stands for each byte: itself if it prints, else the next code point from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in prints else next(others)) for b in range(256))


BYTE_LETTERS = _byte_letters()


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR), to be sent to tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def letters(piece: str) -> str:
    """A piece of text in the byte alphabet of the vocabulary."""
    return piece.encode("utf-8", "replace").decode("latin-1").translate(BYTE_LETTERS)


def split_words(text: str) -> list[str]:
    """Cut a text before each blank that leads a word; all but the first part have lost that blank."""
    return _WORD_START.split(text)


class WordTable(dict):
    """What a function of a blank-led word returns, computed when the word is first met.

    A full table becomes the old one, and words still in use move over from it.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.old: dict = {}

    def __missing__(self, word: str):
        found = self.old.get(word)
        if found is None:
            found = self.compute(" " + word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.old = dict(self)
                self.clear()
            self[word] = found
        return found


class TextEncoder:
    """Encodes whole texts as the tokenizers library does, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        layout = json.loads(tokenizer_json)
        split = layout.get("pre_tokenizer") or {}
        self.by_word = (
            layout["model"].get("type") == "BPE"
            and not layout.get("normalizer")
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not layout["model"].get("ignore_merges")
        )
        self.added = [t["content"] for t in layout.get("added_tokens", [])]
        self.words = WordTable(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """Ids of a word with the blank that leads it, if any."""
        bare = word[1:]
        if word[:1] != " ":
            return self.encode_pieces(word)
        if bare.isalpha():
            return self.encode_piece(word)
        if bare[:-1].isalpha() and bare[-1] in ".,;:!?":
            return self.words[bare[:-1]] + self.encode_piece(bare[-1])
        return self.encode_pieces(word)

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.encode_piece, PIECES.findall(text)))

    def encode_piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters(piece))]).tobytes()

    def reuses_words(self, text: str) -> bool:
        """Added tokens cut a text at other places, so texts that hold one are encoded whole."""
        return self.by_word and not any(t in text for t in self.added)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; null gives none."""
        if not text:
            return b""
        if not self.reuses_words(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = split_words(text)
        return b"".join(chain((self.encode_word(first),), map(self.words.__getitem__, rest)))


@lru_cache(maxsize=1)
def task_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return TextEncoder(tokenizer_json)

"""Token ids of whole text columns, with each distinct word tokenised once.

The vocabulary has no token across words, nor across letters, digits and signs
within one. A batch is cut there, its distinct pieces are looked up in a cache,
and their ids are put together with numpy.
"""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from chatlake.llm import rolling

PLAIN = regex.compile(r"[!-&(-;=-~ß-öø-ÿ]*")
"""Pieces that the vocabulary's merges take as they are: no apostrophe, no sign that may begin a special token."""
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[0x21:0x7F] = SIGN
KINDS[[0x27, 0x3C]] = OTHER
KINDS[[0x20, 0x0A]] = SPACE
KINDS[0x30:0x3A] = DIGIT
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xC0), 0xC3]] = LETTER
"""What each UTF-8 byte belongs to; 0xC3 leads the accented letters of Latin-1."""
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
CACHED = 250_000
"""Pieces a worker process remembers before it starts afresh."""


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Ids by a tokenizer that lower-cases and drops white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def piece(self, text: str) -> bytes:
        """Native-order 32-bit ids of a run of letters or signs, a digit, or any other whole word."""
        if PLAIN.fullmatch(text):
            shown = text if text.isascii() else "".join(map(self.letters.__getitem__, text.encode()))
            return array("I", [x.id for x in self.tokenizer.model.tokenize(shown)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in order, and where each row begins; null has none."""
        texts = rolling.Texts(column)
        pieces, rows = cut(texts)
        if len(self.known) > CACHED:
            self.known = {}
        coded, found = pieces.dictionary_encode(), []
        for text in coded.dictionary.to_pylist():
            ids = self.known.get(text)
            if ids is None:
                ids = self.known[text] = self.piece(text)
            found.append(ids)
        flat, which = np.frombuffer(b"".join(found), np.uint32), coded.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return flat[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])], ends[rows]


def cut(texts: rolling.Texts) -> tuple[pa.Array, np.ndarray]:
    """The texts' pieces in lower case, and the first piece of each row."""
    data, heads = texts.data, texts.offsets[:-1][texts.offsets[:-1] < len(texts.data)]
    kinds = KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    kinds[accented[np.isin(data[accented], (0x97, 0xB7))]] = OTHER  # the signs for times and divided by
    full = kinds != SPACE
    word = full.copy()
    word[1:] &= ~full[:-1]
    word[heads] = full[heads]
    begins = word | (kinds == DIGIT)
    begins[1:] |= full[1:] & (kinds[1:] != kinds[:-1])
    lower = LOWER[data]
    upper = accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]
    lower[upper] += 0x20
    if len(other := np.flatnonzero(kinds == OTHER)):
        starts, ends, _ = texts.words(KINDS != SPACE)
        k = np.unique(np.searchsorted(starts, other, "right") - 1)
        whole = rolling.covered(len(data), starts[k], ends[k] - starts[k])
        begins[whole] = word[whole]
        lower[whole] = data[whole]
    cuts = np.append(np.flatnonzero(begins[full]), full.sum())
    before = np.concatenate([[0], np.cumsum(full, dtype=np.int32)])[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(lower[full])), np.searchsorted(cuts, before)


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, which keeps its cache between batches."""
    return Encoder(path)

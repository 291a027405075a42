"""Token ids of whole text columns through the tokenizers library.

Invented or not, words recur. Texts are cut where the tokenizer never joins
what stands on both sides; each distinct piece is encoded once per task, and
the ids of a batch are gathered with numpy.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MOST_PIECES = 1_000_000  # kept in memory; the store starts anew beyond it
SLICE_BYTES = 4 << 20
CUT = b"\xff"  # a byte that no UTF-8 text holds
BEFORE_SPACE = r"([^\s\x0b\x1c-\x1f\x85\p{Z}]) "  # a space that begins its run of white space


def _ends_in_sign(letter: str) -> bool:
    """Whether normalizing or lower-casing splits a letter so that a combining sign comes last."""
    return any(unicodedata.category(unicodedata.normalize("NFC", form)[-1])[0] != "L" for form in (letter, letter.lower()))


# letters such as U+095C and İ: the library joins their sign with a mark that follows
SPLIT = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L" and _ends_in_sign(c))
BEFORE_MARK = rf"([^\P{{L}}{SPLIT}])([.,;:!?*$%&#])"  # another letter, then a mark
PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 has a visible
    one, else the next free code point from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(free)) for b in range(256)]


CHARACTER = dict(enumerate(byte_characters()))


@cache
def _tokenizer(definition: str) -> Tokenizer:
    """Built once in a Python worker; its size does not depend on the texts."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece, for tokenizers with a byte-level BPE model
    that keep runs of letters, numbers and other characters apart.

    ``spaces``: "kept" for tokenizers that put a single space before a word
    into the word's token; "dropped" for those that drop white space and case.
    Each task makes its own store of pieces: Python workers outlive their tasks,
    and what they still held would take memory from later stages.
    """

    def __init__(self, tokenizer: str, spaces: str):
        self.tokenizer = _tokenizer(tokenizer)
        self.model = self.tokenizer.model
        self.dropped = spaces == "dropped"
        self.clear()

    def clear(self) -> None:
        self.code: dict[str, int] = {"": 0}
        self.first, self.count = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def pieces(self, texts: pa.Array) -> pa.Array:
        """A list of pieces for each text."""
        if self.dropped:
            texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), BEFORE_MARK, r"\1 \2")
            return pc.split_pattern(texts, " ")
        texts = pc.replace_substring_regex(texts, BEFORE_MARK, rb"\1" + CUT + rb"\2")
        return pc.split_pattern(pc.replace_substring_regex(texts, BEFORE_SPACE, rb"\1" + CUT + b" "), CUT)

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """A plain word needs no normalizing or splitting and goes to the model
        at once; other pieces take the whole way."""
        plain = [PLAIN.fullmatch(p) is not None for p in pieces]
        rest = iter(self.tokenizer.encode_batch_fast([p for p, x in zip(pieces, plain) if not x], add_special_tokens=False))
        return [self._word_ids(p) if x else next(rest).ids for p, x in zip(pieces, plain)]

    def _word_ids(self, word: str) -> list[int]:
        if self.dropped:
            word = word.lower()
        if self.dropped and word.isascii():  # letters stand for themselves
            return [token.id for token in self.model.tokenize(word)]
        return [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(CHARACTER))]

    def _learn(self, pieces: list[str]) -> None:
        ids = self._piece_ids(pieces)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        self.code.update(zip(pieces, range(len(self.first), len(self.first) + len(pieces))))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (one more entry closes the last)."""
        if len(self.code) > MOST_PIECES:
            self.clear()
        lists = self.pieces(texts)
        texts_end = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        flat = lists.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        self._learn([p for p in distinct if p not in self.code])
        code = np.array([self.code[p] for p in distinct], np.int64)[flat.indices.to_numpy()]
        count = self.count[code]
        end = np.cumsum(count)
        at = np.repeat(self.first[code] - (end - count), count) + np.arange(end[-1] if len(end) else 0)
        return self.ids[at], np.concatenate([[0], end])[texts_end]


def slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts of a column (null: empty), about ``SLICE_BYTES`` at a time, with the index of the first."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    lo, done = 0, 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield lo, column.slice(lo, hi - lo)
        lo, done = hi, ends[hi - 1]

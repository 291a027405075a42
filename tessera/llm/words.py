"""Hashes of words and of runs of words, for whole Arrow text columns at once.

A word is a run of bytes other than ASCII white space; ASCII letters count
alike in either case. A hash is a polynomial over 64-bit numbers, so the hash
of any run of bytes or words is a difference of two prefix sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
PIECE = 1 << 16
BASE = 0x9E3779B97F4A7C15 | 3
MIX = np.uint64(0xC2B2AE3D27D4EB4F)
SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  # ASCII other than letters and digits


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


INVERSE = pow(BASE, -1, 2**64)
UP, DOWN = _powers(BASE, PIECE), _powers(INVERSE, PIECE)
BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """The words of some texts. ``first[i]`` is the index of text i's first
    word (one more entry closes the last text); ``start`` and ``end`` are byte
    positions in ``data``, where text i begins at ``offset[i]``."""

    data: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.hash)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.hash * _powers(BASE, n), out=sums[1:])
        return sums, _powers(INVERSE, n + 1)

    def run_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words begin[k] .. end[k] - 1; equal words, equal hash."""
        sums, down = self.prefix_sums()
        return mixed((sums[end] - sums[begin]) * down[begin])


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        origin = start[i]
        j = int(np.searchsorted(end, origin + PIECE, "right"))
        if j == i:  # one word longer than a piece
            word = data[origin:end[i]].tobytes().lower()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        piece = BYTE[data[origin:end[j - 1]]]
        piece *= UP[:len(piece)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece)])
        out[i:j] = (sums[end[i:j] - origin] - sums[start[i:j] - origin]) * DOWN[start[i:j] - origin]
        i = j
    return mixed(out)


def words_of(data: np.ndarray, offset: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """The words of texts that lie in ``data`` one behind the other. ``between``
    tells the bytes that separate words."""
    inside = ~between[data]
    left, right = inside.copy(), inside.copy()
    left[1:] &= ~inside[:-1]
    right[:-1] &= ~inside[1:]
    edges = offset[(offset > 0) & (offset < len(data))]
    left[edges] = inside[edges]
    right[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(left), np.flatnonzero(right) + 1
    return Words(data, offset, np.searchsorted(start, offset), start, end, _hash_words(data, start, end))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins and ends in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offset


def chunks(column: pa.Array, between: np.ndarray = SPACE) -> Iterator[tuple[int, int, Words]]:
    """The words of texts lo .. hi - 1 of a column, about ``CHUNK_BYTES`` at a
    time; a longer text makes a chunk of its own and is taken whole."""
    if not len(column):
        return
    data, offset = utf8(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offset, offset[lo] + CHUNK_BYTES, "right")) - 1)
        yield lo, hi, words_of(data[offset[lo]:offset[hi]], offset[lo:hi + 1] - offset[lo], between)
        lo = hi

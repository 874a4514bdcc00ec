"""Words of Arrow text columns as numpy arrays.

A word is a longest run of bytes other than the space and U+0009 to U+000D.  Words are found
and hashed for a whole slice of texts at once, so no Python code runs per word.  Slices are
cut between texts at about ``SLICE_BYTES``, which bounds the memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 18) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: 1 for ASCII letters, digits and all bytes of other scripts, 0 for ASCII punctuation.
LETTERLIKE = np.array([c >= 128 or chr(c).isalnum() for c in range(256)], dtype=np.uint8)


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of texts; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, punctuation_apart: bool = False) -> Words:
    """Words of the texts that ``offsets`` marks in ``data``.

    ``punctuation_apart`` also cuts a word where letters and ASCII punctuation meet.
    """
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    if len(data) > 1:
        cut[1:-1] |= ~inside[:-1] | ~inside[1:]
        if punctuation_apart:
            kind = LETTERLIKE[data]
            cut[1:-1] |= kind[1:] != kind[:-1]
    starts = np.flatnonzero(inside & cut[:-1])
    ends = np.flatnonzero(inside & cut[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased: a polynomial over its bytes."""
    n = len(words.data)
    bits = max(16, n.bit_length())
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((LOWER[words.data].astype(np.uint64) + np.uint64(1)) * _powers(bits, False)[:n], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _powers(bits, True)[words.starts])

"""Words of whole texts as arrays, for functions that Spark runs on Arrow batches.

A word is a run of characters other than space and the controls tab to carriage
return.  Texts are handled a slice of about ``SLICE_BYTES`` at a time, so memory
does not follow the batch size; one longer text forms a slice of its own.
Hashes have 64 bits; word hashes can ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C1B)  # odd and 3 mod 8, so powers of it differ in their low bits too


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (an invertible 64-bit mix)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"): ord("Z") + 1] = _BYTE_VALUE[ord("a"): ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: UTF-8 bytes, and where each text begins and ends in them."""

    first: int            # row of the first text in the batch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


def row_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of the slices of an Arrow string column."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + slice_bytes, side="right")))
        yield at, to
        at = to


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Splits an Arrow string column into slices; a null text is an empty one."""
    for at, to in row_slices(texts, slice_bytes):
        part = texts.slice(at, to - at).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset: part.offset + to - at + 1]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
        yield TextSlice(at, data[offsets[0]: offsets[-1]], offsets - offsets[0])


@dataclass
class Words:
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    offsets: np.ndarray   # first word of each text, and their number


def find_words(part: TextSlice) -> Words:
    inside = ~_SPACE[part.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, part.offsets))


class SpanHasher:
    """Hashes of spans of bytes, from running sums of byte values scaled by powers of an odd number."""

    def __init__(self, fold_case: bool = True) -> None:
        self._values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
        self._grow(SLICE_BYTES)

    def _grow(self, n: int) -> None:
        self._up = _powers(int(_STEP), n + 1)
        self._down = _powers(pow(int(_STEP), -1, 1 << 64), n + 1)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(data)
        if n >= len(self._up):
            self._grow(n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self._values[data] * self._up[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def shingles(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and the first run of each text.

    A text of one to ``k - 1`` words has one run, all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= k, counts - k + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(offsets[:-1] - first[:-1], runs) + np.arange(first[-1])
    last = np.repeat(offsets[1:], runs)
    padded = np.concatenate([hashes, np.zeros(k, dtype=np.uint64)])
    out = np.zeros(len(begin), dtype=np.uint64)
    for j in range(k):
        here = np.where(begin + j < last, padded[begin + j], np.uint64(j + 1))
        out = (out + here) * np.uint64(0xD6E8FEB86659FD93)
    return mix(out), first


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys found twice or more in their text, and of those that have an earlier equal.

    ``owner`` has the text of each key.
    """
    own = mix(keys + owner.astype(np.uint64) * _STEP)
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, any_equal = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    again[order[1:]] = same
    any_equal[order[1:]] |= same
    any_equal[order[:-1]] |= same
    return any_equal, again

"""Vectorised word handling for Arrow text columns.

Words are runs of characters other than space and the controls U+0009 to
U+000D. All of them are ASCII, so the UTF-8 bytes of a whole column can be cut
at once: a byte belongs to a word unless it is one of these six. Each word gets
a 64-bit hash from one running sum over the bytes, without making a Python
string for it.

A batch is worked off in slices of half a megabyte of whole texts, so the
memory needed beside the batch is bounded; a single longer text makes a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values (the SplitMix64 finaliser), another one for each seed."""
    h = h + np.uint64(seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mixed(np.arange(256, dtype=np.uint64), seed=7)
_BYTE_VALUE_LOWER = _BYTE_VALUE[_LOWER]


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, kept between slices and extended when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, _STEP)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _STEP_INVERSE
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class TextSlice:
    """Whole texts of consecutive rows: their bytes and where each row's bytes begin and end."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a slice in order: byte range, and per row the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def split_words(part: TextSlice, letters_only: bool = False) -> Words:
    """Find every word of a slice; words never cross from one text into the next.

    ``letters_only`` takes runs of ASCII letters and digits and of all non-ASCII
    characters instead, without the punctuation around them.
    """
    inside = np.zeros(len(part.data) + 1, dtype=bool)
    inside[:-1] = (_IS_LETTER if letters_only else _IS_WORD)[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = part.offsets[1:-1]
    begins[borders] |= inside[borders]
    starts = np.flatnonzero(begins)
    stops = ~inside
    stops[borders] = True
    stops[1:] &= inside[:-1]
    stops[0] = False
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, part.offsets))


def word_hashes(part: TextSlice, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``lower`` folds A-Z to a-z first."""
    up, down = _POWERS.upto(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, dtype=np.uint64)
    values = (_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[part.data]
    values *= up[:-1]
    np.cumsum(values, out=sums[1:])
    return mixed((sums[words.ends] - sums[words.starts]) * down[words.starts])


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` consecutive word hashes; fewer words make one window of all."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        out *= _STEP
        out += hashes[k : len(hashes) - size + 1 + k]
    return mixed(out, seed=size)


def sums_by_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values[rows[i] : rows[i + 1]]`` for each i; the ranges follow each other and cover all values."""
    out = np.zeros((len(rows) - 1, *values.shape[1:]), dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    filled = rows[1:] > rows[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, rows[:-1][filled], axis=0, dtype=out.dtype)
    return out


def terms_by_row(rows: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and term (a number below ``size``), in order, with how often each occurs."""
    pairs, counts = np.unique(rows * np.int64(size) + terms, return_counts=True)
    return pairs // size, pairs % size, counts


def byte_level_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte: itself where it is printable, else one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

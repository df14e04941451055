"""Numpy helpers over the UTF-8 bytes of whole batches of texts.

A batch of texts arrives from Arrow as one byte buffer with offsets.  Words are
maximal runs of bytes other than space and 0x09-0x0D.  All hashes are 64-bit
multilinear sums (a random value per byte times a power of an odd base), so a
word or a window of words is hashed with a handful of vector operations instead
of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes (a longer text is one slice of its own).
SLICE_BYTES = 1 << 18

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = 0xD6E8FEB86659FD93
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``; kept between batches."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows; a null text is empty.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes of each span ``data[start:end]``, whatever its place."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * powers(_BASE, len(data))[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * powers(_INVERSE, len(data) + 1)[start])


class Words(NamedTuple):
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after it
    row: np.ndarray  # row of the slice it belongs to
    hash: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Words:
    """The words of every text of a slice, in order; ``fold_case`` treats A-Z as a-z."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~(inside[1:] & ~first[1:])
    end = np.flatnonzero(last) + 1
    value = span_hashes(data, start, end, fold_case)
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, value)


def windows(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every ``width``-word window that stays in one text."""
    n = len(w.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total = total * np.uint64(_WORD_BASE) + w.hash[j : j + n]
    at = np.flatnonzero(w.row[:n] == w.row[width - 1 :])
    return at, mixed(total[at])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """For every text, its sorted distinct ``width``-word shingles, ignoring the case of A-Z.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    w = words(data, offsets, fold_case=True)
    at, value = windows(w, width)
    rows = len(offsets) - 1
    ends = np.searchsorted(w.row[at], np.arange(rows + 1))
    n_words = np.bincount(w.row, minlength=rows)
    begins = np.cumsum(n_words) - n_words
    out = []
    for r in range(rows):
        if 0 < n_words[r] < width:
            total = int(n_words[r])
            for h in w.hash[begins[r] : begins[r] + n_words[r]].tolist():
                total = (total * _WORD_BASE + h) % 2**64
            out.append(mixed(np.array([total], np.uint64)))
        else:
            out.append(np.unique(value[ends[r] : ends[r + 1]]))
    return out

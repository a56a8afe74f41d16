"""Vectorised work on columns of text: UTF-8 buffers, words and hashes.

Texts arrive in tasks as Arrow string columns, whose bytes are read in place
as numpy arrays.  A word is a run of bytes that are not a space or one of the
control characters 0x09 to 0x0D; no word crosses two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about ``most`` bytes, one row at
    least: bounds the memory of the arrays made from each slice."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(block)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each begins and the last ends; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = inside[1:] != inside[:-1]
    starts = change & inside[1:]
    ends = change & inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    made = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    return made[0], made[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from prefix sums of a polynomial."""
    size = 1 << max(20, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each window of ``width`` consecutive values, in order."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += values[i : i + n]
    return mix(total)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word windows of every text, and the text of each.  A text
    with fewer words than ``width`` has one window over all its words; a text
    without words has none."""
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = window_hashes(words, width)
    whole = owner[: len(hashes)] == owner[width - 1 :] if len(hashes) else np.zeros(0, bool)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    joined = np.array(
        [window_hashes(words[first[i] : first[i + 1]], int(counts[i]))[0] for i in short], np.uint64
    )
    hashes = np.concatenate([hashes[whole], joined])
    owner = np.concatenate([owner[: len(whole)][whole], short])
    order = np.argsort(owner, kind="stable") if len(short) else slice(None)
    return hashes[order], owner[order]

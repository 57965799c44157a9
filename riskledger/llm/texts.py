"""Whole columns of text as flat byte arrays, cut into words and hashed with
numpy: no Python object is made per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes of letters (all non-ASCII ones included) and digits.
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
DIGIT = np.zeros(256, bool)
DIGIT[ord("0"):ord("9") + 1] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random 64-bit value for each byte.
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column; a null is an empty text."""
    column = column.cast(pa.large_binary())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if n else np.zeros(0, np.uint8)
    if column.null_count:
        lengths = np.diff(offsets)
        null = np.asarray(column.is_null())
        if lengths[null].any():
            data = data[~np.repeat(null, lengths)]
            lengths = np.where(null, 0, lengths)
        return data, np.concatenate([[0], np.cumsum(lengths)])
    return data, offsets - offsets[0] if n else np.zeros(1, np.int64)


def blocks(batch: pa.RecordBatch, text: str, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each (a longer
    text makes a slice of its own), which bounds the working memory."""
    offsets = flat(batch.column(text))[1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def words(data: np.ndarray, offsets: np.ndarray, inner: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of all words, and for each text
    the number of its first word (one entry more than texts). ``inner`` marks
    the bytes that belong to words, by default all but white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data] if inner is None else inner
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1:-1][edges]
    last = edges[edges > 0] - 1
    stops[last] = inside[1:-1][last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` hashes any span in one step."""
    return running_sum(_VALUE[data])


def running_sum(values: np.ndarray) -> np.ndarray:
    """The same over 64-bit values, such as word hashes, in place of bytes."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * _powers(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes, equal hash."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def window_hash(sums: np.ndarray, width: int) -> np.ndarray:
    """:func:`span_hash` of every span of ``width`` bytes."""
    value = sums[width:] - sums[:-width]
    value *= _powers(len(sums))[1][:len(value)]
    return mix(value)


def shingles(word_hash: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words (shorter by width - 1)."""
    n = len(word_hash) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width):
        out = out * _BASE + word_hash[k:k + max(n, 0)]
    return mix(out)

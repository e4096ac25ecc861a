"""Vectorised text helpers for Arrow batches: bytes, words and 64-bit hashes.

A word is a maximal run of characters other than space and the control characters
tab to carriage return. A-Z are lower-cased, all other characters stay as they are.
In UTF-8, both rules can be applied byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

WORD_SEPARATORS = np.zeros(256, bool)
WORD_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
NEWLINES = np.zeros(256, bool)
NEWLINES[0x0A] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of `width` consecutive values."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    return values[LOWER]


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any run of bytes, and the factors that make it independent of its place."""
    n = len(data)
    size = 1 << max(18, (n - 1).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _BASE * _powers(size, int(_BASE))[:n], out=sums[1:])
    return sums, _powers(size, int(_BASE_INVERSE))


def grams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of `width` bytes. Unlike words, letters keep their case."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    sums, factors = _sums(data)
    return mix((sums[width:] - sums[:-width]) * factors[: len(data) - width + 1])


def spans_hash(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes from each `begin` to its `end`."""
    sums, factors = _sums(data)
    return mix((sums[end] - sums[begin]) * factors[begin] + (end - begin).astype(np.uint64))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and each text's start with the end; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def tokens(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WORD_SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (or line) of concatenated texts.

    Returns the hashes and, per text, the index of its first word with the total at the end.
    Works in blocks of about a megabyte, cut between words, so memory stays small.
    """
    hashes, starts = [], []
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    begin = 0
    while begin < len(data):
        end = min(begin + BLOCK, len(data))
        while end < len(data):  # move the cut to the next separator or text start
            ahead = slice(end, min(end + 4096, len(data)))
            stops = np.flatnonzero(separators[data[ahead]] | cuts[ahead])
            end = end + stops[0] if len(stops) else ahead.stop
            if len(stops):
                break
        part = data[begin:end]
        gap = separators[part]
        first = ~gap
        first[1:] &= gap[:-1] | cuts[begin + 1 : end]
        at = np.flatnonzero(first)
        if len(at):
            size = 1 << max(18, (len(part) - 1).bit_length())
            values = _byte_values()[part]
            values[gap] = 0
            values *= _powers(size, int(_BASE))[: len(part)]
            hashes.append(mix(np.add.reduceat(values, at) * _powers(size, int(_BASE_INVERSE))[at]))
            starts.append(at + begin)
        begin = end
    at = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(at, offsets)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for row, length in enumerate(lengths):
        if total + length > size and row > at:
            yield batch.slice(at, row - at)
            at, total = row, 0
        total += int(length)
    if at < batch.num_rows:
        yield batch.slice(at)

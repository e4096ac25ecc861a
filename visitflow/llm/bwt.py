"""Burrows-Wheeler transforms of many short texts, merged without sorting their suffixes again.

A text is read as symbols of `width` bytes, once for each of the `width` places to begin. So every
byte starts a suffix, and the bytes compared are the same as with single-byte symbols, in fewer rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from visitflow.llm import text


@dataclass(frozen=True)
class Shard:
    """The sorted suffixes of one shard."""

    previous: np.ndarray  # the transform: the symbol before each suffix, 0 at the start of a text
    place: np.ndarray  # where each suffix starts in the shard's bytes


def transform(data: np.ndarray, offsets: np.ndarray, width: int) -> Shard:
    """Sort the suffixes of all texts of one shard and return their transform.

    Each text must end with a closing byte, which belongs to no symbol.
    """
    symbols = text.grams(data, width)
    starts = np.arange(len(data))
    owner_end = np.repeat(offsets[1:], np.diff(offsets))
    owner_start = np.repeat(offsets[:-1], np.diff(offsets))
    symbols = np.append(symbols, np.zeros(len(data) - len(symbols), np.uint64))
    symbols[starts + width >= owner_end] = 0  # the end of a text sorts first
    keys = []
    for step in range(0, int(np.diff(offsets).max(initial=0)), width):
        ahead = np.zeros(len(data), np.uint64)
        ahead[: len(data) - step] = symbols[step:]
        ahead[starts + step >= owner_end] = 0
        keys.append(ahead)
    order = np.lexsort(keys[::-1]) if keys else starts
    before = np.where(order - width >= owner_start[order], symbols[order - width], 0) if len(order) else symbols
    return Shard(before, order)


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes in the order of their first `depth` symbols.

    Starts with the shards side by side. Each round sorts the interleave stably by the transforms'
    symbols, which makes it right for one symbol more. Returns the shard of each merged suffix (the
    suffixes of one shard keep their order) and the number of its interval of equal prefixes.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.place) for s in shards])
    symbols = np.concatenate([s.previous for s in shards])
    interval = np.zeros(len(source), np.int64)
    for _ in range(depth):
        previous = np.empty_like(symbols)
        previous[np.argsort(source, kind="stable")] = symbols
        order = np.argsort(previous, kind="stable")
        previous, interval, source = previous[order], interval[order], source[order]
        new = np.ones(len(order), bool)
        new[1:] = (previous[1:] != previous[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new) - 1
    return source, interval

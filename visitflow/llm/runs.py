"""Periodic runs: stretches of a text that repeat the same few words over and over.

1. Each word of a run occurs in it several times. Words that are too rare around their place cut a text
   into stretches, and stretches that are too short hold no run. Most texts end here.
2. Each run begins to repeat at a Lyndon word: the longest one from some place on, in the order of the
   words or in the opposite order. The order of the suffixes gives both for every place.
3. Suffix trees of the stretch and of its reversal tell how far such a candidate goes on to the right and
   to the left. What agrees for long enough is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm import text
from visitflow.llm.suffix_tree import Agreement

#: A run repeats its period so many times, and has so many words, at least.
LEAST_TIMES, LEAST_WORDS = 4, 6
#: Rounds of cutting at rare words. More rounds only leave less to the trees.
_CUTS = 8

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = "{} long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _next(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the next one whose rank is smaller, and the next one whose rank is larger; or -1."""
    out = []
    for values in (rank.tolist(), (-rank).tolist()):
        found, waiting = [-1] * len(values), []
        for i, value in enumerate(values):
            while waiting and values[waiting[-1]] > value:
                found[waiting.pop()] = i
            waiting.append(i)
        out.append(np.array(found, np.int64))
    return out[0], out[1]


def find_runs(symbols: list[int], least_times: int = LEAST_TIMES, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence of positive numbers, as rows (start, length, period) by start and period.

    `least_times` must be 2 or more. The period is the smallest one, and no run can be extended.
    """
    size = len(symbols)
    if size < max(least_words, least_times):
        return np.zeros((0, 3), np.int64)
    ahead, back = Agreement([*symbols, 0]), Agreement([*reversed(symbols), 0])
    begin = np.tile(np.arange(size), 2)
    end = np.concatenate([n[:size] for n in _next(ahead.rank)])
    fits = (end >= 0) & ((end - begin) * least_times <= size)
    begin, end = begin[fits], end[fits]
    start = begin - back.common(size - begin, size - end)
    length = end + ahead.common(begin, end) - start
    period = end - begin
    runs = np.stack([start, period, length], axis=1)[length >= np.maximum(least_words, least_times * period)]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def candidates(words: np.ndarray, first: np.ndarray, least_times: int = LEAST_TIMES, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches that hold all runs of some texts: (text, first word, end), counted from each text's start.

    `words` has the hashes of all words and `first` each text's first one, with the end. Every word of a
    stretch occurs in it often enough, so neither a run nor the words beside it are cut off.
    """
    place = np.arange(len(words))
    stretch = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for _ in range(_CUTS):
        _, kind, times = np.unique(text.mix(words[place]) + stretch.astype(np.uint64), return_inverse=True, return_counts=True)
        often = times[kind] >= least_times
        before = len(place)
        place, stretch = place[often], stretch[often]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) > 1) | (np.diff(stretch) > 0)
        stretch = np.cumsum(new) - 1
        long = np.bincount(stretch, minlength=1)[stretch] >= least_words
        place, stretch = place[long], stretch[long]
        if len(place) in (0, before):
            break
    begin = np.flatnonzero(np.diff(stretch, prepend=-1))
    end = np.append(begin[1:], len(stretch))[: len(begin)]
    low, high = place[begin], place[end - 1] + 1
    owner = np.searchsorted(first, low, side="right") - 1
    return owner, low - first[owner], high - first[owner]


def periodic_runs(docs: DataFrame, least_times: int = LEAST_TIMES, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find each text's runs: stretches of words that repeat with a smallest period and can't be extended.

    Returns one row per document: its id, `n_words`, `runs` (structs of first word, length and period in
    words, by start and period) and `collapsed`, the text with the first period of each run alone, words
    joined by single spaces. Words are compared as written. A null text has no words and stays null; an
    empty one stays empty. Rows without an id and repeated rows are kept, each by itself. A text is
    handled by one task, which needs some hundred bytes per word of its longest repetitive stretch.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                words, first = text.tokens(*text.utf8(part.column("text")))
                stretches: dict[int, list[tuple[int, int]]] = {}
                for owner, low, high in zip(*(c.tolist() for c in candidates(words, first, least_times, least_words)), strict=True):
                    stretches.setdefault(owner, []).append((low, high))
                found, collapsed = [], []
                for row, body in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    own = None if body is None else body.split()
                    runs = []
                    for low, high in stretches.get(row, ()):
                        numbers: dict[bytes, int] = {}
                        symbols = [numbers.setdefault(w, len(numbers) + 1) for w in own[low:high]]
                        runs += [(start + low, length, period) for start, length, period in find_runs(symbols, least_times, least_words).tolist()]
                    if runs:
                        keep = np.ones(len(own), bool)
                        for start, length, period in runs:
                            keep[start + period : start + length] = False
                        own = [own[i] for i in np.flatnonzero(keep).tolist()]
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    collapsed.append(None if own is None else b" ".join(own).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first)), pa.array(found, pa.list_(_RUN)), pa.array(collapsed, pa.string())],
                    names=[id_column, "n_words", "runs", "collapsed"],
                )

    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(search, _RESULT.format(id_column))

"""Periodic runs against a search over every start and period. The texts are made up for these tests."""

import random

import numpy as np
import pyarrow as pa

from visitflow.llm import text
from visitflow.llm.runs import candidates, find_runs, periodic_runs
from visitflow.llm.suffix_tree import Agreement


def plain_runs(s, times, least):
    found = set()
    for p in range(1, len(s) // times + 1):
        i = 0
        while i + p < len(s):
            begin = i
            while i + p < len(s) and s[i] == s[i + p]:
                i += 1
            size = i - begin + p
            smaller = any(all(s[begin + k] == s[begin + k + q] for k in range(size - q)) for q in range(1, p))
            if i > begin and size >= max(least, times * p) and not smaller:
                found.add((begin, size, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences():
    draw = random.Random(5)
    for _ in range(800):
        kinds = draw.randint(1, 3)
        s = [draw.randint(1, kinds) for _ in range(draw.randint(0, 40))]
        yield s
        root = s[: draw.randint(1, 5)]
        yield s[3:9] + root * draw.randint(2, 7) + s[:3]


def test_runs_equal_a_plain_search():
    for s in sequences():
        for times, least in ((4, 6), (2, 2), (3, 1)):
            assert [tuple(r) for r in find_runs(s, times, least).tolist()] == plain_runs(s, times, least), s


def test_agreement_of_suffixes():
    s = [1, 2, 1, 2, 2, 1, 2, 1, 2, 0]
    a, b = (x.ravel() for x in np.meshgrid(np.arange(10), np.arange(10)))
    a, b = a[a != b], b[a != b]
    found = Agreement(s).common(a, b)
    for i, j, n in zip(a, b, found, strict=True):
        assert s[i : i + n] == s[j : j + n] and s[i + n : i + n + 1] != s[j + n : j + n + 1]


def test_cutting_loses_no_run():
    texts = [" ".join(map(str, s)) for s in sequences()]
    words, first = text.tokens(*text.utf8(pa.array(texts)))
    held = {}
    for owner, low, high in zip(*candidates(words, first), strict=True):
        held.setdefault(owner, []).append((low, high))
    for i, s in enumerate(sequences()):
        for start, size, _ in plain_runs(s, 4, 6):
            assert any(low <= start and start + size <= high for low, high in held.get(i, ()))


def test_periodic_runs(spark):
    rows = [
        (1, "so it  goes on\nand on and on and on and on it goes", "x"),
        (1, "no run", "x"),
        (2, None, "x"), (3, "", "x"), (4, " \t ", "x"),
        (None, "é é é é é é É", None),
        (5, "a b " * 20_000 + "end", "x"),
        (6, "go go go go go", "x"),  # five words are too few
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=repr)
    assert found == sorted([
        (1, 14, [(3, 9, 2)], "so it goes on and it goes"),
        (1, 2, [], "no run"),
        (2, 0, [], None), (3, 0, [], ""), (4, 0, [], ""),
        (0, 7, [(0, 6, 1)], "é É"),
        (5, 40_001, [(0, 40_000, 2)], "a b end"),
        (6, 5, [], "go go go go go"),
    ], key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0

import tracemalloc

import numpy as np
import pyarrow as pa

from visitflow.llm import language_model, near_duplicates


def test_settled_buckets_are_left_out(spark):
    rows = [(i, 10, key, 4) for key in (1, 2) for i in range(key * 10, key * 10 + 4)] + [(30, 10, 3, 2), (31, 10, 3, 2)]
    buckets = spark.createDataFrame(rows, "id long, n long, key long, size long")
    labels = spark.createDataFrame([(i, 10) for i in range(10, 14)] + [(20, 20), (21, 20)], "id long, component_id long")
    left = near_duplicates._mixed(buckets, labels).select("key", "id", "component").collect()
    assert sorted(map(tuple, left)) == [(2, 20, 20), (2, 21, 20), (2, 22, 22), (2, 23, 23)]


def test_estimates_need_little_memory_per_word():
    n = 400_000
    text = " ".join(map(str, np.random.default_rng(1).integers(0, n, n)))  # numbers made up for the test
    chunk = pa.table({"text": [text], "chunk": [0], "part": pa.array([0], pa.int32())})
    answers = language_model._answer(language_model._ask(chunk, 0))
    language_model._estimates(chunk, answers, "counts", n)
    tracemalloc.start()
    _, count, *_ = language_model._estimates(chunk, answers, "counts", n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(count) == n + 1 and count.min() >= 1
    assert peak < 100 * n, peak / n


def test_copies_are_found_when_stars_stop_early(spark, monkeypatch):
    # made-up texts: a long one of which each copy lacks a few more words, so distant copies aren't similar
    words = [f"w{i}" for i in range(300)]
    texts = [(i, " ".join(words[6 * i : 6 * i + 120])) for i in range(24)]
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(117)} for i, t in texts}
    assert 100 * len(sets[0] & sets[1]) >= 80 * len(sets[0] | sets[1]) and not sets[0] & sets[23]
    rounds, stage = [], near_duplicates.staged
    monkeypatch.setattr(near_duplicates, "staged", lambda df, label: rounds.append(label) or stage(df, label))
    monkeypatch.setattr(near_duplicates, "LEAST_YIELD", 1)
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=4).collect()
    assert {r["component_id"] for r in found} == {0}
    assert rounds.count("mixed") == 0 and rounds.count("unsettled") == 1

"""Vector searches against brute force. The vectors are drawn for these tests."""

import numpy as np
from pyspark.sql import functions as F

from visitflow.llm import nearest, topk
from visitflow.llm import vectors as vectors_module

SHAPE = "vec_id long, embedding array<float>, label int"


def vectors():
    x = np.random.default_rng(3).normal(size=(300, 16)).astype(np.float32)
    x[100:160] = x[7]  # many equal vectors, so ties abound
    rows = [(i, [float(v) for v in row], None) for i, row in enumerate(x)]
    return rows, [(900, None, 1), (950, [0.0] * 16, 1), (951, [float("nan")] * 16, 1), (952, [None] * 16, 1), (953, [1.0], 1), (None, [1.0] * 16, 1)]


def expected(x, scores):
    ids = np.arange(len(x))
    for query in range(0, len(x), 50):
        row = np.round(scores[query], 12)
        order = [i for i in np.lexsort((ids, -row)) if i != query][:5]
        yield query, order


def compare(found, x, scores):
    got = {}
    for row in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
    for query, order in expected(x, scores):
        assert got[query] == order
    return got


def test_vectors_that_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(vectors_module, "QUERY_ROWS", 2)
    monkeypatch.setattr(vectors_module, "BLOCK_ROWS", 50)
    good, _ = vectors()
    x = np.array([r[1] for r in good])
    x[[0, 8]] = [np.minimum(x[k], -5) for k in (0, 8)]
    repeated = good + [(0, [float(v) for v in x[0]], None), (8, [float(v) for v in x[8]], None), good[50], good[51]]
    table = spark.createDataFrame(repeated, SHAPE)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert {len(v) for v in compare(nearest.nearest_by_cosine(table, F.col("id") % 50 == 0), x, unit @ unit.T).values()} == {5}
    steps = np.floor(256 * x)
    assert {len(v) for v in compare(topk.top_inner_products(table, F.col("id") % 50 == 0), steps, steps @ steps.T).values()} == {5}


def test_nearest_by_cosine(spark):
    good, odd = vectors()
    x = np.array([r[1] for r in good])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    found = nearest.nearest_by_cosine(spark.createDataFrame(good + odd, SHAPE), F.col("id") % 50 == 0)
    assert set(compare(found, x, unit @ unit.T)) == set(range(0, 300, 50))
    assert nearest.nearest_by_cosine(spark.createDataFrame([], SHAPE), F.col("id") % 50 == 0).count() == 0


def test_top_inner_products(spark):
    good, odd = vectors()
    odd = [r for r in odd if r[0] != 950]  # a zero vector does take part here
    x = np.floor(256 * np.array([r[1] for r in good]))
    compare(topk.top_inner_products(spark.createDataFrame(good + odd, SHAPE), F.col("id") % 50 == 0), x, x @ x.T)
    assert topk.top_inner_products(spark.createDataFrame([], SHAPE), F.col("id") % 50 == 0).count() == 0
    assert topk.top_inner_products(spark.createDataFrame(good[:3], SHAPE), F.col("id") == 0).count() == 2

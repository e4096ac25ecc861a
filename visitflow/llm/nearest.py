"""Nearest vectors by cosine: a block join over int8 tiles with proven error bounds.

Every block of vectors meets every block of queries. A tile of int8 products gives each cosine with an
error bound, so only pairs that can still be among the best are computed in double precision.
The bounds are valid for every pair, hence nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import vectors

_PAIRS = "query_id long, vec_id long, score double"
_QUERIES_AT_ONCE = 256


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 values with their scale, and the length of what rounding lost."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def _solve(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and block.num_rows:
        q, x = vectors.matrix(queries["query"]), vectors.matrix(block["vector"])
        q_ids, x_ids = queries["query_id"].to_numpy(), block["id"].to_numpy()
        q_norm, x_norm = np.sqrt((q * q).sum(axis=1)), np.sqrt((x * x).sum(axis=1))
        q8, q_scale, q_lost = _quantise(q / q_norm[:, None])
        x8, x_scale, x_lost = _quantise(x / x_norm[:, None])
        # float32 holds sums of int8 products exactly up to 2**24
        kind = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64
        tile_x = x8.astype(kind).T
        for at in range(0, len(q), _QUERIES_AT_ONCE):
            rows = slice(at, at + _QUERIES_AT_ONCE)
            near = (q8[rows].astype(kind) @ tile_x) * q_scale[rows, None] * x_scale
            error = x_lost + q_lost[rows, None] * (1 + x_lost) + 1e-9
            own = q_ids[rows, None] == x_ids
            low = np.where(own, -np.inf, near - error)
            least = np.partition(low, len(x) - k, axis=1)[:, len(x) - k] if len(x) > k else np.full(len(low), -np.inf)
            left, right = np.nonzero((near + error >= least[:, None]) & ~own)
            score = np.concatenate([
                (q[at + left[i : i + 65_536]] * x[right[i : i + 65_536]]).sum(axis=1) for i in range(0, len(left), 65_536)
            ] or [np.zeros(0)]) / (q_norm[at + left] * x_norm[right])
            first = np.searchsorted(left, np.arange(len(low) + 1))
            for i in range(len(low)):
                mine = slice(first[i], first[i + 1])
                top = vectors.leading(score[mine], x_ids[right[mine]], k)
                found.append((np.full(len(top), q_ids[at + i]), x_ids[right[mine]][top], score[mine][top]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def nearest_by_cosine(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's `k` nearest other vectors: (query_id, rank, vec_id, score), ties to the smaller id.

    `is_query` is a condition on a column named `id`. Zero vectors, and those that
    `vectors.usable` leaves out, are neither queries nor answers. Rows that share an id count as one,
    with the smallest of their vectors. Fewer than `k` other vectors: all.
    """
    rows = vectors.one_per_id(vectors.usable(table, id_column, vector_column).filter(F.exists("vector", lambda v: v != 0)))
    number, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, turns = -(-number // vectors.BLOCK_ROWS) or 1, -(-asked // vectors.QUERY_ROWS) or 1
    dealt = vectors.parts(rows, "block", blocks, turns, "turn")
    queries = vectors.parts(rows.filter(is_query), "turn", turns, blocks, "block")
    queries = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.col("turn").alias("own_turn"), F.col("block").alias("own_block"))
    pairs = queries.groupBy("own_block", "own_turn").cogroup(dealt.groupBy("block", "turn")).applyInArrow(lambda q, x: _solve(q, x, k), _PAIRS)
    return vectors.best(pairs, k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    return nearest_by_cosine(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 50 == 0)

"""Exact top-k inner products: a kNN join over Voronoi cells.

Data vectors belong to the cell of their nearest pivot, queries to the group of theirs.
Cell sizes and radii bound every score between a group and a cell, so a cell is copied only
to groups for which it can hold one of the best scores. Each group is then solved locally.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import vectors

#: Cells of the data; the pivots are a sample of as many vectors.
CELLS = 64

log = logging.getLogger(__name__)

_CELL = "id long, vector array<double>, cell int, distance double, query_group int, query_distance double"


def _assigned(rows: DataFrame, pivots: np.ndarray, groups: int) -> DataFrame:
    """Add each vector's nearest pivot, and the nearest of the first `groups` pivots, with distances."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = vectors.matrix(batch.column("vector"))
            squares = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)
            out = []
            for part in (squares, squares[:, :groups]):
                near = part.argmin(axis=1)
                out += [near.astype(np.int32), np.sqrt(((x - pivots[near]) ** 2).sum(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, out)], names=[c.split()[0] for c in _CELL.split(", ")])

    return rows.mapInArrow(assign, _CELL)


def _needed(pivots: np.ndarray, cells: list, groups: list, k: int) -> list[tuple[int, int]]:
    """The (cell, group) pairs that can hold one of a query's `k` best scores."""
    data = np.array([c["cell"] for c in cells])
    radius = np.array([c["radius"] for c in cells])
    sizes = np.array([c["size"] for c in cells])
    norms = np.linalg.norm(pivots, axis=1)
    pairs = []
    for group in groups:
        h, reach = group["query_group"], group["radius"]
        middle = pivots[data] @ pivots[h]
        spread = norms[h] * radius + reach * norms[data] + reach * radius
        spread += 1e-9 * (np.abs(middle) + spread + 1)
        order = np.argsort(-(middle - spread))
        enough = np.searchsorted(np.cumsum(sizes[order]), k + 1)  # one of them may be the query itself
        least = (middle - spread)[order[enough]] if enough < len(order) else -np.inf
        pairs += [(int(c), int(h)) for c in data[middle + spread >= least]]
    return pairs


def _solve(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and block.num_rows:
        q, x = vectors.matrix(queries["query"]), vectors.matrix(block["vector"])
        if x.shape[1] * max(1, np.abs(q).max()) * max(1, np.abs(x).max()) >= 2**53:  # doubles would round
            q, x = q.astype(np.int64), x.astype(np.int64)
        q_ids, x_ids = queries["query_id"].to_numpy(), block["id"].to_numpy()
        for at in range(0, len(q), 256):
            scores = (q[at : at + 256] @ x.T).astype(np.int64)
            for query, row in zip(q_ids[at : at + 256], scores, strict=True):
                others = np.flatnonzero(x_ids != query)
                top = others[vectors.leading(row[others], x_ids[others], k)]
                found.append((np.full(len(top), query), x_ids[top], row[top]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def top_inner_products(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's `k` other vectors with the highest inner product: (query_id, rank, vec_id, score).

    Components count as floor(`scale` * x), so scores are exact integers; ties go to the smaller id.
    `is_query` is a condition on a column named `id`. Rows that `vectors.usable` leaves out take no
    part. Rows that share an id count as one, with the smallest of their vectors. Fewer than `k`
    other vectors: all of them.
    """
    rows = vectors.one_per_id(vectors.usable(table, id_column, vector_column))
    rows = rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double")))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(CELLS).collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(np.array([r["vector"] for r in sample]), axis=0)
    n_queries = rows.filter(is_query).count()
    groups = min(len(pivots), -(-n_queries // vectors.QUERY_ROWS) or 1)
    assigned = _assigned(rows, pivots, groups)
    cells = assigned.groupBy("cell").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).collect()
    reach = assigned.filter(is_query).groupBy("query_group").agg(F.max("query_distance").alias("radius"), F.count("*").alias("size")).collect()
    needed = _needed(pivots, cells, reach, k)
    log.info("Copied %d of %d pairs of cells and query groups", len(needed), len(cells) * len(reach))
    blocks = -(-sum(c["size"] for c in cells) // vectors.BLOCK_ROWS) or 1
    # a group with many queries takes several turns
    turns = {r["query_group"]: -(-r["size"] // vectors.QUERY_ROWS) for r in reach}
    copies = rows.sparkSession.createDataFrame([(c, g, t) for c, g in needed for t in range(turns[g])], "cell int, query_group int, turn int")
    own_turns = rows.sparkSession.createDataFrame(list(turns.items()), "query_group int, turns int")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    dealt = assigned.select("id", "vector", "cell").join(copies, "cell").select("id", "vector", "query_group", "turn", block)
    queries = assigned.filter(is_query).join(own_turns, "query_group").select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"), F.col("query_group").alias("own_group"), F.pmod(F.xxhash64("id"), F.col("turns")).cast("int").alias("own_turn"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("own_block"),
    )
    pairs = queries.groupBy("own_group", "own_turn", "own_block").cogroup(dealt.groupBy("query_group", "turn", "block")).applyInArrow(
        lambda q, x: _solve(q, x, k), "query_id long, vec_id long, score long"
    )
    return vectors.best(pairs, k)


def top_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with the others."""
    return top_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 50 == 0)

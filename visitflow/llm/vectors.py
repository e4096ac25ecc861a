"""Helpers shared by the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task, about.
BLOCK_ROWS, QUERY_ROWS = 16_384, 4_096


def usable(vectors: DataFrame, id_column: str, vector_column: str, named: bool = True) -> DataFrame:
    """The rows (id, vector) that can be compared.

    Left out are null ids (if `named`), vectors that are null, empty or hold a null or non-finite
    component, and vectors whose length isn't the commonest one.
    """
    x = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).filter(
        (F.col("id").isNotNull() | F.lit(not named))
        & (F.size(x) > 0)
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    )
    length = rows.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size(x) == (length["n"] if length else 0))


def one_per_id(rows: DataFrame) -> DataFrame:
    """Rows (id, vector) with the smallest of the vectors that share an id."""
    repeated = rows.groupBy("id").count().filter("count > 1").select("id")
    if repeated.isEmpty():
        return rows
    least = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.join(repeated, "id", "left_anti").unionByName(least)


def parts(rows: DataFrame, column: str, number: int, copies: int, copy_column: str) -> DataFrame:
    """Deal rows to `number` parts by their id, and copy each row for every part of the other side."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
    return rows.withColumn(column, F.pmod(F.xxhash64("id"), F.lit(number))).withColumn(copy_column, other)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(pairs: DataFrame, k: int) -> DataFrame:
    """Each query's `k` highest scores as (query_id, rank, vec_id, score), ties to the smaller vec_id."""
    order: list[Column] = [F.desc("score"), F.col("vec_id")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def leading(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]

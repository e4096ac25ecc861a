"""Whiten embeddings: project them on the leading components of their covariance, at unit variance.

Tasks add up exact sums first, and then products of centred entries, so the large means of some
dimensions cost no digits. The covariance matrix is as wide as one vector. The driver alone finds its
components, and every task projects its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import vectors
from visitflow.llm.eigen import leading_eigenvectors

#: Components with less than this share of the whole variance can't be told from rounding, and are left out.
LEAST_SHARE = 1e-13
#: Entries count as whole steps of 1 / SCALE, so that sums are exact.
SCALE = 64


@dataclass(frozen=True)
class Whitening:
    """What makes vectors white: learnt by `fit`, small, and the same for all rows."""

    scale: int
    offset: int
    rows: int
    sums: np.ndarray  # per dimension, of all rows' steps
    axes: np.ndarray  # unit eigenvectors as rows, by falling variance
    variances: np.ndarray
    trace: float

    def centred(self, column: pa.Array) -> np.ndarray:
        """`rows` times each vector's distance from the mean, exactly."""
        return self.rows * steps(column, self.scale, self.offset) - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.rows) @ self.axes.T / np.sqrt(self.variances)


def steps(column: pa.Array, scale: int, offset: int) -> np.ndarray:
    """Vectors in whole steps: floor(scale * x) + offset."""
    return np.floor(scale * vectors.matrix(column)).astype(np.int64) + offset


def _totals(rows: DataFrame, values: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """Add up the arrays that `values` makes of each batch of vectors, over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(batch.column("vector"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    sums = rows.select("vector").mapInArrow(add, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    found = sums.toArrow()
    out = np.zeros(found.num_rows, np.int64 if kind == "long" else float)
    out[found["place"].to_numpy()] = found["total"].to_numpy()
    return out


def _covariance(rows: DataFrame, centred: Callable[[pa.Array], np.ndarray], count: int, width: int) -> np.ndarray:
    """The covariance of centred vectors, with divisor `count`."""
    upper = np.triu_indices(width)

    def products(column: pa.Array) -> np.ndarray:
        x = centred(column)
        return (x.T @ x)[upper]

    out = np.zeros((width, width))
    out[upper] = _totals(rows, products, "double") / count
    return np.triu(out) + np.triu(out, 1).T


def fit(rows: DataFrame, components: int = 32, scale: int = SCALE, offset: int = 0) -> Whitening | None:
    """Learn a whitening from the `vector` column of all `rows`; None without rows.

    It has fewer than `components` where the vectors vary in fewer directions. Entries count as
    floor(scale * x) + offset. That number, times the number of rows, must fit a 64-bit integer.
    """
    sums = _totals(rows, lambda c: np.append(steps(c, scale, offset).sum(axis=0), len(c)), "long")
    if not len(sums):
        return None
    count, sums = int(sums[-1]), sums[:-1]
    whole = Whitening(scale, offset, count, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(rows, lambda c: whole.centred(c) / count, count, len(sums))
    variances, axes = leading_eigenvectors(covariance, components)
    trace = float(np.trace(covariance))
    real = variances > LEAST_SHARE * trace
    return Whitening(scale, offset, count, sums, axes[real], variances[real], trace)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity: its largest absolute difference."""
    width = len(model.variances)
    if not width:
        return 0.0
    found = _covariance(rows, lambda c: model.project(model.centred(c)), model.rows, width)
    return float(np.abs(found - np.eye(width)).max())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) for every row of `rows` (id, vector).

    `deviation` is the sum over dimensions of the squared whole number n * x - S, where S sums up all n
    rows; `whitened` has one value per component. Rows that repeat are kept, each by itself.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = model.centred(batch.column("vector"))
                fits = int(np.abs(centred).max()) ** 2 * centred.shape[1] < 2**63
                squares = (centred if fits else centred.astype(object)) ** 2
                values = model.project(centred)
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                deviation = pa.array(squares.sum(axis=1)) if fits else pa.array(squares.sum(axis=1).tolist(), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), deviation.cast(pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                    names=["id", "deviation", "whitened"],
                )

    return rows.select("id", "vector").mapInArrow(apply, "id long, deviation decimal(38,0), whitened array<double>")


def whitened_vectors(table: DataFrame, components: int = 32, scale: int = SCALE, offset: int = 0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component, with what each component explains and how white the result is.

    Rows that `vectors.usable` leaves out take no part, but rows without an id do. An empty table, or
    one whose vectors are all equal, gives no rows.
    """
    rows = vectors.usable(table, id_column, vector_column, named=False)
    model = fit(rows, components, scale, offset)
    shape = f"{id_column} long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return table.sparkSession.createDataFrame([], shape)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances])
    return whiten(rows, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return whitened_vectors(table, offset=1_000_000).withColumn("deviation", F.col("deviation").cast("long"))

"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm import text
from visitflow.llm.trees import Trees, fit

#: Labelled documents used for training at most. The trees stop gaining well before this many.
TRAINING_ROWS = 20_000
#: Documents below this score are rejected.
ACCEPTED_FROM = 0.3

# Classes of bytes: 0 other symbols, 1 space, 2 line break, 3 lower case, 4 upper case, 5 digit,
# 6 sentence marks, 7 exclamation mark, 8 table bar, 9 beyond ASCII
_CLASSES = np.zeros(256, np.int64)
_CLASSES[[0x20, 0x09, 0x0D]] = 1
_CLASSES[0x0A] = 2
_CLASSES[97:123] = 3
_CLASSES[65:91] = 4
_CLASSES[48:58] = 5
_CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 6
_CLASSES[ord("!")] = 7
_CLASSES[ord("|")] = 8
_CLASSES[128:] = 9


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: the number of distinct values, and how often the commonest one occurs."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = np.sort((owner << np.uint64(40)) | (hashes[first[0] : first[-1]] >> np.uint64(24)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    doc = (keys[new] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(len(sizes), np.int64)
    np.maximum.at(most, doc, np.diff(np.append(new, len(keys))))
    return np.bincount(doc, minlength=len(sizes)), most


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of kinds of characters, word lengths and repetition."""
    data, offsets = text.utf8(column)
    sizes = np.diff(offsets)
    rows = len(sizes)
    cell = np.repeat(np.arange(rows) * 10, sizes) + _CLASSES[data]
    kinds = np.bincount(cell, minlength=rows * 10).reshape(rows, 10)
    words, word_at = text.tokens(data, offsets)
    lines, line_at = text.tokens(data, offsets, text.NEWLINES)
    n_words, n_lines = np.diff(word_at), np.diff(line_at)
    distinct, most = _distinct(words, word_at)
    distinct_lines, _ = _distinct(lines, line_at)
    same = np.concatenate([[0], np.cumsum(np.append(words[1:] == words[:-1], False))])
    repeats = same[np.maximum(word_at[1:] - 1, word_at[:-1])] - same[word_at[:-1]]
    some, some_words = np.maximum(sizes, 1), np.maximum(n_words, 1)
    last = np.where(sizes > 0, _CLASSES[data[np.maximum(offsets[1:], 1) - 1]] if len(data) else 0, -1)
    return np.column_stack([
        kinds / some[:, None],
        np.log1p(sizes),
        np.log1p(n_words),
        (sizes - kinds[:, 1] - kinds[:, 2]) / some_words,
        distinct / some_words,
        distinct / np.sqrt(some_words),
        most / some_words,
        repeats / some_words,
        distinct_lines / np.maximum(n_lines, 1),
        n_words / np.maximum(n_lines, 1),
        kinds[:, 4] / np.maximum(kinds[:, 3] + kinds[:, 4], 1),
        last == 6,
    ])


def training_part(id_column: str) -> F.Column:
    """True for the four fifths of the ids that labels may be learnt from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 != 0


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Learn `labels.quality` of documents from their texts.

    Uses at most `rows` labelled documents of the training part, taken in the order of a hash of
    their id. Labels that are null or belong to no document are left out, and so are documents with
    contradictory labels.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & training_part("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .filter("quality = other")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                values = statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(values))], names=["quality", "x"])

    known = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("quality").cast("int"))
    found = known.mapInArrow(measure, "quality int, x array<double>").toArrow()
    if not found.num_rows:
        return fit(np.zeros((0, 1)), np.zeros(0))
    features = np.array(found["x"].to_pylist(), float)
    order = np.lexsort(features.T)  # the order of arrival must not matter
    return fit(features[order], found["quality"].to_numpy()[order].astype(float))


def with_score(docs: DataFrame, model: Trees, column: str = "quality_score") -> DataFrame:
    """Add the probability that a document is good, as `column`; an input column of that name is replaced.

    A null text is scored like an empty one. All other columns and repeated rows pass unchanged.
    """
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                values = model.predict(statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], names=[*part.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and mark those that the classifier accepts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_score(docs, model, "score").select(
        "doc_id",
        (~training_part("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"),
    )

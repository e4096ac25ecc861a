"""Token counts: an exact histogram of document lengths that answers every context limit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm import text
from visitflow.llm.encoding import encoder
from visitflow.llm.staging import staged

#: Lengths per stretch when running sums are carried from stretch to stretch.
_STRETCH = 4_096


def token_lengths(docs: DataFrame, folder: str, column: str = "text") -> DataFrame:
    """One row per document with its encoded length `n_tokens`; null and empty texts have 0."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder).encode
        for batch in batches:
            for part in text.slices(batch, column):
                sizes = [len(encode(x)) // 4 if x else 0 for x in part.column(column).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], names=["n_tokens"])

    return docs.select(column).mapInArrow(measure, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Aggregate documents by length, with suffix sums that answer every context limit.

    One row per length that occurs: `documents` and `tokens` of that length, `documents_longer` and
    `tokens_longer` beyond it, `truncated_tokens` (what remains of the corpus if each document is cut
    to this length) and `share_up_to` (documents of at most this length, for quantiles).
    An empty table gives no rows.
    """
    sizes = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    # read twice below, so the documents must not be encoded twice
    sizes = staged(sizes.withColumn("stretch", F.floor(F.col("n_tokens") / _STRETCH)), "lengths")
    # running sums over the few stretches first, then inside each stretch
    later = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = sizes.groupBy("stretch").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "stretch",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("d").over(total).alias("all_documents"),
        F.sum("t").over(total).alias("all_tokens"),
    )
    inside = Window.partitionBy("stretch").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    documents_longer = F.col("documents_later") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    tokens_longer = F.col("tokens_later") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        sizes.join(stretches, "stretch")
        .withColumn("documents_longer", documents_longer)
        .withColumn("tokens_longer", tokens_longer)
        .select(
            "n_tokens", "documents", "tokens", "documents_longer", "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("documents_longer") * F.col("n_tokens")).alias("truncated_tokens"),
            (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_up_to"),
        )
    )


def limit_report(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents that fit whole, and the tokens left if the others are cut."""
    asked = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "context_limit long")
    fits = F.col("n_tokens") <= F.col("context_limit")
    return (
        asked.join(histogram.select("n_tokens", "documents", "tokens"), how="left", on=F.col("n_tokens") >= 0)
        .groupBy("context_limit")
        .agg(
            F.coalesce(F.sum(F.when(fits, F.col("documents"))), F.lit(0)).alias("documents_whole"),
            F.coalesce(F.sum(F.when(fits, F.col("tokens")).otherwise(F.col("documents") * F.col("context_limit"))), F.lit(0)).alias("tokens_kept"),
        )
    )


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length histogram of all documents, in tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return length_histogram(token_lengths(docs, os.environ["TOKENIZER_DIR"]))

"""Prepare a training corpus: drop poor documents, near copies and repeated passages, mix, and pack.

Each stage takes the documents that the one before it kept and returns a table like them; the last
one returns the packed pieces. All stages accept empty tables, null and empty texts, and further columns
of any name, which they pass on unchanged. Rows with equal ids and texts are copies, of which one stays.
Different texts that share an id are different documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import mixing, near_duplicates, packing, quality, repeats
from visitflow.llm.staging import staged, unused


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. A null text is judged like an empty one."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "quality_score")
    return quality.with_score(docs, model, score).filter(F.col(score) >= quality.ACCEPTED_FROM).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, and one of equal rows."""
    row = unused(docs, "row_key")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    ids = keyed.groupBy(row).agg(F.min("doc_id").alias("own_id"), F.count("*").alias("copies"))
    ids = staged(ids.select(F.col(row).alias("doc_id"), "own_id", "copies"), "rows")
    groups = near_duplicates.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text")).select("doc_id", "component_id").distinct()
    members = staged(groups.join(ids, "doc_id"), "groups")
    first = members.groupBy("component_id").agg(F.min_by("doc_id", F.struct(F.isnull("own_id"), "own_id", "doc_id")).alias("first"))
    dropped = members.join(first, "component_id").filter("doc_id <> first").select(F.col("doc_id").alias(row))
    kept = keyed.join(dropped, row, "left_anti")
    repeated = ids.filter("copies > 1").select(F.col("doc_id").alias(row))
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row]))
    return kept.drop(row)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once, and documents that have no text left. Counts the characters that stay."""
    kept = repeats.without_repeats(docs).filter(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    whole = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))
    return mixing.with_probability(whole).filter(mixing.chosen()).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(staged(packing.pieces(docs, os.environ["TOKENIZER_DIR"]), "pieces"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as a table before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

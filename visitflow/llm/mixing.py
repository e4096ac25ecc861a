"""Mix sources to target weights by iterative proportional fitting.

Documents are summed to cells of source, language and topic. The cells' token weights are scaled to
one target after the other until all hold, and documents are then sampled by the calibrated rates.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.staging import staged

#: Targets: a value's share of the tokens, raised to this power. Below 1, rare values gain.
POWERS = {"source": 0.85, "lang": 0.9, "topic": 0.95}
#: Rounds before the first look at the fit, and later ones; and the largest error of a share that ends the fitting.
ROUNDS, MOST_ROUNDS, TOLERANCE = 4, 16, 1e-4
#: An error that falls by less than this part of itself between two looks has stopped falling.
LEAST_GAIN = 0.02
#: The cells that are to grow most are kept whole, up to this share of all tokens. They don't thin out the others.
WHOLE_SHARE = 0.01

log = logging.getLogger(__name__)


def topic(text: Column) -> Column:
    """What a text mainly is, by its marks: legal notices, contact data, tables or prose."""
    return (
        F.when(F.lower(text).rlike("licensed? under|rights reserved|mit license"), "legal")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(F.contains(text, F.lit(" | ")), "table")
        .otherwise("prose")
    )


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares of a column's values: their share of all tokens raised to `power`."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], limit: Column | None = None) -> DataFrame:
    """Add `weight` to `cells`, so that for every column in `targets` its sums follow the targets.

    `cells` has one row per combination of values with its positive `tokens`; each table in `targets`
    has the column's values and a positive `target` in any unit. Null is a value like others. No weight
    exceeds its cell's `limit`, as a share of the whole; the other cells then make up the targets. Targets
    that contradict each other can't all hold: fitting then ends when the largest error hardly falls any
    more, and the error that remains is logged. Cells whose value has no target are left out.
    """
    joined = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        present = cells.select(F.col(column).alias("present")).distinct()
        target = target.join(present, target[column].eqNullSafe(present["present"]), "left_semi")
        share = target.select(F.col(column).alias("value"), (F.col("target") / target.agg(F.sum("target")).scalar()).alias(f"{column}_target"))
        joined = joined.join(share, joined[column].eqNullSafe(share["value"])).drop("value")
    fitted = staged(joined, "mix")
    before, rounds = math.inf, ROUNDS
    while True:
        for _ in range(rounds):
            for column in targets:
                weight = F.col("weight") * F.col(f"{column}_target") / F.sum("weight").over(Window.partitionBy(column))
                fitted = fitted.withColumn("weight", weight if limit is None else F.least(weight, limit))
        fitted = staged(fitted, "mix")
        errors = [F.abs(F.sum("weight").over(Window.partitionBy(c)) - F.col(f"{c}_target")) for c in targets]
        worst = fitted.select(reduce(lambda a, b: F.greatest(a, b), errors, F.lit(0.0)).alias("e")).agg(F.max("e")).first()[0]
        if worst is None or worst < TOLERANCE:
            break
        if before - worst < LEAST_GAIN * before < math.inf:
            log.warning("Shares of the mixture miss their targets by up to %.4f", worst)
            break
        before, rounds = worst, min(2 * rounds, MOST_ROUNDS)
    return fitted.select(*cells.columns, "weight")


def with_probability(docs: DataFrame, targets: dict[str, DataFrame] | None = None, topics: Column | None = None) -> DataFrame:
    """Add `n_tokens` (words), `topic`, and the calibrated `probability` to keep each document.

    `targets` has a table for any of `source`, `lang` and `topic`, with that column and a positive `target`
    weight in any unit; documents with a value that isn't in it get probability 0. A column without a
    table keeps its shares, tempered by POWERS. `topics` names a document's topic; by default, `topic` does.
    The cells that are to grow most, with WHOLE_SHARE of all tokens at most, are kept whole and may miss
    their targets; `shares` tells by how much. All others are kept in proportion, so the expected shares
    of the sample meet the targets. A document without words has probability 1: it changes no share.
    Input columns with these three names are replaced.
    """
    topics = topic(F.coalesce("text", F.lit(""))) if topics is None else topics
    docs = docs.withColumn("topic", topics).withColumn("n_tokens", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long"))
    names = list(POWERS)
    cells = staged(docs.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0"), "mix")
    targets = {c: (targets or {}).get(c, tempered(cells, c, p)) for c, p in POWERS.items()}
    rates = rake(cells, targets).withColumn("rate", F.col("weight") / F.col("tokens"))
    whole, most = rates.agg(F.percentile("rate", 1 - WHOLE_SHARE, F.col("tokens")), F.max("rate")).first()
    if whole is not None and whole < most:
        limit = F.col("tokens") * whole
        rates = rake(cells, targets, limit).withColumn("rate", F.col("weight") / F.col("tokens"))
    rates = rates.select(*[F.col(c).alias(f"cell_{c}") for c in names], F.least(F.col("rate") / F.lit(whole).cast("double"), F.lit(1.0)).alias("probability"))
    same = reduce(lambda a, b: a & b, [docs[c].eqNullSafe(rates[f"cell_{c}"]) for c in names])
    kept = docs.drop("probability").join(rates, same, "left").drop(*[f"cell_{c}" for c in names])
    return kept.withColumn("probability", F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.coalesce("probability", F.lit(0.0))))


def shares(mixed: DataFrame, column: str, power: float) -> DataFrame:
    """Per value of `column`: its target share and the expected share of the sample, from `with_probability`."""
    sums = mixed.groupBy(column).agg(F.sum("n_tokens").alias("tokens"), F.sum(F.col("n_tokens") * F.col("probability")).alias("kept")).filter("tokens > 0")
    total = sums.agg(F.sum(F.pow("tokens", F.lit(power))).alias("targets"), F.sum("kept").alias("all_kept"))
    return sums.crossJoin(F.broadcast(total)).select(column, (F.pow("tokens", F.lit(power)) / F.col("targets")).alias("target"), (F.col("kept") / F.col("all_kept")).alias("share"))


def chosen(seed: int = 0) -> Column:
    """Whether a document is in the sample: a fixed draw from its id against its probability."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return draw < F.col("probability")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its calibrated probability and whether the sample holds it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return with_probability(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", chosen().alias("sampled"))

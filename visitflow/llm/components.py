"""Connected components of links between ids, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.staging import staged


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every id hangs on a single smaller one that hangs on nothing itself."""
    ends = pairs.select(F.col("u").alias("id"), F.lit(1).alias("hangs")).union(pairs.select("v", F.lit(0)))
    hung = ends.groupBy("id").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("least"))
    return hung.filter("times > 1 OR times > least").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The smallest id that each linked id reaches, as (id, component_id) with the smallest ids themselves.

    `links` has pairs (a, b) of different ids in any order. Every round hangs each id's neighbours
    on the smallest of them. The links become stars in a number of rounds that grows with the
    logarithm of the longest path, and each round only sees links, never pairs of neighbours.
    `known` is what an earlier call returned; its links needn't be given again.
    """
    if known is not None:
        links = links.select("a", "b").union(known.filter("id <> component_id").select("id", "component_id"))
    pairs = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _are_stars(pairs):
        both = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("p")).select("p.u", F.col("p.m").alias("v"))
        pairs = staged(small.filter("u > v").distinct(), "links")
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(pairs.select("v", "v").distinct())

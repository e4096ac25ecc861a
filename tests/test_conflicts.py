"""Conflicts between files against a plain loop. The files are made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from visitflow.operators import conflicts

COUNTS = "filename string, clinic_id string, appointment_date date, appointment_count long"
STORED = "id long, clinic_id string, appointment_date date, appointment_count long"
DAY = dt.date(2024, 3, 1)


def day(k):
    return DAY + dt.timedelta(k)


def plain_walk(rows, stored=()):
    held, taken, accepted = {}, set(stored), {}
    for name, clinic, date, _ in rows:
        held.setdefault(name, set()).add((clinic, date))
    for name in sorted(held, key=str.encode):
        accepted[name] = not held[name] & taken
        if accepted[name]:
            taken |= held[name]
    return accepted


@pytest.mark.parametrize("block_keys", [2_000_000, 40])
def test_walk_equals_a_plain_loop(spark, monkeypatch, block_keys):
    monkeypatch.setattr(conflicts, "BLOCK_KEYS", block_keys)
    draw = random.Random(block_keys)
    names = [f"{draw.choice('aZé_')}{i}.csv" for i in range(70)]
    rows = [(n, f"c{draw.randint(0, 12)}", day(draw.randint(0, 9)), 1) for n in names for _ in range(draw.randint(1, 3))]
    rows = list(dict.fromkeys(rows))
    stored = [(1, "c0", day(0), 5), (2, "c1", day(1), 5)]
    found = conflicts.resolve_run_conflicts(spark.createDataFrame(rows, COUNTS), spark.createDataFrame(stored, STORED))
    assert {r.filename: r.accepted for r in found.collect()} == plain_walk(rows, {(c, d) for _, c, d, _ in stored})


def test_a_long_chain_takes_one_round(spark):
    # each file shares a day with the next one: every second file is stored
    chain = spark.range(10_000).select(F.format_string("f%05d.csv", "id").alias("filename"), F.explode(F.array("id", F.col("id") + 1)).alias("k"))
    counts = chain.select("filename", F.lit("c").alias("clinic_id"), F.date_add(F.lit(DAY), F.col("k").cast("int")).alias("appointment_date"), F.lit(1).alias("appointment_count"))
    found = conflicts.resolve_run_conflicts(counts, spark.createDataFrame([], STORED))
    assert found.where(F.col("accepted") != (F.substring("filename", 2, 5).cast("int") % 2 == 0)).isEmpty()
    assert found.count() == 10_000


def test_conflict_reports(spark):
    rows = [("a", "x", day(0), 2), ("b", "x", day(0), 3), ("c", "x", day(0), 1), ("b", "y", day(1), 1), ("c", "y", day(1), 1), ("d", "z", day(1), 4)]
    counts = spark.createDataFrame(rows, COUNTS)
    stored = spark.createDataFrame([(7, "z", day(1), 9), (8, "x", day(5), 1)], STORED)
    assert [tuple(r) for r in conflicts.stored_conflicts(counts, stored).collect()] == [("d", "z", day(1), 9, 4)]
    assert sorted(map(tuple, conflicts.overlap_pairs(counts).collect())) == [("a", "b", 1), ("a", "c", 1), ("b", "c", 2)]
    assert sorted(map(tuple, conflicts.contested_keys(counts).collect())) == [("x", day(0), 3, "a"), ("y", day(1), 2, "b")]

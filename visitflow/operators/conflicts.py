"""Clinic-day key conflicts between new files and stored counts, and within one run.

A stored ``(clinic_id, appointment_date)`` key is never changed or summed: a
new file holding any stored key fails whole.  Inside one run, files are
walked in ascending filename (byte order); a file is accepted unless one of
its keys is stored or belongs to a file accepted earlier in the walk, and a
rejected file claims no keys.  So when a overlaps b and b overlaps c, a and c
are stored and b is not -- "lowest filename wins each key" would be wrong.

The walk only matters for *contested* keys (held by two or more files);
every other file is decided without it.  It takes one round for each block of
some million contested rows, however long the chains of overlapping files are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.session import numbered, running_total, staged

KEY = ("clinic_id", "appointment_date")
#: Contested rows that one task walks through at a time, about.
BLOCK_KEYS = 2_000_000


def stored_conflicts(new_counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of new files that are already stored, with both counts."""
    s = stored.select(*KEY, F.col("appointment_count").alias("stored_count"))
    return new_counts.join(s, list(KEY)).select(
        "filename", *KEY, "stored_count", F.col("appointment_count").alias("new_count")
    )


def overlap_pairs(new_counts: DataFrame) -> DataFrame:
    """Unordered pairs of files sharing at least one key, with the number of shared keys.

    The output is a pair list by definition; keys held by a single file are
    dropped first, so only contested keys are expanded.
    """
    keys = new_counts.select("filename", *KEY)
    contested = keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1).drop("holders")
    inc = keys.join(contested, list(KEY), "left_semi")
    a = inc.select(F.col("filename").alias("first_file"), *KEY)
    b = inc.select(F.col("filename").alias("second_file"), *KEY)
    return (
        a.join(b, list(KEY))
        .where(F.col("first_file") < F.col("second_file"))
        .groupBy("first_file", "second_file")
        .agg(F.count(F.lit(1)).alias("shared_keys"))
    )


def contested_keys(new_counts: DataFrame) -> DataFrame:
    """Keys that two or more files hold: the number of files and the first of them by name."""
    held = new_counts.groupBy(*KEY).agg(F.countDistinct("filename").alias("files"), F.min("filename").alias("first_file"))
    return held.where(F.col("files") > 1)


def _decide(block: pa.Table) -> pa.Table:
    """Walk the files of one block in name order; a file is accepted if all its keys are still free."""
    clinics = block["clinic_id"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    days = block["appointment_date"].cast(pa.int32()).to_numpy()
    _, keys = np.unique((clinics.astype(np.int64) << 32) + days, return_inverse=True)
    order = np.argsort(block["upto"].to_numpy(), kind="stable")
    first = np.flatnonzero(np.diff(block["upto"].to_numpy()[order], prepend=-1))
    taken = np.zeros(len(keys), bool)
    accepted = []
    for mine in np.split(keys[order], first[1:]):
        accepted.append(not taken[mine].any())
        taken[mine] |= accepted[-1]
    return pa.table({"filename": block["filename"].take(pa.array(order[first])), "accepted": accepted})


def _walk(held: DataFrame) -> DataFrame:
    """Decide the files of contested ``(filename, key)`` rows: ``(filename, accepted)``.

    The files form blocks in name order with about ``BLOCK_KEYS`` rows each.
    Block after block, files with a key that an earlier block claimed are
    rejected, and one task walks through the others.
    """
    keys = held.groupBy("filename").agg(F.count(F.lit(1)).alias("keys"))
    files = running_total(keys, "upto", F.col("keys"), F.asc("filename"))
    files = files.select("filename", "upto", F.floor((F.col("upto") - 1) / BLOCK_KEYS).alias("block"))
    held = staged(held.join(files, "filename").repartitionByRange("block", "upto"), "walk")
    last = held.agg(F.max("block")).first()[0]
    decided = held.select("filename", F.lit(True).alias("accepted")).limit(0)
    claimed = None
    for number in range(0 if last is None else last + 1):
        block = held.where(F.col("block") == number)
        late = None
        if claimed is not None:
            late = staged(block.join(claimed, list(KEY), "left_semi").select("filename").distinct(), "walk")
            block = block.join(late, "filename", "left_anti")
        found = staged(block.groupBy("block").applyInArrow(_decide, "filename string, accepted boolean"), "walk")
        decided = decided.union(found)
        if late is not None:
            decided = decided.union(late.withColumn("accepted", F.lit(False)))
        if number < last:
            new = block.join(found.where("accepted"), "filename", "left_semi").select(*KEY)
            claimed = staged(new if claimed is None else claimed.union(new), "walk")
    return decided


def resolve_run_conflicts(new_counts: DataFrame, stored: DataFrame) -> DataFrame:
    """``(filename, accepted)`` for every file in ``new_counts``.

    ``new_counts`` holds ``(filename, clinic_id, appointment_date, ...)`` rows
    of the files that passed every earlier check; ``stored`` the visible
    stored counts.
    """
    keys = new_counts.select("filename", *KEY).distinct()
    blocked = keys.join(stored.select(*KEY), list(KEY), "left_semi").select("filename").distinct()
    free = keys.join(blocked, "filename", "left_anti")
    walked = _walk(staged(free.join(contested_keys(free), list(KEY), "left_semi"), "walk"))
    files = keys.select("filename").distinct()
    return (
        files.join(blocked.withColumn("_blocked", F.lit(True)), "filename", "left")
        .join(walked, "filename", "left")
        .select(
            "filename",
            F.when(F.col("_blocked"), F.lit(False)).otherwise(F.coalesce(F.col("accepted"), F.lit(True))).alias("accepted"),
        )
    )


def stored_whole(new_counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Files (``filename``) whose every key is stored with the same count."""
    held = stored.groupBy(*KEY).agg(F.sum("appointment_count").alias("stored_count"))
    same = F.coalesce(F.col("appointment_count") == F.col("stored_count"), F.lit(False))
    files = new_counts.join(held, list(KEY), "left").groupBy("filename").agg(F.min(same).alias("whole"))
    return files.where("whole").select("filename")


def assign_shared_ids(rows: DataFrame, stored: DataFrame, first_id: int) -> DataFrame:
    """Give every row its key's id: the smallest stored one, or a new one from ``first_id`` shared by all files."""
    known = stored.groupBy(*KEY).agg(F.min("id").alias("id"))
    keys = rows.select(*KEY).distinct().join(known, list(KEY), "left_anti")
    new = numbered(keys, "id", *[F.asc(c) for c in KEY]).select(*KEY, (F.col("id") + (first_id - 1)).alias("id"))
    return rows.drop("id").join(known.unionByName(new), list(KEY))


def assign_row_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Number new count rows from ``first_id`` in filename, clinic_id, appointment_date order."""
    order = [F.asc(c) for c in ("filename", *KEY)]
    return numbered(rows.drop("id"), "id", *order).withColumn("id", F.col("id") + (first_id - 1))

"""The file ledger: which landing files earlier runs registered, and how each ended.

The store keeps the ledger as an append-only log of ``(filename,
processed_date, status, run_id, seq, modified_at)`` rows; a file's current entry is its row
with the highest ``seq``.  Registering a file appends a row with a null status
before the file is read; the final status is appended last, in one write,
after the counts.  A name in the ledger is never read again, whatever its
status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ("filename", "processed_date", "status")


def current_entries(log: DataFrame) -> DataFrame:
    """One row per filename: the entry with the highest ``seq``."""
    if "seq" not in log.columns:
        return log.select(*LEDGER_COLUMNS)
    latest = log.groupBy("filename").agg(
        F.max_by(F.struct("processed_date", "status", "run_id", "modified_at"), F.coalesce("seq", F.lit(-1))).alias("e")
    )
    return latest.select("filename", "e.*")


def status_summary(ledger: DataFrame) -> DataFrame:
    """Files registered per day and status (a null status is its own group)."""
    return ledger.groupBy("processed_date", "status").agg(F.countDistinct("filename").alias("files"))

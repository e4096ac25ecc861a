"""Alerts: one error per failed or empty file, one warning when a run finds nothing new.

Alerts are rows of ``(status, file, message)``; :func:`payloads` renders them
as the flat JSON objects a notification hook receives, with ``file`` left out
when it is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_NEW_FILES_MESSAGE = "Nothing to ingest: the ledger already lists every export in the landing folder."


def file_alerts(verdicts: DataFrame) -> DataFrame:
    """An ``error`` alert for each file whose status is ``Failed`` or ``Empty``."""
    return verdicts.where(F.col("status").isin("Failed", "Empty")).select(
        F.lit("error").alias("status"), F.col("filename").alias("file"), "message"
    )


def no_new_files_alert(candidates: DataFrame) -> DataFrame:
    """One ``warning`` alert (no file) when ``candidates`` is empty, else no row."""
    return (
        candidates.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 0)
        .select(
            F.lit("warning").alias("status"),
            F.lit(None).cast("string").alias("file"),
            F.lit(NO_NEW_FILES_MESSAGE).alias("message"),
        )
    )


def payloads(alerts: DataFrame) -> DataFrame:
    """``(status, file, payload)``: the JSON message; ``to_json`` drops the null ``file``."""
    return alerts.select(
        "status", "file", F.to_json(F.struct("status", "file", "message")).alias("payload")
    )


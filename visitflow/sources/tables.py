"""Parquet tables that describe a landing folder and the state earlier runs left.

``landing_files`` has one row per file (path, filename, folder, size_bytes,
modified_at, header); ``booking_rows`` one row per data line, with cells bound
to the header by name (path, row_pos, appointment_id, clinic_id, patient_id,
created_at, channel, notes, n_fields).  ``file_ledger`` and ``daily_counts``
are the stored state.  ``resent_files`` and ``resent_rows`` describe files that
arrived again later.  Readers select only the columns the jobs use so the
parquet scan prunes the rest (``notes`` can hold many kilobytes per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.session import spread

MANIFEST_COLUMNS = ("path", "filename", "folder", "size_bytes", "modified_at", "header")
ROW_COLUMNS = ("path", "row_pos", "appointment_id", "clinic_id", "patient_id", "created_at", "n_fields")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").select(*MANIFEST_COLUMNS)


def read_booking_rows(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Booking rows, spread over the cores when the table scans as too few tasks."""
    return spread(read_table(spark, tables_dir, "booking_rows").select(*ROW_COLUMNS, *extra))


def read_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that sources sent again, as in :func:`read_landing_files`."""
    return read_table(spark, tables_dir, "resent_files").select(*MANIFEST_COLUMNS)


def read_resent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "resent_rows").select(*ROW_COLUMNS))


def read_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_ledger").select("filename", "processed_date", "status")


def read_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_counts").select(
        "id", "clinic_id", "appointment_date", "appointment_count"
    )

"""File-level operators over a landing manifest (one row per file).

A manifest has ``path``, ``filename``, ``folder``, ``size_bytes``,
``modified_at`` and ``header`` (the raw first line, null for a zero-byte
file).  Only file metadata flows through these operators, never booking rows,
so their outputs are small and safe to broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.text import strip_space
from visitflow.session import bounded_broadcast

# The four columns every booking export must carry (in any order, any case).
REQUIRED_COLUMNS: tuple[str, ...] = ("appointment_id", "clinic_id", "patient_id", "created_at")


def is_root_csv() -> F.Column:
    """A file an ingest run may read: at the folder root, name ending in '.csv' (case-sensitive)."""
    return (F.col("folder") == "") & F.col("filename").endswith(".csv")


def with_header_info(manifest: DataFrame) -> DataFrame:
    """Add the normalised header layout and what it lacks.

    ``header_names``: comma-separated parts of ``header``, trimmed and
    lower-cased, in header order; ``header_width``; ``missing``: the absent
    required names, sorted; ``duplicate_names``: true when two names are equal
    once normalised, blank ones included.  A manifest from the CSV reader has
    ``header_names`` already; there, a quoted comma belongs to its name.
    """
    names = F.col("header_names") if "header_names" in manifest.columns else F.transform(F.split(F.col("header"), ",", -1), lambda x: F.lower(strip_space(x)))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return (
        manifest.withColumn("header_names", names)
        .withColumn("header_width", F.size("header_names"))
        .withColumn("missing", F.array_sort(F.array_except(required, F.col("header_names"))))
        .withColumn(
            "duplicate_names",
            F.size(F.array_distinct("header_names")) < F.size("header_names"),
        )
    )


def list_source_files(manifest: DataFrame) -> DataFrame:
    """Files at the folder root named ``*.csv``: ``(filename, size_bytes)``.

    Hidden names, zero-byte and header-only files are listed too; they fail or
    come out empty later, and must get a verdict.
    """
    return manifest.where(is_root_csv()).select("filename", "size_bytes")


def ignored_landing_files(manifest: DataFrame) -> DataFrame:
    """Files no run will read, with the reason: ``subfolder`` or ``not_csv``."""
    return manifest.where(~is_root_csv()).select(
        "path",
        F.when(F.col("folder") != "", F.lit("subfolder")).otherwise(F.lit("not_csv")).alias("reason"),
    )


def header_layouts(manifest: DataFrame) -> DataFrame:
    """Distinct normalised header layouts of root CSV files, with file counts.

    Reading one layout at a time keeps a multi-file CSV scan from binding
    columns by position across files whose columns are ordered differently.
    """
    return (
        with_header_info(manifest.where(is_root_csv() & F.col("header").isNotNull()))
        .groupBy(F.col("header_names").alias("columns"))
        .agg(F.count(F.lit(1)).alias("files"), F.first(F.size("missing") == 0).alias("has_required"))
    )


def validate_required_columns(manifest: DataFrame) -> DataFrame:
    """Root CSV files whose header lacks a required column: ``(filename, missing, present)``."""
    return (
        with_header_info(manifest.where(is_root_csv() & F.col("header").isNotNull()))
        .where(F.size("missing") > 0)
        .select("filename", "missing", F.col("header_names").alias("present"))
    )


def find_new_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Root CSV files whose name is not in the ledger under any status.

    A name is never listed again once registered, even if the file changed;
    that is what makes a rerun safe.
    """
    seen = ledger.select("filename").where(F.col("filename").isNotNull())
    return manifest.where(is_root_csv()).join(seen, "filename", "left_anti")


def malformed_lines(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's: ``short`` or ``long``.

    A short line reads its missing fields as null; a long line makes the whole
    file unreadable.
    """
    widths = manifest.where(F.col("header").isNotNull()).select(
        "path", F.size(F.split("header", ",", -1)).alias("expected")
    )
    return (
        rows.select("path", "row_pos", "n_fields")
        .join(bounded_broadcast(widths), "path")
        .where(F.col("n_fields") != F.col("expected"))
        .select(
            "path",
            "row_pos",
            "n_fields",
            "expected",
            F.when(F.col("n_fields") < F.col("expected"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
        )
    )


# -- the same results as DuckDB SQL ---------------------------------------
# The same results over views named landing_files, file_ledger and booking_rows.

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NAMES_SQL = f"list_transform(string_split(header, ','), lambda x: lower(regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')))"
_ROOT_CSV_SQL = "folder = '' AND suffix(filename, '.csv')"

IGNORED_LANDING_FILES_SQL = f"""
SELECT path, CASE WHEN folder <> '' THEN 'subfolder' ELSE 'not_csv' END AS reason
FROM landing_files WHERE NOT ({_ROOT_CSV_SQL})
"""

HEADER_LAYOUTS_SQL = f"""
SELECT names AS columns, COUNT(*) AS files,
       list_has_all(names, ['appointment_id', 'clinic_id', 'patient_id', 'created_at']) AS has_required
FROM (SELECT {_NAMES_SQL} AS names FROM landing_files WHERE {_ROOT_CSV_SQL} AND header IS NOT NULL)
GROUP BY names
"""

VALIDATE_REQUIRED_COLUMNS_SQL = f"""
SELECT filename, list_sort(list_filter(['appointment_id', 'clinic_id', 'patient_id', 'created_at'],
                                       lambda c: NOT list_contains(names, c))) AS missing,
       names AS present
FROM (SELECT filename, {_NAMES_SQL} AS names FROM landing_files WHERE {_ROOT_CSV_SQL} AND header IS NOT NULL)
WHERE NOT list_has_all(names, ['appointment_id', 'clinic_id', 'patient_id', 'created_at'])
"""

FIND_NEW_FILES_SQL = f"""
SELECT filename FROM landing_files
WHERE {_ROOT_CSV_SQL} AND filename NOT IN (SELECT filename FROM file_ledger WHERE filename IS NOT NULL)
"""

MALFORMED_LINES_SQL = """
SELECT b.path, b.row_pos, b.n_fields, f.expected,
       CASE WHEN b.n_fields < f.expected THEN 'short' ELSE 'long' END AS kind
FROM booking_rows b
JOIN (SELECT path, len(string_split(header, ',')) AS expected FROM landing_files WHERE header IS NOT NULL) f USING (path)
WHERE b.n_fields <> f.expected
"""

"""Profiles of the raw booking cells, for catching bad exports before ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.text import NULL_TOKENS, is_null_token, normalize_clinic_id, strip_space
from visitflow.functions.timestamps import timestamp_shape, utc_date, with_booking_time

RAW_CELLS = ("appointment_id", "clinic_id", "patient_id", "created_at")


def null_token_counts(rows: DataFrame) -> DataFrame:
    """Cells per raw column equal to each null token (exactly), plus true nulls (token null).

    One pass with a fixed set of conditional counters (columns x tokens); the
    global aggregate is combined map-side, so only one row per task is shuffled.
    """
    aggs, keys = [], []
    for c in RAW_CELLS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)))
        keys.append((c, None))
        for tok in NULL_TOKENS:
            aggs.append(F.count(F.when(F.col(c) == tok, 1)))
            keys.append((c, tok))
    totals = rows.agg(*[a.alias(f"n{i}") for i, a in enumerate(aggs)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(tok).cast("string").alias("token"), F.col(f"n{i}").alias("cells"))
        for i, (c, tok) in enumerate(keys)
    ])
    return totals.select(F.explode(entries).alias("e")).select("e.*").where(F.col("cells") > 0)


def timestamp_format_profile(rows: DataFrame) -> DataFrame:
    """Rows per file and booking-time shape (date, month, compact, datetime, datetime_zone, other)."""
    return (
        rows.where(~is_null_token("created_at"))
        .groupBy("path", timestamp_shape("created_at").alias("shape"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def clinic_spellings(rows: DataFrame) -> DataFrame:
    """Each raw clinic spelling with its normalised id and number of cells.

    Grouping by the raw text first collapses repeats map-side; the
    normalisation then runs once per distinct spelling.
    """
    return (
        rows.where(~is_null_token("clinic_id"))
        .groupBy(F.col("clinic_id").alias("raw_spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(normalize_clinic_id("raw_spelling").alias("clinic_id"), "raw_spelling", "rows")
    )


def parse_created_at_rows(rows: DataFrame) -> DataFrame:
    """Parsed booking times (UTC instant and date) with a ``parsed`` flag, per row with a value."""
    return (
        with_booking_time(rows.where(~is_null_token("created_at")), "created_at")
        .select(
            "path",
            "row_pos",
            "created_utc",
            utc_date("created_utc").alias("appointment_date"),
            F.col("created_utc").isNotNull().alias("parsed"),
        )
    )


def offset_date_shifts(rows: DataFrame) -> DataFrame:
    """Bookings whose UTC date differs from the written date because of a non-zero offset."""
    t = strip_space(F.col("created_at"))
    offset = t.rlike(r"[+-][0-9]{2}:[0-9]{2}$") & ~t.rlike(r"[+-]00:00$")
    written = F.regexp_replace(F.substring(t, 1, 10), "/", "-").try_cast("date")
    return (
        with_booking_time(rows.where(~is_null_token("created_at") & offset), "created_at")
        .select("path", "row_pos", written.alias("written_date"), utc_date("created_utc").alias("appointment_date"))
        .where(F.col("appointment_date").isNotNull() & (F.col("appointment_date") != F.col("written_date")))
    )


# -- the same results as DuckDB SQL ---------------------------------------
# The same results over a view named booking_rows (and file_ledger).

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

NULL_TOKEN_COUNTS_SQL = f"""
SELECT column_name, token, COUNT(*) AS cells FROM (
  SELECT 'appointment_id' AS column_name, appointment_id AS token FROM booking_rows
  UNION ALL SELECT 'clinic_id', clinic_id FROM booking_rows
  UNION ALL SELECT 'patient_id', patient_id FROM booking_rows
  UNION ALL SELECT 'created_at', created_at FROM booking_rows)
WHERE token IS NULL OR token IN ({_TOKENS_SQL})
GROUP BY 1, 2
"""

_D_SQL = "[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})"
_T_SQL = "[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?"
TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT path, shape, COUNT(*) AS rows FROM (
  SELECT path, CASE
      WHEN regexp_full_match(t, '{_D_SQL}') THEN 'date'
      WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}') THEN 'month'
      WHEN regexp_full_match(t, '[0-9]{{8}}') THEN 'compact'
      WHEN regexp_full_match(t, '{_D_SQL}{_T_SQL}') THEN 'datetime'
      WHEN regexp_full_match(t, '{_D_SQL}{_T_SQL}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN 'datetime_zone'
      ELSE 'other' END AS shape
  FROM (SELECT path, regexp_replace(created_at, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM booking_rows
        WHERE created_at IS NOT NULL AND created_at NOT IN ({_TOKENS_SQL})))
GROUP BY 1, 2
"""

CLINIC_SPELLINGS_SQL = f"""
SELECT lower(regexp_replace(clinic_id, '^{_WS}+|{_WS}+$', '', 'g')) AS clinic_id, clinic_id AS raw_spelling,
       COUNT(*) AS rows
FROM booking_rows WHERE clinic_id IS NOT NULL AND clinic_id NOT IN ({_TOKENS_SQL})
GROUP BY clinic_id
"""

LEDGER_STATUS_SUMMARY_SQL = """
SELECT processed_date, status, COUNT(DISTINCT filename) AS files FROM file_ledger GROUP BY 1, 2
"""

_GRAMMAR_SQL = (
    r"^([0-9]{4})(?:[-/]([0-9]{2})(?:[-/]([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:[.]([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$"
)

# Field-by-field statement of the booking-time grammar: ranges are checked
# explicitly and the instant is assembled with make_timestamp.
_PARSED_SQL = f"""
WITH src AS (
  SELECT path, row_pos, created_at,
         regexp_replace(regexp_replace(created_at, '^{_WS}+|{_WS}+$', '', 'g'),
                        '^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})($|[ T].*$)', '\\1-\\2-\\3\\4') AS t
  FROM booking_rows WHERE created_at IS NOT NULL AND created_at NOT IN ({_TOKENS_SQL})
), parts AS (
  SELECT *, regexp_extract(t, '{_GRAMMAR_SQL}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS g FROM src
), nums AS (
  SELECT *, g.y <> '' AS m,
    TRY_CAST(NULLIF(g.y, '') AS INTEGER) AS yy,
    COALESCE(TRY_CAST(NULLIF(g.mo, '') AS INTEGER), 1) AS mo,
    COALESCE(TRY_CAST(NULLIF(g.d, '') AS INTEGER), 1) AS dd,
    COALESCE(TRY_CAST(NULLIF(g.h, '') AS INTEGER), 0) AS hh,
    COALESCE(TRY_CAST(NULLIF(g.mi, '') AS INTEGER), 0) AS mi,
    COALESCE(TRY_CAST(NULLIF(g.s, '') AS INTEGER), 0) AS ss,
    COALESCE(TRY_CAST(NULLIF(rpad(substr(g.f, 1, 6), 6, '0'), '000000') AS INTEGER), 0) AS micros,
    CASE WHEN g.z IN ('', 'Z') THEN 0
         ELSE (CASE WHEN substr(g.z, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(g.z, 2, 2) AS INTEGER) * 60 + CAST(substr(g.z, 5, 2) AS INTEGER)) END AS off_min,
    CASE WHEN g.z IN ('', 'Z') THEN TRUE
         ELSE CAST(substr(g.z, 5, 2) AS INTEGER) <= 59
              AND CAST(substr(g.z, 2, 2) AS INTEGER) <= 23 END AS zone_ok
  FROM parts
)
SELECT path, row_pos, created_at, t,
  CASE WHEN m AND zone_ok AND mo BETWEEN 1 AND 12 AND hh <= 23 AND mi <= 59 AND ss <= 59
            AND TRY(make_date(yy, mo, dd)) IS NOT NULL
       THEN make_timestamp(yy, mo, dd, hh, mi, ss + micros / 1000000.0) - to_minutes(off_min) END AS utc
FROM nums
"""

PARSE_CREATED_AT_SQL = f"""
SELECT path, row_pos, utc AS created_utc, CAST(utc AS DATE) AS appointment_date, utc IS NOT NULL AS parsed
FROM ({_PARSED_SQL})
"""

OFFSET_DATE_SHIFTS_SQL = f"""
SELECT path, row_pos, written_date, appointment_date FROM (
  SELECT path, row_pos, TRY_CAST(replace(substr(t, 1, 10), '/', '-') AS DATE) AS written_date,
         CAST(utc AS DATE) AS appointment_date
  FROM ({_PARSED_SQL})
  WHERE utc IS NOT NULL AND regexp_matches(t, '[+-][0-9]{{2}}:[0-9]{{2}}$') AND NOT regexp_matches(t, '[+-]00:00$'))
WHERE appointment_date <> written_date
"""

"""Single bookings across files: their latest state, the patients behind them, and what a correction changes.

Booking exports overlap: a booking can stand in several files, and a source can send a
file again under its old name.  These operators work on the rows that cleaning keeps,
one per file and canonical appointment id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.text import canonical_appointment_id, null_if_token
from visitflow.operators.quality import TAGGED_ROWS_SQL, Assessment, kept_rows

#: What an assessment's rows need besides the columns that cleaning compares.
BOOKING_CELLS = ("patient_id", "created_utc")


def file_bookings(assessment: Assessment) -> DataFrame:
    """The kept row of each file and appointment id, with the file's modification time.

    ``patient_id`` is the cell as written, or null when it is missing.
    """
    booking = F.struct(F.col("clinic_key").alias("clinic_id"), null_if_token("patient_id").alias("patient_id"), "created_utc", "appointment_date")
    valid_pos = F.when(F.col("pre_reason").isNull(), F.col("row_pos"))
    kept = assessment.readable_rows().groupBy("filename", "id_key").agg(F.min_by(booking, valid_pos).alias("b")).where(F.col("b").isNotNull())
    times = assessment.files.select("filename", "modified_at")
    return kept.select("filename", F.col("id_key").alias("appointment_id"), "b.*").join(times, "filename")


def latest_bookings(bookings: DataFrame) -> DataFrame:
    """One row per appointment id: that of the file modified last, among equals of the greatest file name.

    The choice is an aggregate that Spark combines before the shuffle, so a booking
    that many files repeat never meets in one task as many rows.
    """
    columns = ("clinic_id", "patient_id", "created_utc", "appointment_date", "filename")
    latest = F.max_by(F.struct(*columns), F.struct("modified_at", "filename")).alias("b")
    return bookings.groupBy("appointment_id").agg(latest).select("appointment_id", "b.*")


def new_and_returning_patients(bookings: DataFrame) -> DataFrame:
    """Per clinic and month: bookings, patients who are there for the first month, and those who came before.

    Patient ids compare like appointment ids (``7``, ``007`` and ``7.0`` are one
    patient).  Missing and blank ones and the walk-in placeholder ``0`` name no
    patient; their bookings are counted as ``unidentified``.
    """
    patient = canonical_appointment_id(null_if_token("patient_id"))
    patient = F.when(~patient.isin("", "0"), patient)
    month = F.trunc("appointment_date", "month")
    months = bookings.groupBy("clinic_id", month.alias("month"), patient.alias("patient")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("month").over(Window.partitionBy("clinic_id", "patient"))
    named = F.col("patient").isNotNull()
    return months.withColumn("first", first).groupBy("clinic_id", "month").agg(
        F.sum("n").alias("bookings"),
        F.count(F.when(named & (F.col("month") == F.col("first")), 1)).alias("new_patients"),
        F.count(F.when(named & (F.col("month") > F.col("first")), 1)).alias("returning_patients"),
        F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).alias("unidentified"),
    )


def version_changes(old: Assessment, new: Assessment) -> DataFrame:
    """Bookings that differ between two versions of the same files: added, withdrawn or moved.

    A booking moves when its clinic or UTC date changes.  A version that fails the
    file checks has no bookings.
    """

    def version(assessment: Assessment, side: str) -> DataFrame:
        return kept_rows(assessment.readable_rows()).select(
            "filename", F.col("id_key").alias("appointment_id"), F.col("clinic_id").alias(f"{side}_clinic_id"), F.col("appointment_date").alias(f"{side}_date")
        )

    both = version(old, "old").join(version(new, "new"), ["filename", "appointment_id"], "full")
    same = (F.col("old_clinic_id") == F.col("new_clinic_id")) & (F.col("old_date") == F.col("new_date"))
    # A kept booking always has a date, so a null one means that the version lacks the booking.
    change = F.when(F.col("old_date").isNull(), "added").when(F.col("new_date").isNull(), "withdrawn").when(~same, "moved")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "filename", "appointment_id", "change", "old_clinic_id", "old_date", "new_clinic_id", "new_date"
    )


# -- the same results as DuckDB SQL ---------------------------------------
# Over views named landing_files, booking_rows, resent_files and resent_rows.

def _tagged_sql(files: str, rows: str) -> str:
    return TAGGED_ROWS_SQL.replace("FROM landing_files", f"FROM {files}").replace("FROM booking_rows", f"FROM {rows}")


CURRENT_BOOKINGS_SQL = f"""
WITH all_files AS (
  SELECT path, filename, folder, size_bytes, modified_at, header FROM landing_files WHERE path NOT IN (SELECT path FROM resent_files)
  UNION ALL SELECT path, filename, folder, size_bytes, modified_at, header FROM resent_files
), all_rows AS (
  SELECT path, row_pos, appointment_id, clinic_id, patient_id, created_at, n_fields FROM booking_rows WHERE path NOT IN (SELECT path FROM resent_files)
  UNION ALL SELECT path, row_pos, appointment_id, clinic_id, patient_id, created_at, n_fields FROM resent_rows
)
SELECT id_key AS appointment_id, clinic_key AS clinic_id,
       CASE WHEN patient_id NOT IN (SELECT unnest(['', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None'])) THEN patient_id END AS patient_id,
       utc AS created_utc, day AS appointment_date, q.filename
FROM ({_tagged_sql("all_files", "all_rows")}) q JOIN all_files f USING (path) WHERE reason = 'kept'
QUALIFY ROW_NUMBER() OVER (PARTITION BY id_key ORDER BY modified_at DESC, q.filename DESC) = 1
"""

NEW_AND_RETURNING_PATIENTS_SQL = f"""
WITH b AS (
  SELECT clinic_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month,
         CASE WHEN regexp_full_match(trim(patient_id), '[+]?0*([.]0*)?') THEN NULL
              ELSE regexp_replace(trim(patient_id), '^[+]?0*([0-9]+?)([.]0*)?$', '\\1') END AS patient
  FROM ({CURRENT_BOOKINGS_SQL})
)
SELECT clinic_id, month, COUNT(*) AS bookings,
       COUNT(DISTINCT patient) FILTER (WHERE NOT seen) AS new_patients,
       COUNT(DISTINCT patient) FILTER (WHERE seen) AS returning_patients,
       COUNT(*) FILTER (WHERE patient IS NULL) AS unidentified
FROM (SELECT *, month > MIN(month) OVER (PARTITION BY clinic_id, patient) AS seen FROM b) GROUP BY 1, 2
"""

RESENT_FILE_CHANGES_SQL = f"""
WITH o AS (SELECT * FROM ({TAGGED_ROWS_SQL}) WHERE reason = 'kept' AND path IN (SELECT path FROM resent_files)),
     n AS (SELECT * FROM ({_tagged_sql("resent_files", "resent_rows")}) WHERE reason = 'kept' AND path IN (SELECT path FROM landing_files))
SELECT filename, id_key AS appointment_id,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'withdrawn' ELSE 'moved' END AS change,
       o.clinic_key AS old_clinic_id, o.day AS old_date, n.clinic_key AS new_clinic_id, n.day AS new_date
FROM o FULL JOIN n USING (filename, id_key)
WHERE (o.clinic_key, o.day) IS DISTINCT FROM (n.clinic_key, n.day)
"""

"""Ready-made jobs over a folder of parquet tables describing a landing folder.

Each job takes ``(spark, tables_dir)`` -- a folder holding ``landing_files``,
``booking_rows``, ``file_ledger`` and ``daily_counts`` as ``<name>.parquet`` --
and returns a lazy DataFrame.  Jobs that clean rows take ``as_of`` (default:
today in UTC), the last booking date accepted.

Jobs that change stored state (ingest runs, streaming) live in
:mod:`visitflow.plans` and :mod:`visitflow.streaming`; they read a landing
folder of CSV files and write a table store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import approx, bookings, files, profiles, quality, reports
from visitflow.session import scratch_dir, staged
from visitflow.sources.tables import (
    read_booking_rows,
    read_daily_counts,
    read_file_ledger,
    read_landing_files,
    read_resent_files,
    read_resent_rows,
)

AsOf = _dt.date | str | None


def _assessment(spark: SparkSession, tables_dir: str, as_of: AsOf) -> quality.Assessment:
    return quality.assess(read_landing_files(spark, tables_dir), read_booking_rows(spark, tables_dir), as_of)


def _row_assessment(
    spark: SparkSession, tables_dir: str, as_of: AsOf, cells: tuple[str, ...] = (), keys: tuple[str, ...] = quality.CLINIC_DAY
) -> quality.Assessment:
    """The same for results that name single rows, whose text is parsed once."""
    rows = quality.staged_rows(read_booking_rows(spark, tables_dir), as_of, cells, keys)
    return quality.assess(read_landing_files(spark, tables_dir), rows, counts=False)


# -- landing folder and files -------------------------------------------------

def list_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.list_source_files(read_landing_files(spark, tables_dir))


def ignored_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.ignored_landing_files(read_landing_files(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.header_layouts(read_landing_files(spark, tables_dir))


def validate_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.validate_required_columns(read_landing_files(spark, tables_dir))


def find_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.find_new_files(read_landing_files(spark, tables_dir), read_file_ledger(spark, tables_dir)).select(
        "filename"
    )


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.malformed_lines(read_landing_files(spark, tables_dir), read_booking_rows(spark, tables_dir))


def detect_empty_files(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    candidates = files.find_new_files(read_landing_files(spark, tables_dir), read_file_ledger(spark, tables_dir))
    return quality.detect_empty_files(_assessment(spark, tables_dir, as_of), candidates)


# -- row cleaning -------------------------------------------------------------

def quality_report(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.quality_report(_row_assessment(spark, tables_dir, as_of, keys=()))


def clean_and_count(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.clean_and_count(_assessment(spark, tables_dir, as_of))


def rejection_counts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.rejection_counts(_assessment(spark, tables_dir, as_of))


def rejected_rows(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write the dropped rows to a quarantine table in the checkpoint folder, and read it."""
    return staged(quality.rejected_rows(_row_assessment(spark, tables_dir, as_of, quality.CELLS, keys=())), "rejected-rows")


def duplicate_appointments(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.duplicate_appointments(_row_assessment(spark, tables_dir, as_of, quality.CELLS, keys=()))


def quality_by_clinic(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.quality_by_clinic(_row_assessment(spark, tables_dir, as_of))


def resent_bookings_by_file(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.resent_bookings_by_file(_row_assessment(spark, tables_dir, as_of))


def audit_stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored counts with the files that the ledger marks as processed."""
    return quality.audit_stored_counts(
        read_landing_files(spark, tables_dir), read_booking_rows(spark, tables_dir),
        read_file_ledger(spark, tables_dir), read_daily_counts(spark, tables_dir),
    )


def top_spikes_from_raw(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean, count and rank spikes in one job, with no file state involved."""
    counts = clean_and_count(spark, tables_dir, as_of)
    return reports.top_spikes_per_clinic(counts)


# -- single bookings ----------------------------------------------------------

def current_bookings(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store the bookings of all files, then of those sent again, and return each booking in its latest state."""
    from visitflow.plans.bookings import BookingTable

    table = BookingTable(spark, scratch_dir(spark, "bookings"))
    table.add(read_landing_files(spark, tables_dir), read_booking_rows(spark, tables_dir), as_of)
    table.add(read_resent_files(spark, tables_dir), read_resent_rows(spark, tables_dir), as_of)
    return table.current()


def new_and_returning_patients(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Whether a clinic's growth comes from new patients, month by month."""
    return bookings.new_and_returning_patients(current_bookings(spark, tables_dir, as_of))


def resent_file_changes(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """What files that were sent again change against their first version, booking by booking."""
    first, again = read_landing_files(spark, tables_dir), read_resent_files(spark, tables_dir)
    old, new = first.join(again, "path", "left_semi"), again.join(first, "path", "left_semi")
    old_rows = read_booking_rows(spark, tables_dir).join(again, "path", "left_semi")
    return bookings.version_changes(
        quality.assess(old, quality.staged_rows(old_rows, as_of), counts=False),
        quality.assess(new, quality.staged_rows(read_resent_rows(spark, tables_dir), as_of), counts=False),
    )


# -- raw cell profiles --------------------------------------------------------

def null_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.null_token_counts(read_booking_rows(spark, tables_dir))


def timestamp_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.timestamp_format_profile(read_booking_rows(spark, tables_dir))


def clinic_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.clinic_spellings(read_booking_rows(spark, tables_dir))


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.parse_created_at_rows(read_booking_rows(spark, tables_dir))


def offset_date_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.offset_date_shifts(read_booking_rows(spark, tables_dir))


# -- approximate profiles -----------------------------------------------------

def approx_distinct_appointments_per_clinic(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return approx.approx_distinct_appointments_per_clinic(_row_assessment(spark, tables_dir, as_of))


def approx_daily_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_count_quantiles(read_daily_counts(spark, tables_dir))


def approx_top_clinics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_clinics(read_booking_rows(spark, tables_dir))


# -- reports over stored counts ------------------------------------------------

def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_daily_counts(spark, tables_dir)


def busiest_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_clinic(_counts(spark, tables_dir))


def busiest_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_weekday(_counts(spark, tables_dir))


def top_spikes_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_spikes_overall(_counts(spark, tables_dir))


def top_spikes_per_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_spikes_per_clinic(_counts(spark, tables_dir))


def top_drops_per_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_drops_per_clinic(_counts(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_totals(_counts(spark, tables_dir))


def clinic_daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clinic_daily_averages(_counts(spark, tables_dir))


def weekday_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_averages(_counts(spark, tables_dir))


def clinic_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clinic_day_changes(_counts(spark, tables_dir))


def overall_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overall_day_changes(_counts(spark, tables_dir))


def clinic_weekday_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clinic_weekday_averages(_counts(spark, tables_dir))


def busiest_weekday_per_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_weekday_per_clinic(_counts(spark, tables_dir))


def busiest_clinic_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_clinic_per_month(_counts(spark, tables_dir))


def monthly_clinic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_clinic_counts(_counts(spark, tables_dir))


def monthly_changes_per_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_changes_per_clinic(_counts(spark, tables_dir))


def weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_totals(_counts(spark, tables_dir))


def clinic_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clinic_activity_span(_counts(spark, tables_dir))


def clinic_longest_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clinic_longest_gaps(_counts(spark, tables_dir))


def rolling_average_per_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_average_per_clinic(_counts(spark, tables_dir))


def ledger_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from visitflow.plans.ledger import status_summary

    return status_summary(read_file_ledger(spark, tables_dir))


# -- ingest planning (no writes) -----------------------------------------------

def _plan(spark: SparkSession, tables_dir: str, as_of: AsOf):
    from visitflow.plans.ingest import plan_ingest

    return plan_ingest(
        read_landing_files(spark, tables_dir),
        read_booking_rows(spark, tables_dir),
        read_file_ledger(spark, tables_dir),
        read_daily_counts(spark, tables_dir),
        as_of,
    )


def _candidate_counts(spark: SparkSession, tables_dir: str, as_of: AsOf) -> DataFrame:
    from visitflow.plans.ingest import candidate_counts

    return candidate_counts(
        read_landing_files(spark, tables_dir), read_booking_rows(spark, tables_dir), read_file_ledger(spark, tables_dir), as_of
    )[2]


def detect_key_conflicts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Stored clinic-day keys that new, otherwise valid files would write again."""
    from visitflow.operators.conflicts import stored_conflicts

    return stored_conflicts(_candidate_counts(spark, tables_dir, as_of), read_daily_counts(spark, tables_dir))


def _free_counts(spark: SparkSession, tables_dir: str, as_of: AsOf) -> DataFrame:
    """Counts of new files that share no key with the stored counts."""
    from visitflow.operators.conflicts import stored_conflicts

    counts = staged(_candidate_counts(spark, tables_dir, as_of), "counts")
    blocked = stored_conflicts(counts, read_daily_counts(spark, tables_dir)).select("filename").distinct()
    return counts.join(blocked, "filename", "left_anti")


def file_overlap_pairs(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Pairs of new files sharing clinic-day keys, after files clashing with stored keys are set aside."""
    from visitflow.operators.conflicts import overlap_pairs

    return overlap_pairs(_free_counts(spark, tables_dir, as_of))


def contested_keys(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clinic days that several new files claim, after files clashing with stored keys are set aside."""
    from visitflow.operators.conflicts import contested_keys

    return contested_keys(_free_counts(spark, tables_dir, as_of))


def resolve_run_conflicts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Accept or reject each otherwise valid new file by the name-order walk."""
    return _plan(spark, tables_dir, as_of).decisions

"""Reports over stored counts: answers worked out by hand, and the reference SQL over the shipped tables."""

import datetime as dt
import math

import duckdb
import pytest

from visitflow import jobs
from visitflow.operators import files, profiles, reports


@pytest.fixture(scope="module")
def counts(spark):
    # Mondays are 1 and 8 January 2024. `a` has a gap and a fall, `c` a single day; `a` and `c` tie on average.
    rows = [("a", 1, 2), ("a", 2, 8), ("a", 8, 5), ("b", 1, 1), ("b", 2, 2), ("b", 3, 3), ("c", 3, 5)]
    return spark.createDataFrame(
        [(i, c, dt.date(2024, 1, d), n) for i, (c, d, n) in enumerate(rows)],
        "id long, clinic_id string, appointment_date date, appointment_count long",
    )


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_averages_and_ranks(counts):
    assert sorted(_rows(reports.clinic_daily_averages(counts), "rank", "clinic_id", "days", "total", "avg_per_day")) == [
        (1, "a", 3, 15, 5.0), (2, "c", 1, 5, 5.0), (3, "b", 3, 6, 2.0),
    ]
    assert _rows(reports.busiest_clinic(counts), "clinic_id", "avg_per_day") == [("a", 5.0)]


def test_weekdays_average_the_totals_of_their_dates(counts):
    # totals: Mon 3 and 5, Tue 10, Wed 8
    found = {r[0][:3]: r[1:] for r in _rows(reports.weekday_averages(counts), "weekday_name", "dates", "avg_appointments")}
    assert found == {"Mon": (2, 4.0), "Tue": (1, 10.0), "Wed": (1, 8.0)}
    assert _rows(reports.busiest_weekday(counts), "avg_appointments") == [(10.0,)]


def test_daily_totals(counts):
    assert sorted(_rows(reports.daily_totals(counts), "appointment_date", "total_appointments", "clinics")) == [
        (dt.date(2024, 1, 1), 3, 2), (dt.date(2024, 1, 2), 10, 2), (dt.date(2024, 1, 3), 8, 2), (dt.date(2024, 1, 8), 5, 1),
    ]


def _jan(*days):
    return tuple(dt.date(2024, 1, d) for d in days)


def test_changes_compare_with_the_last_day_that_has_counts(counts):
    columns = ("appointment_date", "prev_date", "total_appointments", "prev_total", "spike")
    rise, dip, fall = (*_jan(2, 1), 10, 3, 7), (*_jan(3, 2), 8, 10, -2), (*_jan(8, 3), 5, 8, -3)
    assert sorted(_rows(reports.overall_day_changes(counts), *columns)) == [rise, dip, fall]
    assert _rows(reports.top_spikes_overall(counts, 2), *columns) == [rise, dip]
    # `b` rises by one twice, so the earlier day comes first; `c` has nothing to compare with.
    a, b = [("a", *_jan(2, 1), 8, 2, 6), ("a", *_jan(8, 2), 5, 8, -3)], [("b", *_jan(2, 1), 2, 1, 1), ("b", *_jan(3, 2), 3, 2, 1)]
    assert sorted(_rows(reports.clinic_day_changes(counts), "clinic_id", *columns)) == a + b
    assert sorted(_rows(reports.top_spikes_per_clinic(counts, 1), "clinic_id", *columns)) == [a[0], b[0]]
    assert sorted(_rows(reports.top_drops_per_clinic(counts, 1), "clinic_id", *columns)) == [a[1], b[0]]


def test_spans_gaps_and_rolling_averages(counts):
    spans = _rows(reports.clinic_activity_span(counts), "clinic_id", "first_date", "last_date", "days", "total")
    assert sorted(spans) == [("a", *_jan(1, 8), 3, 15), ("b", *_jan(1, 3), 3, 6), ("c", *_jan(3, 3), 1, 5)]
    gaps = _rows(reports.clinic_longest_gaps(counts), "clinic_id", "gap_start", "gap_end", "gap_days")
    assert sorted(gaps) == [("a", *_jan(2, 8), 6), ("b", *_jan(1, 2), 1)]
    rolling = reports.rolling_average_per_clinic(counts).where("clinic_id = 'a'")
    assert sorted(_rows(rolling, "appointment_date", "rolling_sum", "observed_days", "rolling_avg")) == [
        (*_jan(1), 2, 1, 2.0), (*_jan(2), 10, 2, 5.0), (*_jan(8), 13, 2, 6.5),
    ]


def test_weeks_and_weekdays_of_clinics(counts):
    assert sorted(_rows(reports.weekly_totals(counts), "week_start", "appointments", "days")) == [(*_jan(1), 21, 3), (*_jan(8), 5, 1)]
    weekdays = {(c, w[:3]): rest for c, w, *rest in _rows(reports.clinic_weekday_averages(counts), "clinic_id", "weekday_name", "days", "avg_appointments")}
    assert weekdays[("a", "Mon")] == [2, 3.5] and weekdays[("a", "Tue")] == [1, 8.0] and len(weekdays) == 6
    busiest = _rows(reports.busiest_weekday_per_clinic(counts), "clinic_id", "weekday_name", "avg_appointments")
    assert sorted((c, w[:3], n) for c, w, n in busiest) == [("a", "Tue", 8.0), ("b", "Wed", 3.0), ("c", "Wed", 5.0)]


def test_months_without_counts_are_skipped(spark):
    # In January both clinics average 4; `a` has no February.
    rows = [("a", dt.date(2024, 1, 31), 4), ("a", dt.date(2024, 3, 1), 10), ("a", dt.date(2024, 3, 31), 2), ("b", dt.date(2024, 1, 5), 4)]
    counts = spark.createDataFrame(rows, "clinic_id string, appointment_date date, appointment_count long")
    assert sorted(_rows(reports.monthly_clinic_counts(counts), "clinic_id", "month", "appointments", "days")) == [
        ("a", "2024-01", 4, 1), ("a", "2024-03", 12, 2), ("b", "2024-01", 4, 1),
    ]
    changes = reports.monthly_changes_per_clinic(counts)
    assert _rows(changes, "clinic_id", "month", "prev_month", "appointments", "prev_appointments", "change") == [("a", "2024-03", "2024-01", 12, 4, 8)]
    assert sorted(_rows(reports.busiest_clinic_per_month(counts), "month", "clinic_id", "avg_per_day")) == [("2024-01", "a", 4.0), ("2024-03", "a", 6.0)]


# Every job whose result a SQL statement gives over the same tables.
STATEMENTS = [
    (jobs.ignored_landing_files, files.IGNORED_LANDING_FILES_SQL),
    (jobs.header_layouts, files.HEADER_LAYOUTS_SQL),
    (jobs.validate_required_columns, files.VALIDATE_REQUIRED_COLUMNS_SQL),
    (jobs.find_new_files, files.FIND_NEW_FILES_SQL),
    (jobs.malformed_lines, files.MALFORMED_LINES_SQL),
    (jobs.null_token_counts, profiles.NULL_TOKEN_COUNTS_SQL),
    (jobs.timestamp_format_profile, profiles.TIMESTAMP_FORMAT_PROFILE_SQL),
    (jobs.clinic_spellings, profiles.CLINIC_SPELLINGS_SQL),
    (jobs.ledger_status_summary, profiles.LEDGER_STATUS_SUMMARY_SQL),
    (jobs.parse_created_at, profiles.PARSE_CREATED_AT_SQL),
    (jobs.busiest_clinic, reports.BUSIEST_CLINIC_SQL),
    (jobs.busiest_weekday, reports.BUSIEST_WEEKDAY_SQL),
    (jobs.top_spikes_overall, reports.TOP_SPIKES_OVERALL_SQL),
    (jobs.top_spikes_per_clinic, reports.TOP_SPIKES_PER_CLINIC_SQL),
    (jobs.top_drops_per_clinic, reports.TOP_DROPS_PER_CLINIC_SQL),
    (jobs.daily_totals, reports.DAILY_TOTALS_SQL),
    (jobs.clinic_daily_averages, reports.CLINIC_DAILY_AVERAGES_SQL),
    (jobs.weekday_averages, reports.WEEKDAY_AVERAGES_SQL),
    (jobs.clinic_day_changes, reports.CLINIC_DAY_CHANGES_SQL),
    (jobs.overall_day_changes, reports.OVERALL_DAY_CHANGES_SQL),
    (jobs.clinic_weekday_averages, reports.CLINIC_WEEKDAY_AVERAGES_SQL),
    (jobs.busiest_weekday_per_clinic, reports.BUSIEST_WEEKDAY_PER_CLINIC_SQL),
    (jobs.busiest_clinic_per_month, reports.BUSIEST_CLINIC_PER_MONTH_SQL),
    (jobs.monthly_clinic_counts, reports.MONTHLY_CLINIC_COUNTS_SQL),
    (jobs.monthly_changes_per_clinic, reports.MONTHLY_CHANGES_PER_CLINIC_SQL),
    (jobs.weekly_totals, reports.WEEKLY_TOTALS_SQL),
    (jobs.clinic_activity_span, reports.CLINIC_ACTIVITY_SPAN_SQL),
    (jobs.clinic_longest_gaps, reports.CLINIC_LONGEST_GAPS_SQL),
    (jobs.rolling_average_per_clinic, reports.ROLLING_AVERAGE_PER_CLINIC_SQL),
]


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return f"{value:.9g}" if isinstance(value, float) and math.isfinite(value) else str(value)


def _table(names, rows):
    at = sorted(range(len(names)), key=names.__getitem__)
    return sorted(names), sorted(tuple(_plain(row[i]) for i in at) for row in rows)


@pytest.mark.parametrize("job, sql", STATEMENTS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_its_statement(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landing_files", "booking_rows", "file_ledger", "daily_counts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.execute(sql)
    found = job(spark, folder)
    assert _table(found.columns, found.collect()) == _table([c[0] for c in expected.description], expected.fetchall())

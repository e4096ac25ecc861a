"""Single bookings across files, by hand and against their DuckDB statements."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from visitflow import jobs
from visitflow.operators import bookings
from visitflow.plans.bookings import BookingTable

AS_OF = dt.date(2024, 12, 31)
HEADER = "appointment_id,clinic_id,patient_id,created_at"


def _files(spark, files):
    """A manifest and rows for {name: (day of modification, header, rows)}."""
    manifest = [(name, name, "", 9, dt.datetime(2024, 7, day), header) for name, (day, header, _) in files.items()]
    rows = [(name, pos, *row, 4) for name, (_, _, lines) in files.items() for pos, row in enumerate(lines, 1)]
    return (
        spark.createDataFrame(manifest, "path string, filename string, folder string, size_bytes long, modified_at timestamp, header string"),
        spark.createDataFrame(rows, "path string, row_pos long, appointment_id string, clinic_id string, patient_id string, created_at string, n_fields int"),
    )


FIRST = {
    "a.csv": (1, HEADER, [("7", "Pier", "1", "2024-05-01"), ("8", "pier", "NA", "2024-05-02"), ("08", "dock", "3", "2024-05-03")]),
    "b.csv": (2, HEADER, [("007", "dock", "001", "2024-05-04"), ("9", "pier", " 4", "2024-05-05")]),
    "c.csv": (2, HEADER, [("9.0", "dock", "5", "2024-05-06"), ("10", None, "6", "2024-05-06")]),
}


def _current(table):
    return {r["appointment_id"]: (r["clinic_id"], r["patient_id"], r["appointment_date"].day, r["filename"]) for r in table.current().collect()}


def test_each_booking_is_kept_in_its_latest_state(spark, scratch):
    table = BookingTable(spark, f"{scratch}/bookings")
    table.add(*_files(spark, FIRST), AS_OF)
    whole = {"7": ("dock", "001", 4, "b.csv"), "8": ("pier", None, 2, "a.csv"), "9": ("dock", "5", 6, "c.csv")}
    assert _current(table) == whole

    by_file = BookingTable(spark, f"{scratch}/by-file")
    for name in reversed(FIRST):
        by_file.add(*_files(spark, {name: FIRST[name]}), AS_OF)
    assert _current(by_file) == whole

    # An unreadable new version of b.csv takes its bookings away, and the older state shows again.
    table.add(*_files(spark, {"b.csv": (9, "appointment_id,clinic_id", [("7", "dock", None, None)])}), AS_OF)
    assert _current(table) == whole | {"7": ("pier", "1", 1, "a.csv")}


def test_patients_are_new_once_per_clinic(spark):
    rows = [
        ("pier", "7", "2024-01-05"), ("pier", "007", "2024-01-06"), ("pier", "7.0", "2024-03-01"), ("dock", "7", "2024-03-01"),
        ("pier", "8", "2024-03-02"), ("pier", "0", "2024-01-01"), ("pier", "00.0", "2024-03-01"), ("pier", " ", "2024-03-01"), ("pier", None, "2024-03-09"),
    ]
    found = spark.createDataFrame([(c, p, dt.date.fromisoformat(d)) for c, p, d in rows], "clinic_id string, patient_id string, appointment_date date")
    got = {tuple(r) for r in bookings.new_and_returning_patients(found).collect()}
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert got == {("pier", january, 3, 1, 0, 1), ("pier", march, 5, 1, 1, 3), ("dock", march, 1, 1, 0, 0)}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.current_bookings, bookings.CURRENT_BOOKINGS_SQL),
        (jobs.new_and_returning_patients, bookings.NEW_AND_RETURNING_PATIENTS_SQL),
        (jobs.resent_file_changes, bookings.RESENT_FILE_CHANGES_SQL),
    ],
)
def test_same_as_sql(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("landing_files", "booking_rows", "resent_files", "resent_rows"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    got = job(spark, folder, AS_OF)
    columns = ", ".join(got.columns)
    expected = con.execute(f"SELECT {columns} FROM ({sql.replace('{as_of}', AS_OF.isoformat())})").fetchall()
    assert expected
    assert Counter(map(tuple, got.collect())) == Counter(expected)

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visitflow.functions import (
    canonical_appointment_id,
    normalize_clinic_id,
    null_if_token,
    strip_space,
    utc_date,
    with_booking_time,
    timestamp_shape,
    weekday_name,
)

PARSE_CASES = [
    ("2024-03-04 09:00", dt.datetime(2024, 3, 4, 9, 0)),
    ("2024/03/04 10:00:00", dt.datetime(2024, 3, 4, 10, 0)),
    ("2024-03-04T11:00:00", dt.datetime(2024, 3, 4, 11, 0)),
    ("2024-03-04T11:00:00Z", dt.datetime(2024, 3, 4, 11, 0)),
    ("2024-03-04 11:00:00+00:00", dt.datetime(2024, 3, 4, 11, 0)),
    ("2024-03-04T23:30:00-05:00", dt.datetime(2024, 3, 5, 4, 30)),
    ("2024-03-04 10:00+02:00", dt.datetime(2024, 3, 4, 8, 0)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-03", dt.datetime(2024, 3, 1)),
    ("2024", dt.datetime(2024, 1, 1)),
    ("20240304", dt.datetime(2024, 3, 4)),
    (" 2024-03-04", dt.datetime(2024, 3, 4)),
    ("2024-03-04T10:00:00.1234567Z", dt.datetime(2024, 3, 4, 10, 0, 0, 123456)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-02-29 24:00", None),
    ("2024-01-01 10:00:60", None),
    ("2024-01-01 10:00:00+19:00", dt.datetime(2023, 12, 31, 15, 0)),
    ("unknown", None),
    ("tbd", None),
    ("31/31/2024", None),
    ("202403", None),
    ("2024-3-4", None),
    ("10:30", None),
    ("2024-03-04 10:00:00." + "1" * 70 + "Z", dt.datetime(2024, 3, 4, 10, 0, 0, 111111)),
    ("20240304 10:00:00." + "1" * 60 + " trailing text", None),
    ("2024-03-04 10:00:00+20:00", dt.datetime(2024, 3, 3, 14)),
    ("2024-03-04Z", None),
]


def test_parse_created_at(spark):
    df = spark.createDataFrame([(s,) for s, _ in PARSE_CASES], "s string")
    got = {r["s"]: r["created_utc"] for r in with_booking_time(df, "s").collect()}
    for text, expected in PARSE_CASES:
        assert got[text] == expected, text


def test_parse_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = with_booking_time(spark.createDataFrame([("2024-03-04T23:30:00",)], "s string"), "s")
        row = df.select(utc_date("created_utc").alias("d")).first()
        assert row["d"] == dt.date(2024, 3, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "raw,expected",
    [("7", "7"), ("007", "7"), ("7.0", "7"), (" 7 ", "7"), ("+7", "7"), ("000", "0"), ("0.00", "0"),
     ("7.", "7"), ("7.5", "7.5"), ("abc", "abc"), ("1e3", "1e3")],
)
def test_canonical_id(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "s string").select(canonical_appointment_id("s")).first()[0] == expected


def test_clinic_normalisation(spark):
    # Made-up clinic spellings with tabs, ideographic spaces and case changes.
    cells = [" NORTH ", "\tNorth", "north　", "  ", "Nor th", " south "]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "s string").select(normalize_clinic_id("s")).collect()]
    assert got == ["north", "north", "north", "", "nor th", "south"]


def test_null_tokens(spark):
    cells = ["", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "-nan", "1.#QNAN", " NA", "na", "x", None]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "s string").select(null_if_token("s")).collect()]
    assert got == [None] * 10 + [" NA", "na", "x", None]


def test_timestamp_shapes(spark):
    cases = {
        "2024-03-04": "date", "2024/03/04": "date", "2024-03": "month", "20240304": "compact",
        "2024-03-04 10:00": "datetime", "2024-03-04T10:00:00": "datetime",
        "2024-03-04 10:00:00Z": "datetime_zone", "2024-03-04T10:00-05:00": "datetime_zone",
        "2024-02-30": "date", "2024": "other", "tbd": "other", "2024/03-04": "other",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", timestamp_shape("s")).collect()}
    assert got == cases


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["Monday", "Sunday"]
    assert df.select(F.lit(1)).count() == 2


def test_outer_white_space_next_to_visible_text(spark):
    spaces = ["", " ", "\t", "\u001c", " ", "　"]
    cells = [(a + text + b, text) for text in ("a", "a b", "été", "~", "\u007f") for a in spaces for b in spaces]
    df = spark.createDataFrame([*cells, ("", ""), (" ", ""), (None, None)], "cell string, text string")
    assert df.where(~strip_space("cell").eqNullSafe(F.col("text"))).collect() == []

"""Streaming ingest and live counts, on small inputs the tests write."""

import datetime as dt
import os
import time
from visitflow.streaming.live import stream_daily_totals

AS_OF = dt.date(2024, 6, 30)
H = "appointment_id,clinic_id,patient_id,created_at"


def _write(folder, name, rows, mtime=None):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join([H, *rows]) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _counts(store):
    return sorted((r["clinic_id"], r["appointment_date"], r["appointment_count"]) for r in store.visible_counts().collect())


def _rows_frame(spark):
    rows = [
        ("f1.csv", 1, "1", "north", "1", "2024-03-01"),
        ("f1.csv", 2, "2", " NORTH", "1", "2024-03-01"),
        ("f1.csv", 3, "1", "south", "1", "2024-03-02"),   # duplicate of row 1
        ("f1.csv", 4, "3", "NA", "1", "2024-03-02"),
        ("f1.csv", 5, "4", "south", "1", "1999-01-01"),
        ("f2.csv", 1, "1", "north", "1", "2024-03-01"),
        ("f2.csv", 2, "5", "west", "1", "tbd"),            # fails f2 whole
        ("f3.csv", 1, "9", "east", "1", "2024-03-03"),
        ("f3.csv", 2, "009", "east", "1", "2024-03-04"),   # duplicate of row 1
    ]
    df = spark.createDataFrame(
        [(p, r, a, c, pt, t, 4) for p, r, a, c, pt, t in rows],
        "path string, row_pos bigint, appointment_id string, clinic_id string, patient_id string, created_at string, n_fields int",
    )
    manifest = spark.createDataFrame(
        [(n, n, "", 10, dt.datetime(2024, 3, 5), H) for n in ("f1.csv", "f2.csv", "f3.csv")],
        "path string, filename string, folder string, size_bytes bigint, modified_at timestamp, header string",
    )
    return df, manifest


def test_stream_daily_totals(spark, scratch):
    counts = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 1), 2), (2, "b", dt.date(2024, 1, 1), 3), (4, "b", dt.date(2024, 1, 1), 1), (3, "a", dt.date(2024, 1, 2), 4)],
        "id bigint, clinic_id string, appointment_date date, appointment_count bigint",
    )
    source = os.path.join(scratch, "counts")
    counts.repartition(3).write.parquet(source)
    stream = spark.readStream.schema(counts.schema).option("maxFilesPerTrigger", "1").parquet(source)
    out = os.path.join(scratch, "totals")
    stream_daily_totals(stream, out, os.path.join(scratch, "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(dt.date(2024, 1, 1), 6, 2), (dt.date(2024, 1, 2), 4, 1)]

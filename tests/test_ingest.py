"""Landing-folder scenarios for a whole ingest run, on small files the test writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from visitflow.operators import conflicts
from visitflow.plans import alerts
from visitflow.plans.ingest import run_ingest
from visitflow.plans.store import TableStore
from visitflow.sources.landing import bind_records, list_landing_folder, read_landing_rows, scan_landing, scan_records

AS_OF = dt.date(2024, 6, 30)
H = "appointment_id,clinic_id,patient_id,created_at"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _lines(*rows, header=H):
    return "\n".join([header, *rows]) + "\n"


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    _write(root, "valid.csv", _lines("1,north,10,2024-03-04 09:00", "2,north,11,2024-03-04 10:00", "3,south,12,2024-03-05"))
    # Padded, upper-case, reordered header with an extra column; a quoted comma and line break in notes.
    _write(root, "reordered.csv", _lines(
        '2024-04-01 08:00,EAST ,20,100,"call back, later\nsecond line"',
        "2024-04-01 09:00,east,21,101,",
        header=" Created_At ,CLINIC_ID,Patient_ID,APPOINTMENT_ID,Notes"))
    _write(root, "name with space+plus.csv", _lines("5,west,30,2024-04-02 10:00"))
    # A null-token clinic and a short line that lacks created_at.
    _write(root, "tokens.csv", _lines("6,NA,40,2024-04-03", "7,west,41", "8,west,42,2024-04-03 12:00"))
    _write(root, "zero.csv", "")
    _write(root, "long.csv", _lines("9,north,50,2024-04-04", "10,north,51,2024-04-04,x"))
    _write(root, "nopatient.csv", _lines("11,north,2024-04-05", header="appointment_id,clinic_id,created_at"))
    _write(root, "headeronly.csv", _lines())
    _write(root, "junk.csv", _lines("12,north,60,2024-04-06", "13,north,61,tbd"))
    _write(root, "allold.csv", _lines("14,north,70,1999-01-01", "15,north,71,2099-01-01"))
    _write(root, "stored_clash.csv", _lines("16,stored,80,2024-03-01", "17,fresh,81,2024-03-02"))
    _write(root, "stored_sameday.csv", _lines("18,other,90,2024-03-01"))
    # Same id in two files on different days: counted in both.
    _write(root, "dup_a.csv", _lines("500,dupe,1,2024-05-01"))
    _write(root, "dup_b.csv", _lines("500,dupe,1,2024-05-02"))
    # a overlaps b, b overlaps c, a does not overlap c.
    _write(root, "chain_a.csv", _lines("600,chain,1,2024-05-10"))
    _write(root, "chain_b.csv", _lines("601,chain,1,2024-05-10", "602,chain,1,2024-05-11"))
    _write(root, "chain_c.csv", _lines("603,chain,1,2024-05-11"))
    _write(root, "_hidden.csv", _lines("19,north,1,2024-04-07"))
    _write(root, "notes.txt", "not a booking export\n")
    _write(root, "archive/valid.csv", _lines("20,north,1,2024-04-08"))
    _write(root, "UPPER.CSV", _lines("21,north,1,2024-04-08"))
    return root


def _store(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    stored = spark.createDataFrame(
        [(1, "stored", dt.date(2024, 3, 1), 5), (7, "north", dt.date(2024, 1, 2), 3)],
        "id bigint, clinic_id string, appointment_date date, appointment_count bigint",
    )
    ledger = spark.createDataFrame(
        [("old.csv", dt.date(2024, 1, 3), "Processed"), ("gone.csv", dt.date(2024, 1, 4), None)],
        "filename string, processed_date date, status string",
    )
    store.adopt(stored, ledger)
    return store


EXPECTED_STATUS = {
    "valid.csv": "Processed", "reordered.csv": "Processed", "name with space+plus.csv": "Processed",
    "tokens.csv": "Processed", "zero.csv": "Failed", "long.csv": "Failed", "nopatient.csv": "Failed",
    "headeronly.csv": "Empty", "junk.csv": "Failed", "allold.csv": "Empty", "stored_clash.csv": "Failed",
    "stored_sameday.csv": "Processed", "dup_a.csv": "Processed", "dup_b.csv": "Processed",
    "chain_a.csv": "Processed", "chain_b.csv": "Failed", "chain_c.csv": "Processed", "_hidden.csv": "Failed",
}


def test_run_statuses_counts_ledger_alerts(spark, landing, scratch):
    store = _store(spark, scratch)
    verdicts = {r["filename"]: r for r in run_ingest(spark, landing, store, AS_OF).collect()}
    assert {k: v["status"] for k, v in verdicts.items()} == EXPECTED_STATUS
    assert "lacks patient_id;" in verdicts["nopatient.csv"]["message"]
    assert verdicts["valid.csv"]["counts_written"] == 2 and verdicts["valid.csv"]["message"] is None

    counts = {(r["clinic_id"], r["appointment_date"]): (r["id"], r["appointment_count"]) for r in store.visible_counts().collect()}
    assert counts[("stored", dt.date(2024, 3, 1))] == (1, 5)
    assert ("fresh", dt.date(2024, 3, 2)) not in counts
    assert counts[("east", dt.date(2024, 4, 1))][1] == 2
    assert counts[("west", dt.date(2024, 4, 3))][1] == 1
    assert counts[("dupe", dt.date(2024, 5, 1))][1] == 1 and counts[("dupe", dt.date(2024, 5, 2))][1] == 1
    assert counts[("chain", dt.date(2024, 5, 10))][1] == 1 and counts[("chain", dt.date(2024, 5, 11))][1] == 1
    ids = sorted(v[0] for v in counts.values())
    assert ids[:2] == [1, 7] and ids[2:] == list(range(8, 8 + len(ids) - 2))

    ledger = {r["filename"]: r for r in store.ledger().collect()}
    assert ledger["gone.csv"]["status"] is None and ledger["old.csv"]["status"] == "Processed"
    assert "notes.txt" not in ledger and "UPPER.CSV" not in ledger
    assert ledger["name with space+plus.csv"]["status"] == "Processed"
    assert all(ledger[n]["processed_date"] == AS_OF for n in EXPECTED_STATUS)

    errors = store.alerts().where(F.col("status") == "error").collect()
    bad = {n for n, s in EXPECTED_STATUS.items() if s != "Processed"}
    assert sorted(r["file"] for r in errors) == sorted(bad)
    assert store.rejected_rows().where(F.col("path") == "tokens.csv").count() == 2

    # A rerun finds nothing new: one warning, nothing else changes.
    before = sorted(map(tuple, store.visible_counts().collect()))
    assert run_ingest(spark, landing, store, AS_OF).count() == 0
    assert sorted(map(tuple, store.visible_counts().collect())) == before
    warnings = store.alerts().where(F.col("status") == "warning").collect()
    assert len(warnings) == 1 and warnings[0]["file"] is None
    assert store.ledger().count() == len(EXPECTED_STATUS) + 2


def test_stop_before_commit_hides_counts(spark, landing, scratch):
    store = _store(spark, scratch)
    names = spark.createDataFrame([("valid.csv",)], "filename string")
    store.register(names, AS_OF, "r-crashed")
    counts = spark.createDataFrame(
        [(100, "north", dt.date(2024, 3, 4), 2, "valid.csv")],
        "id bigint, clinic_id string, appointment_date date, appointment_count bigint, filename string",
    )
    store.write_counts(counts, "r-crashed")
    assert store.visible_counts().where(F.col("clinic_id") == "north").where(F.col("appointment_date") == dt.date(2024, 3, 4)).count() == 0
    assert {r["filename"]: r["status"] for r in store.ledger().collect()}["valid.csv"] is None
    # The next run never retries the registered file.
    verdicts = {r["filename"] for r in run_ingest(spark, landing, store, AS_OF).collect()}
    assert "valid.csv" not in verdicts


def test_reader_binds_by_name(spark, landing):
    names = ["valid.csv", "reordered.csv", "tokens.csv"]
    scan = bind_records(scan_records(spark, landing, names))
    rows = {(r["path"], r["row_pos"]): r for r in scan.rows.collect()}
    first = rows[("reordered.csv", 1)]
    assert (first["appointment_id"], first["clinic_id"], first["patient_id"], first["created_at"]) == (
        "100", "EAST ", "20", "2024-04-01 08:00")
    assert rows[("reordered.csv", 2)]["appointment_id"] == "101"
    assert rows[("tokens.csv", 2)]["created_at"] is None and rows[("tokens.csv", 2)]["n_fields"] == 3
    headers = {r["filename"]: r["header_names"] for r in scan.headers.collect()}
    assert headers["reordered.csv"] == ["created_at", "clinic_id", "patient_id", "appointment_id", "notes"]


def test_listing_sees_hidden_and_empty_files(spark, landing):
    files = {r["path"]: r for r in list_landing_folder(spark, landing).collect()}
    assert files["zero.csv"]["size_bytes"] == 0
    assert "_hidden.csv" in files and files["archive/valid.csv"]["folder"] == "archive"


def test_alert_payload_json(spark):
    df = spark.createDataFrame([("error", "a.csv", "bad"), ("warning", None, "nothing new")], "status string, file string, message string")
    got = [r["payload"] for r in alerts.payloads(df).collect()]
    assert got == ['{"status":"error","file":"a.csv","message":"bad"}', '{"status":"warning","message":"nothing new"}']


def test_conflict_walk_follows_name_order(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for f in range(40):
        for _ in range(rnd.randint(1, 4)):
            rows.append((f"f{f:03d}.csv", f"c{rnd.randint(0, 5)}", dt.date(2024, 1, rnd.randint(1, 6)), 1))
    counts = spark.createDataFrame(rows, "filename string, clinic_id string, appointment_date date, appointment_count bigint").dropDuplicates(
        ["filename", "clinic_id", "appointment_date"])
    stored = spark.createDataFrame([(1, "c0", dt.date(2024, 1, 1), 3)], "id bigint, clinic_id string, appointment_date date, appointment_count bigint")
    decided = {r[0]: r[1] for r in conflicts.resolve_run_conflicts(counts, stored).collect()}
    # Brute force: the walk in name order.
    keys = {}
    for f, c, d, _ in rows:
        keys.setdefault(f, set()).add((c, d))
    taken, expected = {("c0", dt.date(2024, 1, 1))}, {}
    for f in sorted(keys):
        expected[f] = not (keys[f] & taken)
        if expected[f]:
            taken |= keys[f]
    assert decided == expected


def test_wide_files_and_quoted_names(spark, scratch):
    # exports made up for this test: forty columns, and a comma inside a header name
    from pathlib import Path

    folder = Path(scratch, "landing")
    folder.mkdir()
    extra = [f"x{i}" for i in range(36)]
    names = ["appointment_id", "clinic_id", "patient_id", "created_at"]
    (folder / "wide.csv").write_text(",".join(extra + names) + "\n" + ",".join(["-"] * 36 + ["5", "pier", "1", "2024-04-02"]) + "\n")
    (folder / "quoted.csv").write_text(",".join(names) + ',"notes, free"\n6,quay,1,2024-04-02,a,b\n')
    store = TableStore(spark, f"{scratch}/store")
    found = {r["filename"]: r["status"] for r in run_ingest(spark, str(folder), store, "2024-06-30", run_id="r1").collect()}
    assert found == {"wide.csv": "Processed", "quoted.csv": "Failed"}
    assert [r["clinic_id"] for r in store.visible_counts().collect()] == ["pier"]
    assert [r["file"] for r in store.alerts().collect()] == ["quoted.csv"]
    assert not list(Path(scratch, "store", "staging").glob("*/work"))
    run_ingest(spark, str(folder), store, "2024-06-30", run_id="r1")  # a replay adds nothing
    assert store.alerts().count() == 1


def test_present_tables_keep_their_rows(spark, scratch):
    spark.createDataFrame([(1, "pier", dt.date(2024, 1, 1), 2)], "id long, clinic_id string, appointment_date date, appointment_count long").write.parquet(f"{scratch}/store/daily_counts")
    store = TableStore(spark, f"{scratch}/store")
    assert {r["table_name"]: r["rows"] for r in store.init_tables().collect()}["daily_counts"] == 1


def test_lines_with_empty_fields_too_many_are_long(spark, scratch):
    from pathlib import Path

    # exports made up for this test
    folder = Path(scratch, "landing")
    folder.mkdir()
    (folder / "long.csv").write_text(_lines("1,pier,1,2024-03-01,"))
    (folder / "fits.csv").write_text(_lines('2,"quay ""a"", b",1,2024-03-01', '3,,"x,\n""y""",2024-03-01', "4,quay,1"))
    scan = bind_records(scan_records(spark, str(folder), ["long.csv", "fits.csv"]))
    assert sorted((r["path"], r["row_pos"], r["n_fields"]) for r in scan.rows.collect()) == [
        ("fits.csv", 1, 4), ("fits.csv", 2, 4), ("fits.csv", 3, 3), ("long.csv", 1, 5),
    ]
    store = TableStore(spark, f"{scratch}/store")
    found = {r["filename"]: r["status"] for r in run_ingest(spark, str(folder), store, AS_OF).collect()}
    assert found == {"long.csv": "Failed", "fits.csv": "Processed"}


def test_raw_rows_of_readable_files_with_hidden_names_too(spark, landing):
    rows = {(r["filename"], r["row_pos"]): r for r in read_landing_rows(spark, landing).collect()}
    assert rows[("_hidden.csv", 1)]["clinic_id"] == "north"
    assert rows[("tokens.csv", 1)]["clinic_id"] is None and rows[("reordered.csv", 1)]["clinic_id"] == "EAST "
    assert {"long.csv", "nopatient.csv", "zero.csv", "headeronly.csv"}.isdisjoint(f for f, _ in rows)


def test_row_ids_follow_file_clinic_and_date(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2)]
    keys = [(f, c, d) for f in ("a.csv", "b.csv", "c.csv") for c in ("x", "y") for d in days]
    rows = spark.createDataFrame(keys[::-1], "filename string, clinic_id string, appointment_date date").repartition(5)
    got = {(r["filename"], r["clinic_id"], r["appointment_date"]): r["id"] for r in conflicts.assign_row_ids(rows, 10).collect()}
    assert got == {key: 10 + n for n, key in enumerate(keys)}


def _small_folder(scratch, **texts):
    root = os.path.join(scratch, "exports")
    for name, text in texts.items():
        _write(root, f"{name}.csv", text)
    return root


def test_merged_runs_add_up_split_days(spark, scratch):
    # exports made up for this test: one day in two files and in the store
    store = _store(spark, scratch)
    day = "2024-03-01"
    folder = _small_folder(scratch, a=_lines(f"1,stored,1,{day}", f"2,pier,1,{day}"), b=_lines(f"3,pier,1,{day}", f"4,pier,2,{day}"), c=_lines("5,pier,1,soon"))
    found = {r["filename"]: r["status"] for r in run_ingest(spark, folder, store, AS_OF, merge=True).collect()}
    assert found == {"a.csv": "Processed", "b.csv": "Processed", "c.csv": "Failed"}
    expected = {("stored", 1, 6), ("north", 7, 3), ("pier", 8, 3)}
    assert {(r["clinic_id"], r["id"], r["appointment_count"]) for r in store.merged_counts().collect()} == expected
    run_ingest(spark, folder, store, AS_OF, merge=True)
    assert store.merged_counts().count() == 3 and [r["file"] for r in store.alerts().where("status = 'error'").collect()] == ["c.csv"]


def test_retry_reads_repaired_files_and_reports_runs(spark, scratch):
    # exports made up for this test; gone.csv was left unfinished, with its counts stored
    store = _store(spark, scratch)
    folder = _small_folder(scratch, gone=_lines(*[f"{n},north,1,2024-01-02" for n in (1, 2, 3)]), old=_lines("1,old,1,2024-01-05"),
                           bad=_lines("5,pier,1,soon"), part=_lines("6,quay,1,2024-02-01", "7,NA,,2024-02-01"))
    run_ingest(spark, folder, store, AS_OF, run_id="first")
    first = store.run_report().collect()
    assert [tuple(r) for r in first] == [("first", AS_OF, 2, 1, 1, 0, 0, 1)]
    quarantine = [("first", "part.csv", 2, "null_clinic_id", "7", "NA", None, "2024-02-01")]
    assert [tuple(r) for r in store.rejected_rows_by_run().collect()] == quarantine

    _write(folder, "bad.csv", _lines("5,pier,1,2024-02-02"))
    later = AS_OF + dt.timedelta(days=1)
    found = {r["filename"]: (r["status"], r["counts_written"]) for r in run_ingest(spark, folder, store, later, run_id="second", retry=True).collect()}
    assert found == {"gone.csv": ("Processed", 0), "bad.csv": ("Processed", 1)}
    ledger = {r["filename"]: (r["processed_date"], r["status"]) for r in store.ledger().collect()}
    assert ledger == {"gone.csv": (later, "Processed"), "bad.csv": (later, "Processed"), "part.csv": (AS_OF, "Processed"), "old.csv": (dt.date(2024, 1, 3), "Processed")}
    counts = sorted(map(tuple, store.visible_counts().collect()))
    assert len(counts) == 4
    for run in ("second", "third"):  # a replay and another retry change nothing
        assert run_ingest(spark, folder, store, later, run_id=run, retry=True).count() == 0
    assert sorted(map(tuple, store.visible_counts().collect())) == counts
    assert [r for r in store.run_report().collect() if r["run_id"] == "first"] == first
    assert [tuple(r) for r in store.rejected_rows_by_run().collect()] == quarantine


def test_files_sent_again_replace_their_counts(spark, scratch):
    folder, again = os.path.join(scratch, "first"), os.path.join(scratch, "again")
    _write(folder, "a.csv", _lines("1,pier,1,2024-03-01", "2,pier,2,2024-03-01", "3,pier,3,2024-03-02"))
    _write(folder, "b.csv", _lines("4,dock,1,2024-03-01"))
    _write(folder, "c.csv", _lines("5,mole,1,someday"))
    _write(folder, "d.csv", _lines("6,quay,1,2024-03-01"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.adopt(
        spark.createDataFrame([(1, "kept", AS_OF, 9)], "id long, clinic_id string, appointment_date date, appointment_count long"),
        spark.createDataFrame([("elsewhere.csv", AS_OF, "Processed")], "filename string, processed_date date, status string"),
    )
    run_ingest(spark, folder, store, AS_OF)

    def counts():
        return sorted((r["id"], r["clinic_id"], r["appointment_date"].day, r["appointment_count"]) for r in store.visible_counts().collect())

    assert counts() == [(1, "kept", 30, 9), (2, "pier", 1, 2), (3, "pier", 2, 1), (4, "dock", 1, 1), (5, "quay", 1, 1)]

    # a loses a booking, b turns unreadable, c is repaired, d now claims a day that the new a claims before it.
    _write(again, "a.csv", _lines("1,pier,1,2024-03-01", "3,pier,3,2024-03-02"))
    _write(again, "b.csv", _lines("4,dock,1,never"))
    _write(again, "c.csv", _lines("5,dock,1,2024-03-01"))
    _write(again, "d.csv", _lines("6,pier,1,2024-03-01"))
    _write(again, "elsewhere.csv", _lines("7,buoy,1,2024-03-01"))
    for name in os.listdir(again):
        os.utime(os.path.join(again, name), (2_000_000_000, 2_000_000_000))
    names = spark.createDataFrame([(n,) for n in os.listdir(again)], "filename string")
    found = {r["filename"]: r["status"] for r in run_ingest(spark, again, store, AS_OF, resent=names).collect()}
    assert found == {"a.csv": "Processed", "b.csv": "Failed", "c.csv": "Processed", "d.csv": "Failed"}
    replaced = [(1, "kept", 30, 9), (6, "pier", 1, 1), (7, "pier", 2, 1), (8, "dock", 1, 1)]
    assert counts() == replaced

    assert run_ingest(spark, again, store, AS_OF, resent=names).count() == 0
    assert counts() == replaced
    assert {r["filename"]: r["status"] for r in store.ledger().collect()} == found | {"elsewhere.csv": "Processed"}
    assert store.alerts().where("file = 'd.csv'").count() == 1


def test_first_scan_has_the_required_columns_alone(spark, tmp_path):
    names = ["appointment_id", "clinic_id", "patient_id", "created_at", *[f"extra{i}" for i in range(6)]]
    for width in (4, 6, 7, 10):
        (tmp_path / f"w{width}.csv").write_text(",".join(names[:width]) + "\n" + ",".join(str(i) for i in range(width)) + "\n1,2\n")
    scans = []

    def keep(df, name):
        scans.append(name)
        return df.localCheckpoint()

    scan = scan_landing(spark, str(tmp_path), [f"w{w}.csv" for w in (4, 6, 7, 10)], keep)
    assert [n for n in scans if n.startswith("records")] == ["records-4", "records-6", "records-12"]
    assert {(r["filename"], r["header_width"]) for r in scan.headers.collect()} == {(f"w{w}.csv", w) for w in (4, 6, 7, 10)}
    rows = sorted(tuple(r) for r in scan.rows.collect())
    assert rows == sorted(r for w in (4, 6, 7, 10) for r in [(f"w{w}.csv", 1, "0", "1", "2", "3", w), (f"w{w}.csv", 2, "1", "2", None, None, 2)])


def test_headers_are_found_without_counting_files_again(spark, tmp_path):
    names = ["a+b 100%.csv", "plain.csv", "x%2By.csv"]
    for name in names:
        (tmp_path / name).write_text(f"appointment_id,clinic_id,patient_id,created_at\n1,{name},p,2024-01-01\n")
    scan = bind_records(scan_records(spark, str(tmp_path), names).localCheckpoint(), file_bound=len(names))
    assert sorted(r["filename"] for r in scan.headers.collect()) == names
    assert sorted((r["path"], r["clinic_id"], r["row_pos"]) for r in scan.rows.collect()) == [(n, n, 1) for n in names]

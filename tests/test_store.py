"""The table store: months and runs of stored counts, and snapshots of the ledger log."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from visitflow.operators import reports
from visitflow.plans import store as store_module
from visitflow.plans.ingest import run_ingest
from visitflow.plans.store import TableStore

DAY = dt.date(2024, 6, 30)
COUNTS = "id long, clinic_id string, appointment_date date, appointment_count long, filename string"


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, f"{scratch}/store")


def _counts(spark, *rows):
    return spark.createDataFrame([(i, "pier", date, n, file) for i, date, n, file in rows], COUNTS)


def _commit(spark, store, run, *files):
    store.commit_statuses(spark.createDataFrame([(f, "Processed") for f in files], "filename string, status string"), DAY, run)


def _shown(counts):
    return sorted((r["id"], r["appointment_count"]) for r in counts.collect())


def _totals_hold(store):
    counts, days = store.visible_counts(), store.day_totals()
    sums = counts.groupBy("appointment_date").agg(F.sum("appointment_count"))
    assert sorted(map(repr, map(tuple, days.collect()))) == sorted(map(repr, map(tuple, sums.collect())))
    for report in (reports.top_spikes_overall, reports.busiest_weekday):
        assert report(days).collect() == report(counts).collect()


def test_only_the_named_months_are_read(spark, store, capsys):
    store.adopt(_counts(spark, (1, dt.date(2024, 1, 31), 4, None), (2, None, 9, None)))
    store.write_counts(_counts(spark, (3, dt.date(2024, 1, 1), 5, "a.csv"), (4, dt.date(2024, 3, 1), 6, "a.csv")), "r1")
    _commit(spark, store, "r1", "a.csv")
    january = store.visible_counts(["2024-01"])
    assert _shown(january) == [(1, 4), (2, 9), (3, 5)]  # a row without a date lies in no month
    january.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 2024-01", capsys.readouterr().out)
    assert _shown(store.visible_counts()) == [(1, 4), (2, 9), (3, 5), (4, 6)]
    assert _shown(store.visible_counts([])) == [(2, 9)]
    _totals_hold(store)


def test_a_repeated_write_replaces_every_month_of_its_run(spark, store):
    store.write_counts(_counts(spark, (1, dt.date(2024, 1, 1), 5, "a.csv"), (2, dt.date(2024, 2, 1), 6, "a.csv")), "r1")
    store.write_counts(_counts(spark, (1, dt.date(2024, 2, 1), 7, "a.csv")), "r1")
    _commit(spark, store, "r1", "a.csv")
    assert _shown(store.visible_counts()) == [(1, 7)]
    _totals_hold(store)


def test_adopting_again_replaces_all_adopted_counts(spark, store):
    store.adopt(_counts(spark, (1, dt.date(2024, 1, 1), 5, None), (2, dt.date(2024, 2, 1), 6, None)))
    store.adopt(_counts(spark, (3, dt.date(2024, 2, 2), 7, None)))
    assert _shown(store.visible_counts()) == [(3, 7)]
    _totals_hold(store)
    store.adopt(_counts(spark))
    assert _shown(store.visible_counts()) == [] and store.day_totals().count() == 0


def test_counts_without_folders_or_in_run_folders_stay(spark, scratch, store):
    old = _counts(spark, (1, dt.date(2024, 1, 1), 2, None)).drop("filename")
    old.write.parquet(store.path("daily_counts"))
    _counts(spark, (2, dt.date(2024, 1, 2), 3, "b.csv")).write.parquet(store.path("daily_counts") + "/run_id=r0")
    _commit(spark, store, "r0", "b.csv")
    folder = f"{scratch}/exports"  # made up for this test: one day is stored already
    os.makedirs(folder)
    head = "appointment_id,clinic_id,patient_id,created_at\n"
    for name, day in (("c", "2024-01-02"), ("d", "2024-01-03")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(f"{head}1,pier,1,{day}\n")
    found = {r["filename"]: r["status"] for r in run_ingest(spark, folder, store, DAY).collect()}
    assert found == {"c.csv": "Failed", "d.csv": "Processed"}
    assert _shown(store.visible_counts()) == [(1, 2), (2, 3), (3, 1)]
    _totals_hold(store)


def test_snapshots_take_over_the_ledger_log(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "SEGMENT_FILES", 4)
    store.ensure_tables()
    for n in range(8):
        store.register(spark.createDataFrame([(f"{n}.csv",)], "filename string"), DAY, f"r{n}")
        _commit(spark, store, f"r{n}", f"{n}.csv")
        store.snapshot_ledger()
    assert len(os.listdir(store.path("file_ledger_snapshots"))) > 1
    assert len(store.ledger_log().inputFiles()) < 8
    assert store.ledger_log().count() == 16
    assert sorted(map(tuple, store.ledger().collect())) == [(f"{n}.csv", DAY, "Processed") for n in range(8)]


def test_a_stopped_snapshot_is_not_read(spark, store):
    _commit(spark, store, "r1", "a.csv")
    stopped = store.path("file_ledger_snapshots") + "/99999999999999999999-stopped"
    os.makedirs(stopped + "/_temporary")
    _commit(spark, store, "r2", "b.csv")
    assert sorted(r["filename"] for r in store.ledger().collect()) == ["a.csv", "b.csv"]


def test_compaction_changes_nothing_for_readers(spark, scratch, store):
    store.adopt(_counts(spark, (1, dt.date(2024, 1, 1), 5, None), (2, dt.date(2024, 1, 1), 5, None), (3, None, 9, None)), spark.createDataFrame([("old.csv", DAY, None)], "filename string, processed_date date, status string"))
    folder = f"{scratch}/exports"  # made up for this test: one file per run, one of them without bookings
    os.makedirs(folder)
    for n in range(1, 5):
        with open(f"{folder}/{n}.csv", "w") as f:
            f.write("appointment_id,clinic_id,patient_id,created_at\n" + f"1,pier,1,2024-01-{n + 1:02d}\n" * (n > 1))
        run_ingest(spark, folder, store, DAY)
    store.write_counts(_counts(spark, (50, dt.date(2024, 1, 9), 5, "stopped.csv")), "stopped")

    def shown():
        tables = store.visible_counts(), store.ledger(), store.alerts(), store.run_report(), store.day_totals(), store.rejected_rows()
        return [sorted(map(repr, t.collect())) for t in tables]

    before = shown()
    sizes = {r["table_name"]: tuple(r)[1:] for r in store.compact().collect()}
    assert shown() == before
    assert {t: s[0] for t, s in sizes.items()} == {"daily_counts": 6, "file_ledger": 5, "alerts": 1}
    assert sizes["daily_counts"][1:] == (6, 2) and sizes["file_ledger"][2] == 1
    assert [tuple(r)[2:] for r in store.compact().collect()] == [(s[2], s[2]) for s in sizes.values()]

    # The stopped run is repeated, a new one follows, and other counts are taken over.
    store.write_counts(_counts(spark, (7, dt.date(2024, 1, 9), 5, "stopped.csv")), "stopped")
    _commit(spark, store, "stopped", "stopped.csv")
    assert store.visible_counts().count() == 7
    _totals_hold(store)
    store.adopt(_counts(spark, (1, dt.date(2024, 3, 1), 8, None)))
    assert _shown(store.visible_counts()) == [(1, 8), (4, 1), (5, 1), (6, 1), (7, 5)]
    _totals_hold(store)

"""A table store for counts, the file ledger, alerts and rejected rows, on plain parquet.

Parquet has no transactions, unique keys or updates, so the store keeps the
guarantees a relational store would give by how it writes:

* ``daily_counts`` is partitioned by calendar month and ``run_id``; a run writes
  its counts to its own partitions with dynamic overwrite, which is safe to
  repeat, and a check of new counts reads only the months that they fall in;
* ``day_totals`` holds the sums of each run per file and date, written with its
  counts, so reports by date or weekday needn't read the counts of all clinics;
* ``file_ledger`` is an append-only log; a file's current entry is its row
  with the highest ``seq``.  A run appends null-status rows for its files
  before reading them, and appends their final statuses last, in one write.
  Once the log has many small files, a snapshot takes over all its rows;
* counts are visible only when their ``(filename, run_id)`` has a committed
  ``Processed`` entry, so a run that stops between writing counts and
  committing statuses leaves its counts invisible and its files null --
  never retried, never half-stored;
* a file that is sent again keeps its counts until the statuses of the run that reads
  it again are committed; that one write withdraws the old counts and shows the new ones;
* rows adopted from an existing store (``adopt``) are visible as they are;
* ``compact`` merges the small files that runs leave.  It writes a snapshot of a
  table, which counts once it is whole, and the next runs write to a new segment.
  Readers open the last snapshot and its segment alone.  Older ones stay until
  someone deletes them.

One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.timestamps import calendar_month
from visitflow.plans.ledger import current_entries

ADOPTED_RUN = "adopted"
#: Files that a segment of the ledger log may hold before a snapshot takes over.
SEGMENT_FILES = 64
#: File name of rows that only replace what an earlier attempt left in a partition.
REPLACED = ""

COUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("clinic_id", T.StringType()),
    T.StructField("appointment_date", T.DateType()),
    T.StructField("appointment_count", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("run_id", T.StringType()),
])
DAY_TOTALS_SCHEMA = T.StructType([
    T.StructField("appointment_date", T.DateType()),
    T.StructField("appointment_count", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("run_id", T.StringType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("processed_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
ALERTS_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("appointment_id", T.StringType()),
    T.StructField("clinic_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

_TABLES = {
    "daily_counts": COUNTS_SCHEMA,
    "day_totals": DAY_TOTALS_SCHEMA,
    "file_ledger": LEDGER_SCHEMA,
    "alerts": ALERTS_SCHEMA,
    "rejected_rows": REJECTED_SCHEMA,
}


def next_seq() -> int:
    """A write sequence number that grows from one write to the next (microseconds)."""
    return time.time_ns() // 1000


class TableStore:
    """The store under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def _names(self, folder: str) -> list[str]:
        """Names of the files and folders directly under ``folder``; none if it is absent."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def _parts(self, table: str) -> list[str]:
        """The last whole snapshot of a table, if any, and the segment that runs write to."""
        snapshots = self.path(f"{table}_snapshots")
        for name in sorted(self._names(snapshots), reverse=True):
            if "_SUCCESS" in self._names(f"{snapshots}/{name}"):
                return [f"{snapshots}/{name}", f"{self.path(f'{table}_segments')}/{name}"]
        return [self.path(table)]

    def _read(self, table: str) -> DataFrame:
        """All rows of a table, whether its files lie in month folders, in run folders or in none."""
        schema, found = _TABLES[table], []
        for root in self._parts(table):
            layouts: dict[str, list[str]] = {}
            for name in self._names(root):
                if not name.startswith(("_", ".")) or "=" in name:
                    layouts.setdefault(name.rpartition("=")[0], []).append(f"{root}/{name}")
            reader = self.spark.read.schema(schema).option("basePath", root)
            found += [reader.parquet(*paths) for paths in layouts.values()]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], schema)

    def _snapshot(self, table: str, rows: DataFrame) -> None:
        """Let `rows` take the place of all that a table holds."""
        months = ["month"] if "month" in rows.columns else []
        name = f"{next_seq():020d}-{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", *months).write.partitionBy(*months).parquet(f"{self.path(f'{table}_snapshots')}/{name}")

    # -- creation -------------------------------------------------------------

    def init_tables(self) -> DataFrame:
        """Create absent tables empty, keep present ones; ``(table_name, rows)`` after the call."""
        self.ensure_tables()
        sizes = [
            ("daily_counts", self.visible_counts().count()),
            ("file_ledger", self.ledger().count()),
            ("alerts", self.alerts().count()),
        ]
        return self.spark.createDataFrame(sizes, "table_name string, rows bigint")

    def ensure_tables(self) -> None:
        """Create absent tables with their schemas; present tables and rows are left alone."""
        for table, schema in _TABLES.items():
            if not self._exists(table):
                empty = self.spark.createDataFrame([], schema)
                writer = empty.write.mode("ignore")
                if table != "file_ledger":
                    writer = writer.partitionBy(*[c for c in ("month", "run_id") if c in schema.fieldNames()])
                writer.parquet(self.path(table))

    def adopt(self, counts: DataFrame | None = None, ledger: DataFrame | None = None) -> None:
        """Take over counts and ledger rows kept elsewhere (they become visible as they are)."""
        if counts is not None:
            self.write_counts(counts.withColumn("filename", F.lit(None).cast("string")), ADOPTED_RUN)
        if ledger is not None:
            (
                ledger.select("filename", "processed_date", "status")
                .withColumn("run_id", F.lit(ADOPTED_RUN))
                .withColumn("seq", F.lit(0).cast("long"))
                .write.mode("append")
                .parquet(self._parts("file_ledger")[-1])
            )

    # -- reads ----------------------------------------------------------------

    def ledger_log(self) -> DataFrame:
        parts = [p for p in self._parts("file_ledger") if self._names(p)]
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*parts)

    def snapshot_ledger(self) -> None:
        """Write a snapshot of the ledger log if its current segment has many files.

        A snapshot counts once it is whole; one that was stopped is never read.
        """
        if len(self._names(self._parts("file_ledger")[-1])) > SEGMENT_FILES:
            self._snapshot("file_ledger", self.ledger_log())

    def compact(self) -> DataFrame:
        """Merge the small files of all tables; ``(table_name, rows, files_before, files_after)`` of the main ones.

        ``rows`` is what readers see, which stays the same.  Rows of runs that never
        committed are left behind, as no reader shows them and a repeated run writes them anew.
        """
        before = self._file_counts()
        for table, file in (("daily_counts", "filename"), ("day_totals", "filename"), ("alerts", "file"), ("rejected_rows", "path")):
            rows = self._read(table)
            if self._has_pieces(table, rows):
                self._snapshot(table, self._of_finished_files(rows, file))
        if self._has_pieces("file_ledger", self.ledger_log()):
            self._snapshot("file_ledger", self.ledger_log())
        after = self._file_counts()
        rows = {"daily_counts": self.visible_counts(), "file_ledger": self.ledger(), "alerts": self.alerts()}
        found = [(table, shown.count(), before[table], after[table]) for table, shown in rows.items()]
        return self.spark.createDataFrame(found, "table_name string, rows bigint, files_before bigint, files_after bigint")

    def _has_pieces(self, table: str, rows: DataFrame) -> bool:
        """Whether a table has several files, some of them newer than its last snapshot."""
        return bool(self._names(self._parts(table)[-1])) and len(rows.inputFiles()) > 1

    def _file_counts(self) -> dict[str, int]:
        """The number of data files that a full read of each main table opens."""
        tables = {"daily_counts": self.counts_log(), "file_ledger": self.ledger_log(), "alerts": self._read("alerts")}
        return {table: len(rows.inputFiles()) for table, rows in tables.items()}

    def ledger_entries(self) -> DataFrame:
        """One row per filename with its current date, status and run, and the version of the file that was read."""
        return current_entries(self.ledger_log())

    def ledger(self) -> DataFrame:
        """The ledger as users see it: ``(filename, processed_date, status)``."""
        return self.ledger_entries().select("filename", "processed_date", "status")

    def counts_log(self) -> DataFrame:
        return self._read("daily_counts")

    def last_id(self) -> int:
        """The largest id ever shown, withdrawn counts included; 0 if there is none."""
        return self._of_finished_files(self.counts_log(), "filename").agg(F.max("id")).first()[0] or 0

    def visible_counts(self, months: list[str] | None = None, without: DataFrame | None = None) -> DataFrame:
        """Counts of adopted rows and of files whose ``Processed`` status is committed.

        With ``months`` (``yyyy-MM``), only their folders are read, and files that lie in no month's folder.
        ``without`` names files (``filename``) whose counts are left out.
        """
        counts = self.counts_log()
        if months is not None:
            counts = counts.where(F.col("month").isin(months) | F.col("month").isNull())
        shown = self._visible(counts)
        if without is not None:
            shown = shown.join(without, "filename", "left_anti")
        return shown.select("id", "clinic_id", "appointment_date", "appointment_count")

    def day_totals(self) -> DataFrame:
        """The sum of all visible counts per date, as ``(appointment_date, appointment_count)``.

        Reports that add up all clinics of a date give the same for these rows as for the counts.
        """
        stored = self._visible(self._read("day_totals")).select("appointment_date", "appointment_count")
        # Counts that lie in no month's folder have no stored totals.
        others = self.visible_counts([]).select("appointment_date", "appointment_count")
        return stored.unionByName(others).groupBy("appointment_date").agg(F.sum("appointment_count").alias("appointment_count"))

    def _visible(self, rows: DataFrame) -> DataFrame:
        """Rows that were adopted, and those of files whose ``Processed`` status is committed."""
        committed = (
            self.ledger_entries()
            .where(F.col("status") == "Processed")
            .select("filename", "run_id")
        )
        # rows of a table that was there before have no run
        taken_over = F.coalesce("run_id", F.lit(ADOPTED_RUN)) == ADOPTED_RUN
        adopted = rows.where(taken_over & ~F.col("filename").eqNullSafe(REPLACED))
        ingested = rows.where(~taken_over).join(committed, ["filename", "run_id"], "left_semi")
        return adopted.unionByName(ingested)

    def _of_finished_files(self, rows: DataFrame, file: str) -> DataFrame:
        """Rows that name no file or no run, and those of files whose run committed a status.

        A file that a later run reads again keeps the rows of the earlier run.
        """
        done = self.ledger_log().where(F.col("status").isNotNull()).select(F.col("filename").alias(file), "run_id")
        free = F.col(file).isNull() | F.col("run_id").isNull()
        return rows.where(free).unionByName(rows.where(~free).join(done, [file, "run_id"], "left_semi"))

    def alerts(self) -> DataFrame:
        return self._of_finished_files(self._read("alerts"), "file").select("status", "file", "message")

    def rejected_rows(self) -> DataFrame:
        return self._of_finished_files(self._read("rejected_rows"), "path")

    def merged_counts(self) -> DataFrame:
        """Visible counts with one row per clinic day: the summed count under the smallest id."""
        days = self.visible_counts().groupBy("clinic_id", "appointment_date")
        merged = days.agg(F.min("id").alias("id"), F.sum("appointment_count").alias("appointment_count"))
        return merged.select("id", "clinic_id", "appointment_date", "appointment_count")

    def rejected_rows_by_run(self) -> DataFrame:
        """Quarantined rows with the run that rejected them; empty fields are null, other cells as written."""
        cells = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("appointment_id", "clinic_id", "patient_id", "created_at")]
        return self.rejected_rows().select("run_id", F.col("path").alias("filename"), "row_pos", "reason", *cells)

    def run_report(self) -> DataFrame:
        """One row per run: its date, the files it registered by the status it gave them, and the rows it stored.

        Rows taken over from elsewhere belong to no run.
        """
        of_runs = F.col("run_id") != ADOPTED_RUN
        last = F.max_by(F.struct("processed_date", "status"), "seq").alias("e")
        files = self.ledger_log().where(of_runs).groupBy("run_id", "filename").agg(last).select("run_id", "filename", "e.*")
        stored = self.counts_log().where(of_runs).groupBy("run_id", "filename").agg(F.count(F.lit(1)).alias("n_rows"))
        status = F.col("status")
        return files.join(stored, ["run_id", "filename"], "left").groupBy("run_id").agg(
            F.max("processed_date").alias("run_date"),
            F.count(F.lit(1)).alias("files_seen"),
            *[F.count(F.when(status == s, 1)).alias(s.lower()) for s in ("Processed", "Failed", "Empty")],
            F.count(F.when(status.isNull(), 1)).alias("unfinished"),
            F.coalesce(F.sum(F.when(status == "Processed", F.col("n_rows"))), F.lit(0)).alias("rows_stored"),
        )

    # -- writes ---------------------------------------------------------------

    def register(self, filenames: DataFrame, as_of, run_id: str) -> None:
        """Append null-status ledger rows for files about to be read."""
        (
            filenames.select("filename")
            .withColumn("processed_date", F.lit(as_of).cast("date"))
            .withColumn("status", F.lit(None).cast("string"))
            .withColumn("run_id", F.lit(run_id))
            .withColumn("seq", F.lit(next_seq()))
            .coalesce(1)
            .write.mode("append")
            .parquet(self._parts("file_ledger")[-1])
        )

    def write_counts(self, counts: DataFrame, run_id: str) -> None:
        """Write a run's counts to its own partitions (repeatable; invisible until committed).

        An earlier attempt may have written months that this one lacks. A row
        of no file, which no reader shows, replaces what it left there.
        """
        rows = counts.select("id", "clinic_id", "appointment_date", "appointment_count", "filename")
        rows = rows.withColumn("month", calendar_month("appointment_date")).withColumn("run_id", F.lit(run_id))
        before = self.counts_log().where(F.col("run_id") == run_id).select("month").distinct().collect()
        if before:
            left = self.spark.createDataFrame([(r["month"], run_id, REPLACED) for r in before], "month string, run_id string, filename string")
            rows = rows.unionByName(left, allowMissingColumns=True)
        dated = counts.where(F.col("appointment_date").isNotNull())
        days = dated.groupBy("filename", "appointment_date").agg(F.sum("appointment_count").alias("appointment_count"))
        days = days.unionByName(self.spark.createDataFrame([(REPLACED,)], "filename string"), allowMissingColumns=True)
        self._write_run("daily_counts", rows.hint("rebalance", F.col("month")), run_id)
        self._write_run("day_totals", days.withColumn("run_id", F.lit(run_id)), run_id)

    def _write_run(self, table: str, rows: DataFrame, run_id: str) -> None:
        """Write a run's rows to its own partitions, in place of those of an earlier attempt."""
        parts = self._parts(table)
        if run_id == ADOPTED_RUN and len(parts) > 1:
            # A snapshot may hold adopted rows, which partitions of a segment can't replace.
            others = self._read(table).where(~F.col("run_id").eqNullSafe(ADOPTED_RUN))
            self._snapshot(table, others.unionByName(rows))
            return
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*[c for c in ("month", "run_id") if c in rows.columns])
            .parquet(parts[-1])
        )

    def write_rejected(self, rows: DataFrame, run_id: str) -> None:
        (
            rows.select(*[f.name for f in REJECTED_SCHEMA.fields if f.name != "run_id"])
            .withColumn("run_id", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self._parts("rejected_rows")[-1])
        )

    def drop_work(self, path: str) -> None:
        """Delete a folder of working tables that the calling run made."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def write_alerts(self, alerts: DataFrame, run_id: str) -> None:
        """Write a run's alerts to its own partition (repeatable; those of files show once committed)."""
        (
            alerts.select("status", "file", "message")
            .withColumn("run_id", F.lit(run_id))
            .withColumn("seq", F.lit(next_seq()))
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self._parts("alerts")[-1])
        )

    def commit_statuses(self, verdicts: DataFrame, as_of, run_id: str) -> None:
        """Append final statuses in one write; this is the commit point of a run.

        ``modified_at``, if `verdicts` has it, tells later which version of a file was read.
        """
        version = [c for c in verdicts.columns if c == "modified_at"]
        (
            verdicts.select("filename", "status", *version)
            .withColumn("processed_date", F.lit(as_of).cast("date"))
            .withColumn("run_id", F.lit(run_id))
            .withColumn("seq", F.lit(next_seq()))
            .select("filename", "processed_date", "status", "run_id", "seq", *version)
            .coalesce(1)
            .write.mode("append")
            .parquet(self._parts("file_ledger")[-1])
        )


__all__ = ["ADOPTED_RUN", "TableStore", "next_seq"]

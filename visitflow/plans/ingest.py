"""Ingest runs: from a landing folder (or tables describing one) to stored counts.

:func:`plan_ingest` states a run as lazy DataFrames -- candidate files, the
per-file checks, counts, conflict decisions, new ids, statuses, alerts and
rejected rows -- without writing anything.  :func:`run_ingest` executes such
a plan against a :class:`~visitflow.plans.store.TableStore` in the order that
keeps the store consistent:

1. register every candidate with a null status (before any file is read);
2. scan the CSV files once and stage the cleaned rows as parquet;
3. decide every file; write the accepted files' counts to the run's own
   partition, the rejected rows and the alerts;
4. append the final statuses in one write -- the commit point.

A run that stops before step 4 leaves its files null in the ledger (only a
retry reads them again) and its counts invisible.  Running again with no new files
adds one warning and nothing else.

Only file-level data reaches the driver: candidate names (to hand the CSV
reader its paths) and the largest stored id.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.timestamps import calendar_month
from visitflow.operators import conflicts, files, quality
from visitflow.plans import alerts as alert_ops
from visitflow.plans.ledger import current_entries
from visitflow.plans.store import ADOPTED_RUN, TableStore
from visitflow.session import as_date, bounded_broadcast, staged
from visitflow.sources.landing import (
    is_hidden,
    list_landing_folder,
    scan_landing,
    stage,
)

VERDICT_COLUMNS = ("filename", "status", "counts_written", "message")


@dataclass(frozen=True)
class IngestPlan:
    """A run stated as DataFrames; nothing is written until it is executed."""

    candidates: DataFrame
    assessment: quality.Assessment
    counts: DataFrame
    decisions: DataFrame
    new_counts: DataFrame
    verdicts: DataFrame

    def alerts(self) -> DataFrame:
        return alert_ops.file_alerts(self.verdicts)

    def rejected_rows(self) -> DataFrame:
        return quality.rejected_rows(self.assessment)

    def ledger_rows(self, as_of) -> DataFrame:
        return self.verdicts.select(
            "filename", F.lit(as_of).cast("date").alias("processed_date"), "status"
        )


def new_run_id(as_of: _dt.date) -> str:
    return f"r{as_of:%Y%m%d}-{uuid.uuid4().hex[:12]}"


def candidate_counts(
    manifest: DataFrame, rows: DataFrame, ledger: DataFrame, as_of: _dt.date | str | None = None, file_bound: int | None = None
) -> tuple[DataFrame, quality.Assessment, DataFrame]:
    """New files, their checks, and the clinic-day counts of those that pass every check."""
    candidates = files.find_new_files(manifest, ledger).select("filename")
    scoped = manifest.join(bounded_broadcast(candidates, known_rows=file_bound), "filename", "left_semi")
    assessment = quality.assess(scoped, rows, as_of, file_bound)
    # A file with valid rows has counts; those that failed a check don't pass the readable rows.
    return candidates, assessment, quality.clean_and_count(assessment)


def plan_ingest(
    manifest: DataFrame,
    rows: DataFrame,
    ledger: DataFrame,
    stored_counts: DataFrame,
    as_of: _dt.date | str | None = None,
    *,
    file_bound: int | None = None,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
    merge: bool = False,
    unfinished: DataFrame | None = None,
    stored_in: Callable[[list[str]], DataFrame] | None = None,
    last_id: int | None = None,
) -> IngestPlan:
    """Plan a run over ``manifest`` (one row per landing file, with ``header``) and its ``rows``.

    ``ledger`` and ``stored_counts`` are the state before the run (either may
    be empty).  Candidates are root ``*.csv`` files whose name is not in the
    ledger.  ``file_bound``, when known, bounds the number of candidate files
    and spares the size checks of file-level broadcasts.  ``materialize``
    keeps an intermediate result that several later steps read (the per-file
    counts, the decisions and the new rows); by default as working tables in
    the checkpoint folder.  With ``merge``, no file fails for keys that others
    hold: rows of one key share an id and add up.  ``unfinished`` names files
    that an earlier run never marked; those whose counts are all stored
    already end ``Processed`` and add nothing.  ``stored_in`` reads the stored
    counts of given months (``yyyy-MM``), so that keys are compared with those
    months alone.  New ids follow ``last_id``, or the largest stored one.
    """
    keep = materialize or staged
    as_of = as_date(as_of)
    candidates, assessment, counts = candidate_counts(manifest, rows, ledger, as_of, file_bound)
    # Per-file clinic-day counts feed the conflict walk, the ids, the verdicts
    # and the write; they are far smaller than the rows, so keep them.
    counts = keep(counts, "counts")
    same_months = stored_counts
    if stored_in is not None:
        months = counts.select(calendar_month("appointment_date").alias("month")).distinct().collect()
        same_months = stored_in([r["month"] for r in months])
    marked = None
    if unfinished is not None:
        marked = keep(conflicts.stored_whole(counts.join(unfinished, "filename", "left_semi"), same_months), "marked")
        counts = counts.join(marked, "filename", "left_anti")
    if merge:
        decisions = counts.select("filename", F.lit(True).alias("accepted")).distinct()
    else:
        decisions = keep(conflicts.resolve_run_conflicts(counts, same_months), "decisions")

    if last_id is None:
        last_id = stored_counts.agg(F.max("id")).first()[0] or 0
    first_id = last_id + 1
    accepted = decisions.where(F.col("accepted")).select("filename")
    storable = counts.join(bounded_broadcast(accepted, known_rows=file_bound), "filename", "left_semi")
    if merge:
        new_counts = conflicts.assign_shared_ids(storable, same_months, first_id)
    else:
        new_counts = conflicts.assign_row_ids(storable, first_id)
    new_counts = keep(new_counts, "new_counts")
    if marked is not None:
        decisions = decisions.unionByName(marked.withColumn("accepted", F.lit(True)))

    written = new_counts.groupBy("filename").agg(F.count(F.lit(1)).alias("n_written"))
    conflict_msg = F.format_string(
        "%s: some of its clinic days are stored already, or belong to a file accepted earlier in this run. "
        "Nothing of it was stored.",
        F.col("filename"),
    )
    verdicts = (
        assessment.files.select("filename", "status", "message", "modified_at")
        .join(decisions, "filename", "left")
        .join(written, "filename", "left")
        .select(
            "filename",
            F.coalesce(
                F.col("status"), F.when(F.col("accepted"), F.lit("Processed")).otherwise(F.lit("Failed"))
            ).alias("status"),
            F.coalesce(F.col("n_written"), F.lit(0)).cast("bigint").alias("counts_written"),
            F.when(F.col("status").isNotNull(), F.col("message"))
            .when(F.col("accepted"), F.lit(None).cast("string"))
            .otherwise(conflict_msg)
            .alias("message"),
            "modified_at",
        )
    )
    return IngestPlan(candidates, assessment, counts, decisions, new_counts, verdicts)


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    as_of: _dt.date | str | None = None,
    *,
    run_id: str | None = None,
    only: list[str] | None = None,
    merge: bool = False,
    retry: bool = False,
    resent: DataFrame | None = None,
) -> DataFrame:
    """Ingest the new CSV files of ``landing_dir`` into ``store``; returns the run's verdicts.

    ``only`` limits the run to the named root files (a streaming batch) and
    those that a stream never names, empty files and hidden names, and raises no
    warning if there are none;
    ``run_id`` lets a replayed batch reclaim the null-status files it
    registered before it stopped.  ``merge`` adds the counts of clinic days
    that arrive in several files instead of failing those files; read them
    with ``store.merged_counts()``.  ``retry`` reads, instead of new files,
    those that earlier runs left failed, empty or unfinished.

    ``resent`` names files (``filename``) that were sent again under an old name, and
    limits the run to them.  What their first versions stored is withdrawn, and
    the new versions are judged like new files, against the remaining counts.  Readers
    see both as one change; a run that stops before it changes nothing.  Left
    as they are: versions that a run has read already, and files whose counts
    were taken over from elsewhere, since nothing tells which rows are theirs.
    """
    as_of = as_date(as_of)
    run_id = run_id or new_run_id(as_of)
    store.ensure_tables()
    store.snapshot_ledger()
    staging = f"{store.root}/staging/{run_id}-{uuid.uuid4().hex[:8]}"

    manifest = list_landing_folder(spark, landing_dir)
    if only is not None:
        unnamed = (F.col("size_bytes") == 0) | F.col("filename").rlike("^[_.]")
        manifest = manifest.where(F.col("path").isin(list(only)) | unnamed)
    own = F.col("run_id").eqNullSafe(run_id)
    log = store.ledger_log()
    # Files this run registered before a stop are still its own to finish.
    ledger = current_entries(log.where(~(F.col("status").isNull() & own)))
    unfinished = None
    if retry:
        again = ~own & F.coalesce(F.col("status").isin("Failed", "Empty"), F.lit(True))
        manifest = manifest.join(ledger.where(again).select("filename"), "filename", "left_semi")
        unfinished = stage(ledger.where(again & F.col("status").isNull()).select("filename"), f"{staging}/work/unfinished")
        ledger = ledger.where(~again)
    if resent is not None:
        manifest = manifest.join(resent, "filename", "left_semi")
        versions = manifest.where(files.is_root_csv()).select("filename", F.col("modified_at").alias("found_at"))
        taken_over = (F.col("status") == "Processed") & (F.col("run_id") == ADOPTED_RUN)
        ledger = ledger.join(versions, "filename").where(taken_over | (F.col("modified_at") == F.col("found_at")))
    candidates = files.find_new_files(manifest, ledger).select("filename", "size_bytes").collect()
    if not candidates:
        if not retry and only is None and resent is None:  # a stream's batch may hold files that no run reads
            store.write_alerts(alert_ops.no_new_files_alert(spark.createDataFrame([], "filename string")), run_id)
        return spark.createDataFrame([], "filename string, status string, counts_written bigint, message string")

    names = [r["filename"] for r in candidates]
    named = spark.createDataFrame([(n,) for n in names], "filename string")
    if resent is None:  # files sent again keep their status, and so their counts, until the run commits
        store.register(named, as_of, run_id)
    withdrawn = named if resent is not None else None

    readable = [r["filename"] for r in candidates if r["size_bytes"] > 0 and not is_hidden(r["filename"])]
    scan = scan_landing(spark, landing_dir, readable, lambda df, name: stage(df, f"{staging}/work/{name}"))
    tagged = quality.staged_rows(scan.rows, as_of, quality.CELLS)
    manifest = manifest.join(scan.headers.select("filename", "header", "header_names"), "filename", "left")

    plan = plan_ingest(
        manifest, tagged, ledger.select("filename", "processed_date", "status"), store.visible_counts(without=withdrawn), as_of,
        file_bound=len(names),
        materialize=lambda df, name: stage(df, f"{staging}/work/{name}"),
        merge=merge,
        unfinished=unfinished,
        stored_in=lambda months: store.visible_counts(months, withdrawn),
        last_id=store.last_id(),
    )
    verdicts = stage(plan.verdicts, f"{staging}/verdicts")
    store.write_counts(plan.new_counts, run_id)
    store.write_rejected(plan.rejected_rows(), run_id)
    store.write_alerts(alert_ops.file_alerts(verdicts), run_id)
    store.commit_statuses(verdicts, as_of, run_id)
    store.drop_work(f"{staging}/work")
    return verdicts.select(*VERDICT_COLUMNS)


def incremental_run(
    spark: SparkSession, landing_dir: str, store: TableStore, as_of: _dt.date | str | None = None, **kwargs
) -> DataFrame:
    """Initialise the store, ingest what is new (or warn), and return the visible counts."""
    store.ensure_tables()
    run_ingest(spark, landing_dir, store, as_of, **kwargs)
    return store.visible_counts()

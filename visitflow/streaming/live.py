"""Live counts while data streams in.

``stream_daily_totals`` keeps per-date totals of appended count rows with a
built-in streaming aggregation; its state is one row per date and clinic.

``LiveCleaning`` follows booking rows as they stream in and keeps the
project's per-file semantics -- duplicates judged over all of a file's rows,
whatever batch they arrive in, and files failing a check contributing
nothing.  Each micro-batch appends two partial aggregates to logs in the
checkpoint folder, keyed by batch id (a replayed batch overwrites its own
entry, so each batch counts once):

* per file and canonical id: the lowest valid ``row_pos`` with that row's
  clinic and date, and the number of valid rows;
* per file and row-level outcome: the number of rows and the most fields of a
  line.

The manifest is joined only when results are read, so rows may arrive before
their file is listed.  Without ``as_of``, each batch takes the day it runs on.

Minimum and count combine exactly across batches, so the current result --
read on demand by combining the logs -- does not depend on arrival order or
batch sizes.  No file or id is gathered into one task: both logs are
aggregations that Spark combines map-side.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import files as file_ops
from visitflow.operators import quality
from visitflow.session import as_date, bounded_broadcast


def stream_daily_totals(counts_stream: DataFrame, output_dir: str, checkpoint: str, *, available_now: bool = True):
    """Maintain ``(appointment_date, total_appointments, clinics)`` from a stream of count rows.

    ``clinics`` is the number of distinct clinics.  The complete result is
    rewritten to ``output_dir`` after every batch.
    """
    totals = counts_stream.groupBy("appointment_date", "clinic_id").agg(F.sum("appointment_count").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("appointment_date").agg(
            F.sum("n").cast("bigint").alias("total_appointments"), F.count("clinic_id").alias("clinics")
        )
        days.write.mode("overwrite").parquet(output_dir)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


@dataclass
class LiveCleaning:
    """Per-file cleaning over a stream of booking rows; state lives under ``state_dir``."""

    spark: SparkSession
    manifest: DataFrame
    state_dir: str
    as_of: _dt.date | str | None = None

    def __post_init__(self):
        self.state_dir = self.state_dir.rstrip("/")

    @property
    def _ids(self) -> str:
        return f"{self.state_dir}/ids"

    @property
    def _files(self) -> str:
        return f"{self.state_dir}/files"

    def start(self, rows_stream: DataFrame, checkpoint: str, *, available_now: bool = True):
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            tagged = quality.tag_rows(batch, as_date(self.as_of))
            valid_pos = F.when(F.col("pre_reason").isNull(), F.col("row_pos"))
            ids = tagged.groupBy("path", "id_key").agg(
                F.min(valid_pos).alias("first_pos"),
                F.min_by(F.struct("clinic_key", "appointment_date"), valid_pos).alias("kept"),
                F.count(valid_pos).alias("valid"),
            ).where(F.col("valid") > 0)
            per_file = tagged.groupBy("path", "pre_reason").agg(
                F.count(F.lit(1)).alias("rows"),
                F.max("n_fields").alias("widest"),
            )
            tag = f"batch={batch_id:012d}"
            ids.write.mode("overwrite").parquet(f"{self._ids}/{tag}")
            per_file.write.mode("overwrite").parquet(f"{self._files}/{tag}")

        writer = rows_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _readable(self) -> tuple[DataFrame, DataFrame]:
        ids = self.spark.read.parquet(self._ids).groupBy("path", "id_key").agg(
            F.min_by(F.col("kept"), F.col("first_pos")).alias("kept"),
            F.sum("valid").alias("valid"),
        )
        per_file = self.spark.read.parquet(self._files).groupBy("path", "pre_reason").agg(
            F.sum("rows").alias("rows"), F.max("widest").alias("widest")
        )
        stats = per_file.groupBy("path").agg(
            F.sum("rows").alias("n_rows"),
            F.max("widest").alias("widest"),
            F.sum(F.when(F.col("pre_reason") == "unparseable", F.col("rows")).otherwise(0)).alias("n_unparseable"),
        )
        checked = file_ops.with_header_info(self.manifest.where(file_ops.is_root_csv())).join(stats, "path")
        name = F.col("filename")
        readable = checked.where(
            (F.col("size_bytes") > 0)
            & ~name.startswith("_") & ~name.startswith(".")
            & ~F.col("duplicate_names")
            & (F.col("widest") <= F.col("header_width"))
            & (F.size("missing") == 0)
            & (F.col("n_unparseable") == 0)
        ).select("path", "filename")
        return ids.join(bounded_broadcast(readable), "path"), per_file.join(bounded_broadcast(readable), "path")

    def clinic_counts(self) -> DataFrame:
        """Kept rows per clinic and day, summed over the readable files seen so far."""
        ids, _ = self._readable()
        return ids.groupBy(
            F.col("kept.clinic_key").alias("clinic_id"), F.col("kept.appointment_date").alias("appointment_date")
        ).agg(F.count(F.lit(1)).alias("appointment_count"))

    def rejection_counts(self) -> DataFrame:
        """Rows per file and outcome (kept, duplicate or the first failed rule)."""
        ids, per_file = self._readable()
        dropped = per_file.where(F.col("pre_reason").isNotNull()).select(
            "filename", F.col("pre_reason").alias("reason"), F.col("rows").cast("bigint").alias("rows")
        )
        per = ids.groupBy("filename").agg(
            F.count(F.lit(1)).alias("kept"), (F.sum("valid") - F.count(F.lit(1))).alias("duplicate")
        )
        valid = per.select(
            "filename",
            F.explode(F.array(
                F.struct(F.lit("kept").alias("reason"), F.col("kept").cast("bigint").alias("rows")),
                F.struct(F.lit("duplicate").alias("reason"), F.col("duplicate").cast("bigint").alias("rows")),
            )).alias("r"),
        ).select("filename", "r.reason", "r.rows")
        return dropped.unionByName(valid).where(F.col("rows") > 0)

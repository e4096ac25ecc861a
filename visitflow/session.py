"""Session-level helpers: scratch locations and size-checked broadcasts."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File-level tables (one row per landing file) are broadcast to row-level joins
# only when they are proven to hold at most this many rows; beyond it the join
# falls back to a shuffle, which adaptive execution can still re-plan.
MAX_BROADCAST_FILES = 200_000


def today_utc() -> _dt.date:
    """The default ``as_of`` date: today in UTC, independent of the session time zone."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def as_date(value: _dt.date | str | None) -> _dt.date:
    if value is None:
        return today_utc()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job's working tables.

    Only a session that runs in this process alone (a ``local`` master) may do
    without the setting; it gets a temporary folder.
    """
    root = checkpoint_root(spark)
    if root is None and spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.mkdtemp(prefix=f"{label}-")
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for working tables"
        )
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_FILES, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound the caller already holds (for example
    the number of files a run is reading); without one, a bounded count
    (reading at most ``max_rows + 1`` rows) proves the size.  Meant for
    file-level tables whose size is not fixed up front.
    """
    bound = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if bound <= max_rows else df


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a working table in the checkpoint folder and return its reader.

    Later steps read the table instead of computing it again, also after an
    executor is lost.  Every call uses a new folder, so no older data is seen.
    """
    path = f"{scratch_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, column: str, amount: Column, *order: Column) -> DataFrame:
    """Add ``column``: the sum of ``amount`` up to and with each row, when the table is sorted by ``order``.

    Rows are range-partitioned and added up inside their partition; only one
    row per partition goes through a single task, to sum up what lies before.
    """
    parts = staged(df.withColumn("_amount", amount).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "sorted")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.sum("_amount").alias("_total"))
    sizes = sizes.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = F.sum("_amount").over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return parts.join(sizes, "_part").withColumn(column, F.col("_before") + inside).drop("_part", "_before", "_amount")


def numbered(df: DataFrame, column: str, *order: Column) -> DataFrame:
    """Add ``column``: the place of each row, from 1, when the table is sorted by ``order``."""
    return running_total(df, column, F.lit(1), *order)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than cores.

    A table written as one large row group scans as a single task, which
    would leave the per-row cleaning on one core.  Inputs that already split
    into at least ``defaultParallelism`` partitions -- any large table -- are
    returned unchanged, so no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)

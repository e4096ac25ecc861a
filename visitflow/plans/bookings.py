"""A stored table of single bookings that grows file by file.

Each call of :meth:`BookingTable.add` appends the bookings of some files, then one row
per file that makes them count.  A later version of a file replaces the earlier one,
also when it can't be read, and a stop between the two writes changes nothing.  Files
can be added in any order and in any number of runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import bookings, quality
from visitflow.plans.store import next_seq


class BookingTable:
    """The table under one folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, manifest: DataFrame, rows: DataFrame, as_of: _dt.date | str | None = None) -> None:
        """Store the bookings of the manifest's root CSV files that pass the cleaning checks."""
        version = next_seq()
        found = quality.assess(manifest, quality.staged_rows(rows, as_of, bookings.BOOKING_CELLS), counts=False)
        bookings.file_bookings(found).write.parquet(f"{self.root}/bookings/version={version}")
        found.files.select("filename").write.parquet(f"{self.root}/files/version={version}")

    def file_bookings(self) -> DataFrame:
        """The bookings of each file's last version."""
        files = self.spark.read.parquet(f"{self.root}/files").groupBy("filename").agg(F.max("version").alias("version"))
        return self.spark.read.parquet(f"{self.root}/bookings").join(files, ["filename", "version"], "left_semi").drop("version")

    def current(self) -> DataFrame:
        """Every booking once, in its latest state."""
        return bookings.latest_bookings(self.file_bookings())

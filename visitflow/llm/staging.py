"""Working tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitflow.session import scratch_dir


def unused(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if `df` has a column of that name already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as a Parquet table and return its reader.

    Later jobs then read the table instead of computing it again, also after an executor is lost.
    """
    path = f"{scratch_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

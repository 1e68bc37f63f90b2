"""Partition a table's history into the delivery batches in which it arrived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.sources.files import Folder

_LABEL_COL = "delivery_label"


def write_partitioned_by_label(
    df: DataFrame, label: Column, path: str
) -> dict[str, str]:
    """Write Parquet partitioned by ``label`` in one pass, and return the partition directory names by sorted label."""
    df.withColumn(_LABEL_COL, label).write.partitionBy(_LABEL_COL).parquet(path)
    partition_dirs = (
        name
        for name in Folder(df.sparkSession, path).names()
        if name.startswith(f"{_LABEL_COL}=")
    )
    return {name.removeprefix(f"{_LABEL_COL}="): name for name in partition_dirs}


def partition_by_month(df: DataFrame, arrived: str, path: str) -> dict[date, DataFrame]:
    """Return one DataFrame per calendar month of the non-null column ``arrived``, oldest first.

    The rows are written to ``path`` in one pass, partitioned by month, so reading one month does not scan the others.
    """
    partition_dirs = write_partitioned_by_label(
        df, F.trunc(F.to_date(arrived), "month"), path
    )
    reader = df.sparkSession.read.schema(df.schema)
    return {
        date.fromisoformat(month): reader.parquet(f"{path}/{name}")
        for month, name in partition_dirs.items()
    }

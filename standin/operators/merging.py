"""Merge incoming rows with stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standin.functions.sql import quoted
from standin.operators.cells import ColumnSelection


def get_latest_versions(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_cols``.

    Spark keeps only each task's top row per key before the shuffle, so hot keys cause no skew.
    """
    latest_first_window = Window.partitionBy(*map(quoted, key)).orderBy(
        *(F.desc(quoted(name)) for name in version_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def filter_newer_versions(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return incoming rows with a new key or a higher version than the stored row, which is added as ``_stored``.

    Both inputs must have one row per key. Pass only the stored columns you need, since all of them are shuffled.
    """
    joined_df = incoming_df.join(
        stored_df.select(*map(quoted, key), F.struct("*").alias("_stored")),
        list(key),
        "left",
    )
    incoming_version, stored_version = (
        F.struct(*(F.col(prefix + quoted(name)).alias(name) for name in version_cols))
        for prefix in ("", "_stored.")
    )
    return joined_df.filter(
        F.col("_stored").isNull() | (incoming_version > stored_version)
    )


def category_counts(
    df: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Compute ``frequency`` by ``column_name`` and non-null ``category`` for all columns, adding any previous counts."""
    selection = ColumnSelection.of({"rows": df}, lambda field: True)
    counts = selection.named(
        selection.texts(), ["value AS category", "1L AS frequency"]
    ).drop("table_name")
    if previous_counts is not None:
        counts = counts.unionByName(previous_counts)
    return counts.groupBy("column_name", "category").agg(
        F.expr("sum(frequency) AS frequency")
    )


def with_weights(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add a ``weight`` column with each ``frequency`` as a fraction of its group's total."""
    totals_df = counts.groupBy(*group_cols).agg(F.expr("sum(frequency) AS _total"))
    return (
        counts.join(totals_df, list(group_cols))
        .withColumn("weight", F.expr("frequency / _total"))
        .drop("_total")
    )

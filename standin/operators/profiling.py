"""Profile the distribution of every column in the source tables, and measure drift between profiles."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import astuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from standin.model.profile import MAX_CATEGORIES, PROFILE_SCHEMA, ColumnProfile, Profile
from standin.operators.cells import ColumnSelection, Tables, get_session, stored_kind
from standin.operators.frequencies import top_values
from standin.operators.quartiles import find_quartiles
from standin.operators.summaries import summarize_precisely
from standin.session import run_concurrently, create_local_df

_SUMMARY_FIELDS = (
    "row_count",
    "min_value",
    "max_value",
    "mean_value",
    "stddev_value",
    "min_date",
    "max_date",
)


def learn_profile(tables: Tables, quartiles: bool = True) -> Profile:
    """Profile the tables without sampling or rounding. Empty tables produce no entries.

    The scans run concurrently, and only their results (at most 50 values per column) are collected.
    Quartiles are only used in reports, so synthesis can disable them to skip the extra passes.

    A profile contains real values and is not anonymized. Drop sensitive columns beforehand.
    """
    scans = [
        lambda: summarize_precisely(
            {name: _blank_text_columns(df) for name, df in tables.items()}
        ).collect(),
        lambda: top_values(ColumnSelection.of(tables, _is_text)).collect(),
        lambda: find_quartiles(tables).collect() if quartiles else [],
    ]
    summary_rows, top_value_rows, quartile_rows = run_concurrently(
        get_session(tables), scans
    )
    top_values_by_column = defaultdict(list)
    for row in sorted(top_value_rows, key=lambda row: row.value_rank):
        top_values_by_column[row[:2]].append(row)
    quartiles_by_column = {
        row[:2]: {"p25": row.p25, "p75": row.p75} for row in quartile_rows
    }
    return {
        row[:2]: ColumnProfile(
            *row[:2],
            **_build_profile_fields(row, top_values_by_column[row[:2]]),
            **quartiles_by_column.get(row[:2], {}),
        )
        for row in summary_rows
        if row.row_count
    }


def _is_text(field: StructField) -> bool:
    return stored_kind(field) == "text"


def _blank_text_columns(df: DataFrame) -> DataFrame:
    """Replace text columns with empty strings so that the summary scan does not read them.

    They account for most of a table's bytes, and their null counts can be derived from the top-values scan.
    """
    return df.withColumns(
        {field.name: F.lit("") for field in df.schema if _is_text(field)}
    )


def _build_profile_fields(summary: Row, top_value_rows: list[Row]) -> dict:
    """Build the ``ColumnProfile`` fields from a column's summary and its most frequent values."""
    fields = {name: summary[name] for name in _SUMMARY_FIELDS}
    null_count = summary.null_count
    if summary.stored_kind == "text":
        null_count = summary.row_count - (
            top_value_rows[0].value_count if top_value_rows else 0
        )
    fields |= {"kind": summary.stored_kind, "null_rate": null_count / summary.row_count}
    if null_count == summary.row_count:
        return fields | {"kind": "null_only"}
    if summary.stored_kind == "boolean":
        return fields | {"true_ratio": summary.true_count / summary.value_count}
    if not top_value_rows:
        return fields
    fields |= {
        "cardinality": top_value_rows[0].cardinality,
        "top_values": [row.value for row in top_value_rows],
    }
    if top_value_rows[0].cardinality > MAX_CATEGORIES:
        return fields | {
            "kind": "high_cardinality",
            "avg_length": top_value_rows[0].avg_length,
        }
    return fields | {
        "kind": "categorical",
        "weights": [row.frequency / row.value_count for row in top_value_rows],
    }


def profile_to_df(spark: SparkSession, profile: Profile) -> DataFrame:
    """Convert a profile to a DataFrame with one row per profiled column."""
    return create_local_df(spark, map(astuple, profile.values()), PROFILE_SCHEMA)


def profile_from_df(df: DataFrame) -> Profile:
    """Convert a DataFrame created by ``profile_to_df`` back to a profile."""
    return {
        (row.table_name, row.column_name): ColumnProfile(**row.asDict())
        for row in df.collect()
    }


def profile_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two profile DataFrames column by column.

    ``change_kind`` is ``added``, ``dropped``, ``kind_changed`` or ``same_kind``. Columns of the same
    kind also report both means, the shift in the maximum date, or the total variation ``distance``
    between their categorical or boolean distributions.
    """

    def nest_stats(profile_df: DataFrame, alias: str) -> DataFrame:
        shares_expr = "map_from_arrays(top_values, weights) AS shares"
        struct_expr = f"struct(kind, null_rate, mean_value, max_date, true_ratio, {shares_expr}) AS {alias}"
        return profile_df.selectExpr("table_name", "column_name", struct_expr)

    abs_diffs_expr = "map_values(map_zip_with(old.shares, new.shares, (value, p, q) -> abs(coalesce(p, 0) - coalesce(q, 0))))"
    return (
        nest_stats(old_df, "old")
        .join(nest_stats(new_df, "new"), ["table_name", "column_name"], "full_outer")
        .selectExpr(
            "table_name",
            "column_name",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' "
            "WHEN old.kind = new.kind THEN 'same_kind' ELSE 'kind_changed' END AS change_kind",
            "old.kind AS old_kind",
            "new.kind AS new_kind",
            "old.null_rate AS old_null_rate",
            "new.null_rate AS new_null_rate",
            "IF(old.kind = new.kind, old.mean_value, NULL) AS old_mean",
            "IF(old.kind = new.kind, new.mean_value, NULL) AS new_mean",
            "datediff(new.max_date, old.max_date) AS last_day_shift",
            f"coalesce(abs(new.true_ratio - old.true_ratio), aggregate({abs_diffs_expr}, 0D, (sum, gap) -> sum + gap) / 2) "
            "AS distance",
        )
    )

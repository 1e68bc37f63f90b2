"""Measure per-column distribution distances between a synthetic table and the real one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from standin.functions.sql import sql_call, quoted
from standin.operators.cells import ColumnSelection, as_finite, stored_kind
from standin.operators.summaries import get_summary_aggregates, aggregate_per_column
from standin.session import create_local_df

VALUES_PER_STRETCH = 200_000

_MAX_RANGES = 200_000
_COUNTS_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, value_count bigint"


def column_distances(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Compute ``real_null_rate``, ``synthetic_null_rate`` and ``distance`` for every column of ``real``.

    Numeric and date columns use the Kolmogorov-Smirnov statistic (the maximum difference between the
    empirical CDFs). Other types use total variation distance (half the sum of the absolute differences
    in relative frequency). Both are exact, and null if either side has no values.
    """
    tables = {"real": real, "synthetic": synthetic.select(*map(quoted, real.columns))}
    selection = ColumnSelection.of(tables, lambda field: True)
    num_columns = len(real.columns)
    counts_by_column = {
        row[:2]: row
        for row in aggregate_per_column(
            tables, _COUNTS_SCHEMA, lambda _, field: get_summary_aggregates(field)
        ).collect()
    }
    counts = [counts_by_column[column_key] for column_key in selection.columns]
    totals = [row.value_count for row in counts]

    slots = set(range(2 * num_columns))
    ordered_slots = {
        slot
        for slot in slots
        if stored_kind(real.schema[slot % num_columns]) in ("numeric", "date")
    }
    total_variation_df = (
        _frequency_diffs(selection.texts(slots - ordered_slots), totals)
        .groupBy("place")
        .agg(F.expr("sum(abs(gap)) / 2 AS gap"))
    )
    num_ranges = min(
        _MAX_RANGES,
        num_columns + sum(totals[slot] for slot in ordered_slots) // VALUES_PER_STRETCH,
    )
    ks_df = _max_cumulative_diff(
        _frequency_diffs(
            selection.stack(_as_double_expr, "double", ordered_slots), totals
        ),
        num_ranges,
    )
    column_stats_df = create_local_df(
        real.sparkSession,
        (
            (
                index,
                real_counts.column_name,
                _null_rate(real_counts),
                _null_rate(synthetic_counts),
                float(real_counts.value_count * synthetic_counts.value_count),
            )
            for index, (real_counts, synthetic_counts) in enumerate(
                zip(counts[:num_columns], counts[num_columns:])
            )
        ),
        "place int, column_name string, real_null_rate double, synthetic_null_rate double, whole double",
    )
    return column_stats_df.join(
        total_variation_df.unionByName(ks_df), "place", "left"
    ).selectExpr(
        "column_name",
        "real_null_rate",
        "synthetic_null_rate",
        "try_divide(double(gap), whole) AS distance",
    )


def _null_rate(counts: Row) -> float | None:
    return counts.null_count / counts.row_count if counts.row_count else None


def _as_double_expr(field: StructField) -> str:
    return (
        as_finite(field)
        if stored_kind(field) == "numeric"
        else f"double(unix_date(date({quoted(field.name)})))"
    )


def _frequency_diffs(values: DataFrame, totals: Sequence[int]) -> DataFrame:
    """Compute each value's real minus synthetic relative frequency, multiplied by both totals.

    The first half of the slots are the real columns and the second half the synthetic ones. The scaled
    differences are integers, so their sums are exact regardless of aggregation order.
    """
    num_columns = len(totals) // 2
    totals_array = sql_call(
        "array", (f"CAST({total} AS DECIMAL(15, 0))" for total in totals)
    )
    real = f"count_if(slot < {num_columns}) AS real"
    synthetic = f"count_if(slot >= {num_columns}) AS synthetic"
    counts_df = values.groupBy(F.expr(f"slot % {num_columns} AS place"), "value").agg(
        F.expr(real), F.expr(synthetic)
    )
    diff_expr = f"real * {totals_array}[place + {num_columns}] - synthetic * {totals_array}[place] AS gap"
    return counts_df.selectExpr("place", "value", diff_expr)


def _max_cumulative_diff(diffs_df: DataFrame, count: int) -> DataFrame:
    """Compute the maximum absolute cumulative sum of ``gap``, ordered by ``value``, for each ``place``.

    Each of the ``count`` range partitions is reduced to its total and the min and max of its local
    cumulative sum. Only these summaries are shuffled to a single task per column.
    """
    partitioned_df = diffs_df.repartitionByRange(count, "place", "value").withColumn(
        "stretch", F.spark_partition_id()
    )
    cumulative_df = partitioned_df.selectExpr(
        "*", "sum(gap) OVER (PARTITION BY place, stretch ORDER BY value) AS running"
    )
    summaries_df = cumulative_df.groupBy("place", "stretch").agg(
        F.expr("sum(gap) AS total"),
        F.expr("min(running) AS lowest"),
        F.expr("max(running) AS highest"),
    )
    offsets_df = summaries_df.selectExpr(
        "*", "sum(total) OVER (PARTITION BY place ORDER BY stretch) - total AS before"
    )
    return offsets_df.groupBy("place").agg(
        F.expr("max(greatest(abs(before + lowest), abs(before + highest))) AS gap")
    )

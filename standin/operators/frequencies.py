"""Compute value frequencies for string columns, either exactly or approximately with sketches.

Strings are compared exactly, and frequency ties are broken by code point order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from standin.functions.sql import quoted
from standin.model.profile import MAX_CATEGORIES
from standin.operators.cells import ColumnSelection, Tables, is_string, get_session
from standin.session import create_local_df

MERGE_GROUPS = 128
"""Number of intermediate merge groups, so that no single task receives a sketch from every partition."""

DISTINCT_SKETCH_BITS = 14
MAX_TRACKED_VALUES = 40_000


def value_counts(values_df: DataFrame) -> DataFrame:
    """Count the ``frequency`` of each ``slot`` and ``value``. Common values are pre-aggregated before the shuffle."""
    return values_df.groupBy("slot", "value").agg(F.expr("count(*) AS frequency"))


def top_k_values(counts: DataFrame) -> DataFrame:
    """Return the 50 most frequent values of each slot with their ``value_rank``.

    Spark limits each task to its local top 50 before the shuffle, so each window partition stays small.
    """
    rank_expr = "row_number() OVER (PARTITION BY slot ORDER BY frequency DESC, value) AS value_rank"
    return counts.selectExpr("*", rank_expr).filter(f"value_rank <= {MAX_CATEGORIES}")


def top_values(selection: ColumnSelection) -> DataFrame:
    """Return each column's 50 most frequent values, with its exact cardinality, value count and mean length.

    Both come from a single shuffle of value counts. The broadcast totals have one row per column.
    """
    counts = value_counts(selection.texts())
    totals_df = counts.groupBy("slot").agg(
        F.expr("count(*) AS cardinality"),
        F.expr("sum(frequency) AS value_count"),
        F.expr("sum(frequency * length(value)) / sum(frequency) AS avg_length"),
    )
    return selection.named(
        top_k_values(counts).join(F.broadcast(totals_df), "slot"),
        [
            "value_rank",
            "value",
            "frequency",
            "cardinality",
            "value_count",
            "avg_length",
        ],
    )


def find_categories(tables: Tables) -> DataFrame:
    """Return ``top_values`` for the string columns that have at most 50 distinct values.

    The columns are selected with a sketch first, to avoid shuffling the values of high-cardinality columns.
    """
    categorical_df = (
        estimate_cardinality(tables)
        .filter("kind = 'categorical'")
        .select("table_name", "column_name")
    )
    return top_values(
        ColumnSelection(tables, tuple(sorted(map(tuple, categorical_df.collect()))))
    )


def _group_for_sketch_merge(selection: ColumnSelection) -> GroupedData:
    return selection.texts().groupBy("slot", F.spark_partition_id() % MERGE_GROUPS)


def estimate_cardinality(tables: Tables) -> DataFrame:
    """Compute ``kind``, ``value_count`` and ``approx_distinct`` for every string column, shuffling only sketches.

    A theta sketch counts exactly up to 16,384 values, so ``kind`` is exact. Beyond that its standard
    error is 0.8 percent.
    """
    selection = ColumnSelection.of(tables, is_string)
    # Hash the values first because the sketch ignores empty strings.
    partial_df = _group_for_sketch_merge(selection).agg(
        F.expr("count(*) AS n"),
        F.expr(f"theta_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}) AS sketch"),
    )
    merged_df = partial_df.groupBy("slot").agg(
        F.expr("sum(n) AS n"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})) AS estimate"
        ),
    )
    return (
        selection.names()
        .join(merged_df, "slot", "left")
        .selectExpr(
            "table_name",
            "column_name",
            f"CASE WHEN n IS NULL THEN 'null_only' WHEN estimate <= {MAX_CATEGORIES} THEN 'categorical' "
            "ELSE 'high_cardinality' END AS kind",
            "coalesce(n, 0) AS value_count",
            "coalesce(estimate, 0) AS approx_distinct",
        )
    )


def estimate_top_values(tables: Tables) -> DataFrame:
    """Estimate the 50 most frequent values of every string column, with a count error below n / 10,000.

    A frequent-items sketch only reports values whose frequency exceeds its error bound. Columns with
    fewer than 50 such values fall back to exact counts.
    """
    selection = ColumnSelection.of(tables, is_string)
    partial_df = _group_for_sketch_merge(selection).agg(
        F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES}) AS sketch")
    )
    top_k_expr = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}), {MAX_CATEGORIES})"
    )
    items_by_slot = dict(partial_df.groupBy("slot").agg(top_k_expr).collect())
    fallback_slots = {
        slot for slot, items in items_by_slot.items() if len(items) < MAX_CATEGORIES
    }
    estimates = (
        (slot, *item)
        for slot, items in items_by_slot.items()
        if slot not in fallback_slots
        for item in items
    )
    counts = create_local_df(
        get_session(tables), estimates, "slot int, value string, frequency bigint"
    )
    ranked_df = top_k_values(
        counts.unionByName(value_counts(selection.texts(fallback_slots)))
    )
    return selection.named(ranked_df, ["value_rank", "value", "frequency"])


def distinct_counts(selection: ColumnSelection) -> DataFrame:
    """Compute ``value_count`` and exact ``distinct_values`` for each column, excluding nulls and empty strings."""
    totals_df = (
        value_counts(selection.texts().filter("value != ''"))
        .groupBy("slot")
        .agg(
            F.expr("sum(frequency) AS value_count"),
            F.expr("count(*) AS distinct_values"),
        )
    )
    return selection.names().join(totals_df, "slot", "left").drop("slot").fillna(0)


def find_leaked_values(tables: Tables, key_columns: Mapping[str, str]) -> DataFrame:
    """Find values that occur in only one row but that a profile would store and reproduce, with that row's key.

    ``key_columns`` maps each table to its key column. The candidates, at most 50 per column, are
    broadcast and joined to a second scan, so keys are never shuffled.
    """
    string_columns = ColumnSelection.of(tables, is_string).columns
    selection = ColumnSelection(
        tables,
        tuple(
            (table, column)
            for table, column in string_columns
            if column != key_columns[table]
        ),
    )
    candidates_df = top_k_values(value_counts(selection.texts())).filter(
        "frequency = 1"
    )
    keyed_df = selection.texts(
        source_key={table: f"string({quoted(key_columns[table])})" for table in tables}
    )
    return selection.named(
        keyed_df.join(F.broadcast(candidates_df), ["slot", "value"], "left_semi"),
        ["source_key", "value AS leaked_value"],
    )

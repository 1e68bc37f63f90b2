"""Single-pass column statistics: counts, null counts, ranges, means and standard deviations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from standin.functions.sql import cast, literal, quoted, explode_records
from standin.model.catalog import Catalog
from standin.model.dependencies import DependencyGraph
from standin.operators.cells import Tables, as_finite, get_session, stored_kind
from standin.plans.sizing import live_ratio
from standin.session import run_concurrently, create_local_df, union_all

SUMMARY_SCHEMA = (
    "table_name string, column_name string, stored_kind string, row_count bigint, null_count bigint, "
    "value_count bigint, min_value double, max_value double, mean_value double, stddev_value double, "
    "true_count bigint, min_date date, max_date date"
)
ALL_KINDS = ("numeric", "boolean", "date", "text")

AggregateBuilder = Callable[[str, StructField], Mapping[str, str]]
"""Maps a table name and field to SQL aggregates keyed by output name. An empty result skips the field."""

# Above this ratio of mean to standard deviation, a single-pass stddev starts to lose precision.
_MAX_MAGNITUDE_TO_SPREAD = 1000
_COLUMNS_PER_JOB = 10


def aggregate_per_column(
    tables: Tables, schema: str, build_aggregates: AggregateBuilder
) -> DataFrame:
    """Return one row of aggregates per column, scanning each table once.

    ``schema`` must start with ``table_name`` and ``column_name``. Output fields without an aggregate are null.
    """
    output_schema = StructType.fromDDL(schema)
    dfs = []
    for table, df in tables.items():
        records = []
        for field in df.schema:
            if exprs := build_aggregates(table, field):
                exprs = {
                    "table_name": literal(table),
                    "column_name": literal(field.name),
                    **exprs,
                }
                records.append(
                    {
                        out.name: cast(exprs.get(out.name, "NULL"), out.dataType)
                        for out in output_schema
                    }
                )
        if records:
            dfs.append(df.selectExpr(explode_records(records)))
    return (
        union_all(dfs)
        if dfs
        else create_local_df(get_session(tables), [], output_schema)
    )


def collect_per_column(
    tables: Tables, build_aggregates: AggregateBuilder
) -> dict[tuple[str, str], dict[str, Any]]:
    """Collect the same aggregates as ``aggregate_per_column`` to the driver, keyed by table and column name.

    Each small batch of columns runs as a separate job. Columnar files are still read only once, and each
    aggregation stays narrow enough for whole-stage codegen regardless of the number and width of the tables.
    """

    def collect_batch(
        table: str, fields: list[StructField]
    ) -> dict[tuple[str, str], dict[str, Any]]:
        exprs_by_column = {
            (table, field.name): exprs
            for field in fields
            if (exprs := build_aggregates(table, field))
        }
        aggregates = list(
            dict.fromkeys(
                sql for exprs in exprs_by_column.values() for sql in exprs.values()
            )
        )
        aliased_exprs = (f"{sql} AS measure_{i}" for i, sql in enumerate(aggregates))
        values = (
            dict(zip(aggregates, tables[table].selectExpr(*aliased_exprs).collect()[0]))
            if aggregates
            else {}
        )
        return {
            column: {name: values[sql] for name, sql in exprs.items()}
            for column, exprs in exprs_by_column.items()
        }

    jobs = (
        partial(
            collect_batch, table, df.schema.fields[start : start + _COLUMNS_PER_JOB]
        )
        for table, df in tables.items()
        for start in range(0, len(df.columns), _COLUMNS_PER_JOB)
    )
    return {
        column: values
        for result in run_concurrently(get_session(tables), jobs)
        for column, values in result.items()
    }


def get_summary_aggregates(field: StructField) -> dict[str, str]:
    """Return the ``SUMMARY_SCHEMA`` aggregates that apply to the column's stored type."""
    kind = stored_kind(field)
    name = quoted(field.name)
    value = as_finite(field) if kind == "numeric" else name
    mean = f"avg({value})"
    if isinstance(field.dataType, DecimalType):
        # Use an exact decimal sum so that small amounts are not lost when large debits and credits cancel out.
        mean = f"coalesce(try_divide(double(try_sum({name})), count({name})), {mean})"
    aggregates_by_kind = {
        "numeric": {
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "mean_value": mean,
            "stddev_value": f"stddev_pop({value})",
        },
        "boolean": {"true_count": f"count_if({value})"},
        "date": {"min_date": f"date(min({value}))", "max_date": f"date(max({value}))"},
        "text": {},
    }
    counts = {
        "row_count": "count(1)",
        "null_count": f"count(1) - count({name})",
        "value_count": f"count({value})",
    }
    return {"stored_kind": literal(kind), **counts, **aggregates_by_kind[kind]}


def _aggregates_for_kinds(kinds: Collection[str]) -> AggregateBuilder:
    return lambda _, field: (
        get_summary_aggregates(field) if stored_kind(field) in kinds else {}
    )


def summarize(tables: Tables, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
    """Compute ``SUMMARY_SCHEMA`` statistics for columns of the given stored kinds. Supports streaming DataFrames.

    Numbers are treated as doubles. NaN and infinities count toward neither ``null_count`` nor ``value_count``.
    """
    return aggregate_per_column(tables, SUMMARY_SCHEMA, _aggregates_for_kinds(kinds))


def summarize_precisely(
    tables: Tables, kinds: Collection[str] = ALL_KINDS
) -> DataFrame:
    """Like ``summarize``, but numerically stable for large, tightly clustered values such as IDs.

    Only those columns get a second pass, which aggregates their mean-centered values.
    """
    summary = collect_per_column(tables, _aggregates_for_kinds(kinds))

    def build_centered_aggregates(table: str, field: StructField) -> dict[str, str]:
        stats = summary.get((table, field.name), {})
        mean = stats.get("mean_value")
        if (
            mean is None
            or not abs(mean) > _MAX_MAGNITUDE_TO_SPREAD * stats["stddev_value"]
        ):
            return {}
        centered = f"({as_finite(field)} - {literal(mean)})"
        return {
            "mean_value": f"{literal(mean)} + avg({centered})",
            "stddev_value": f"stddev_pop({centered})",
        }

    for column, moments in collect_per_column(
        tables, build_centered_aggregates
    ).items():
        summary[column] |= moments
    schema = StructType.fromDDL(SUMMARY_SCHEMA)
    rows = (
        (*column, *map(values.get, schema.names[2:]))
        for column, values in summary.items()
    )
    return create_local_df(get_session(tables), rows, schema)


def null_counts(tables: Tables) -> DataFrame:
    """Return ``row_count`` and ``null_count`` for every column of the non-empty tables."""
    counts_df = aggregate_per_column(
        tables,
        "table_name string, column_name string, row_count bigint, null_count bigint",
        lambda _, field: get_summary_aggregates(field),
    )
    return counts_df.filter("row_count > 0")


def row_counts(tables: Tables, absent: Iterable[str] = ()) -> DataFrame:
    """Return each ``table_name`` and exact ``row_count`` without reading any column. Tables only in ``absent`` get 0."""
    zeros_df = create_local_df(
        get_session(tables),
        ((table, 0) for table in {*tables, *absent}),
        "table_name string, n int",
    )
    ones_dfs = (
        df.selectExpr(f"{literal(table)} AS table_name", "1 AS n")
        for table, df in tables.items()
    )
    return (
        union_all([zeros_df, *ones_dfs])
        .groupBy("table_name")
        .agg(F.expr("sum(n) AS row_count"))
    )


def fanout(tables: Tables, catalog: Catalog) -> DataFrame:
    """Return each child table's row ratio to its first parent: rounded down, at least 1, null if either is empty."""
    dependencies = DependencyGraph(catalog)
    counts = dict(row_counts(tables, catalog).collect())
    pairs = (
        (table, dependencies.first_parent(table))
        for table in catalog
        if dependencies.parents(table)
    )
    return create_local_df(
        get_session(tables),
        (
            (*pair, *(counts[table] for table in pair), live_ratio(counts, *pair))
            for pair in pairs
        ),
        "table_name string, first_parent string, child_rows bigint, parent_rows bigint, ratio bigint",
    )

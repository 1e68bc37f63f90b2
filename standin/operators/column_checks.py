"""Validate column values against their declared types and a value dictionary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from standin.functions.csv_fields import parse_field, is_well_formed
from standin.functions.sql import (
    alias_expressions,
    sql_call,
    literal,
    quoted,
    balanced_sum,
)
from standin.functions.values import typed_literal
from standin.model.catalog import Catalog, Column, Table
from standin.model.dictionary import Dictionary
from standin.model.types import DeclaredType, TypeFamily
from standin.operators.cells import (
    ColumnSelection,
    Tables,
    is_number,
    is_string,
    get_session,
)
from standin.operators.summaries import aggregate_per_column
from standin.session import create_local_df, union_all


def check_columns(tables: Tables, catalog: Catalog) -> DataFrame:
    """Count NOT NULL, length and numeric range violations per column."""

    def build_count_exprs(table: str, field: StructField) -> dict[str, str]:
        conditions = build_violation_exprs(catalog[table].column(field.name), field)
        # Use an aggregate even when no constraint applies, so that each table still yields a single row.
        return {
            name: f"count_if({condition or 'false'})"
            for name, condition in conditions.items()
        }

    counts_schema = (
        "null_violations bigint, length_violations bigint, range_violations bigint"
    )
    return aggregate_per_column(
        tables,
        f"table_name string, column_name string, {counts_schema}",
        build_count_exprs,
    )


def build_violation_exprs(column: Column, field: StructField) -> dict[str, str | None]:
    """Build SQL predicates for a field's NOT NULL, length and range violations, with None where a check does not apply."""
    value = quoted(field.name)
    return {
        "null_violations": None if column.nullable else f"{value} IS NULL",
        "length_violations": (
            f"length({value}) > {column.type.length}" if column.type.length else None
        ),
        "range_violations": (
            _out_of_range_expr(value, column.type) if is_number(field) else None
        ),
    }


def _out_of_range_expr(value: str, declared: DeclaredType) -> str | None:
    if declared.family is TypeFamily.INTEGER:
        low, high = declared.limits
        return f"{value} NOT BETWEEN {literal(int(low))} AND {literal(int(high))}"
    if declared.family is TypeFamily.NUMERIC:
        integer_digits = declared.stored.precision - declared.scale
        return (
            f"abs({value}) >= {10**integer_digits if integer_digits < 38 else '1e38'}"
        )
    return None


def check_dictionary(
    tables: Tables, catalog: Catalog, dictionary: Dictionary
) -> DataFrame:
    """Return every ``code_value`` found in the data or the dictionary, for string columns with dictionary values.

    ``is_listed`` and ``stored_rows`` identify stored values missing from the dictionary and dictionary
    values that never occur. Key columns are excluded because they do not use dictionary values.
    """
    values_by_column = {
        (table, column): dictionary.listed(table, column)
        for table, column in ColumnSelection.of(tables, is_string).columns
        if column not in catalog.key_columns(table) and dictionary.listed(table, column)
    }
    return _compare_with_dictionary(tables, values_by_column)


def count_unlisted(
    tables: Tables, catalog: Catalog, dictionary: Dictionary
) -> DataFrame:
    """Count values missing from the dictionary per table, as ``unlisted_cells``. Only dictionary-backed columns are read."""
    count_dfs = [
        create_local_df(
            get_session(tables),
            ((table, 0) for table in tables),
            "table_name string, cells bigint",
        )
    ]
    for table, df in tables.items():
        count_exprs = [
            f"count_if({quoted(column.name)} {sql_call('NOT IN', (typed_literal(choice, column.type) for choice in choices))})"
            for column in catalog.value_columns(table)
            if (choices := dictionary.choices(table, column))
        ]
        if count_exprs:
            count_dfs.append(
                df.selectExpr(
                    f"{literal(table)} AS table_name",
                    f"{balanced_sum(count_exprs)} AS cells",
                )
            )
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(F.sum("cells").alias("unlisted_cells"))
    )


def count_choices(
    tables: Tables, catalog: Catalog, dictionary: Dictionary
) -> DataFrame:
    """Count how often each dictionary ``choice`` was generated, as ``drawn``. Every column must have dictionary values."""
    values_by_column, string_tables = {}, {}
    for table, df in tables.items():
        string_exprs = {}
        for column in map(catalog[table].column, df.columns):
            choices = values_by_column[table, column.name] = dictionary.choices(
                table, column
            )
            when_clauses = (
                f"WHEN {typed_literal(choice, column.type)} THEN {literal(choice)}"
                for choice in choices
            )
            case_expr = f"CASE {quoted(column.name)} {' '.join(when_clauses)} END"
            string_exprs[column.name] = (
                quoted(column.name) if is_string(df.schema[column.name]) else case_expr
            )
        string_tables[table] = df.selectExpr(*alias_expressions(string_exprs))
    counts_df = _compare_with_dictionary(string_tables, values_by_column)
    return counts_df.selectExpr(
        "table_name", "column_name", "code_value AS choice", "stored_rows AS drawn"
    )


def _compare_with_dictionary(
    tables: Tables, values_by_column: Mapping[tuple[str, str], Sequence[str]]
) -> DataFrame:
    selection = ColumnSelection(tables, tuple(values_by_column))
    dictionary_df = create_local_df(
        get_session(tables),
        (
            (slot, value, True)
            for slot, values in enumerate(values_by_column.values())
            for value in values
        ),
        "slot int, value string, listed boolean",
    )
    grouped = (
        selection.texts()
        .selectExpr("*", "false AS listed")
        .unionByName(dictionary_df)
        .groupBy("slot", "value")
    )
    counts_df = grouped.agg(
        F.expr("max(listed) AS is_listed"),
        F.expr("count_if(NOT listed) AS stored_rows"),
    )
    return selection.named(
        counts_df, ["value AS code_value", "is_listed", "stored_rows"]
    )


def check_fields(raw_df: DataFrame, table: Table, dictionary: Dictionary) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``misfit_count`` for each column of unparsed CSV fields.

    ``misfit_count`` counts values that are malformed for the declared type or missing from the column's
    dictionary values. Columns with the same rule share one predicate, which keeps the generated code
    small for tables with hundreds of columns.
    """

    def build_validation_expr(column: Column) -> str:
        format_check = is_well_formed("field", column.type)
        choices = (
            []
            if column.name in table.primary_key
            else dictionary.choices(table.name, column)
        )
        in_clause = sql_call(
            "IN", (typed_literal(choice, column.type) for choice in choices)
        )
        return (
            f"{format_check} AND {parse_field('field', column.type.stored)} {in_clause}"
            if choices
            else format_check
        )

    column_rules = [
        build_validation_expr(table.column(name)) for name in raw_df.columns
    ]
    distinct_rules = list(dict.fromkeys(column_rules))
    rule_indexes = sql_call(
        "array", (str(distinct_rules.index(rule)) for rule in column_rules)
    )
    is_valid = f"CASE {rule_indexes}[place] {' '.join(f'WHEN {i} THEN {rule}' for i, rule in enumerate(distinct_rules))} END"
    counts_df = (
        raw_df.selectExpr(
            f"posexplode({sql_call('array', map(quoted, raw_df.columns))}) AS (place, field)"
        )
        .groupBy("place")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(field IS NULL) AS null_count"),
            F.expr(f"count_if(field IS NOT NULL AND NOT {is_valid}) AS misfit_count"),
        )
    )
    names_df = create_local_df(
        raw_df.sparkSession, enumerate(raw_df.columns), "place int, column_name string"
    )
    return (
        names_df.join(counts_df, "place", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "place + 1 AS ordinal_position",
            "row_count",
            "null_count",
            "misfit_count",
        )
    )

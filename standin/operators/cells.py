"""Unpivot columns from multiple tables into one long-format DataFrame so they can share a single shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from standin.functions.sql import sql_call, literal, quoted, explode_records
from standin.session import create_local_df, union_all

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name. Operators require at least one."""


def get_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    if not tables:
        raise ValueError("at least one table is needed")
    return next(iter(tables.values())).sparkSession


def stored_kind(field: StructField) -> str:
    """Return the column's profiling category: ``numeric``, ``boolean``, ``date`` (including timestamps) or ``text``."""
    if isinstance(field.dataType, NumericType):
        return "numeric"
    if isinstance(field.dataType, BooleanType):
        return "boolean"
    return (
        "date"
        if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
        else "text"
    )


def is_number(field: StructField) -> bool:
    """Return whether the column is stored as an integer, decimal or float."""
    return stored_kind(field) == "numeric"


def is_string(field: StructField) -> bool:
    """Return whether the column is stored as a string."""
    return isinstance(field.dataType, StringType)


def as_finite(field: StructField) -> str:
    """Return a SQL expression that casts the column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(field.name)})"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
    return value


def as_text(field: StructField) -> str:
    """Return a SQL expression that casts the column to string, encoding binary values as lowercase hex."""
    name = quoted(field.name)
    return (
        f"lower(hex({name}))"
        if isinstance(field.dataType, BinaryType)
        else f"string({name})"
    )


@dataclass(frozen=True)
class ColumnSelection:
    """Columns selected across tables. Each is identified by its index in ``columns`` (*slot*), which is cheap to shuffle."""

    tables: Tables
    columns: tuple[tuple[str, str], ...]

    @classmethod
    def of(
        cls, tables: Tables, predicate: Callable[[StructField], bool]
    ) -> ColumnSelection:
        """Select the columns of all tables that match ``predicate``."""
        fields = ((table, field) for table, df in tables.items() for field in df.schema)
        return cls(
            tables,
            tuple((table, field.name) for table, field in fields if predicate(field)),
        )

    def texts(
        self, slots: Collection[int] | None = None, **extra_columns: Mapping[str, str]
    ) -> DataFrame:
        """Unpivot non-null values into ``slot`` and a string ``value``; see ``stack``."""
        return self.stack(as_text, "string", slots, **extra_columns)

    def numbers(self, slots: Collection[int] | None = None) -> DataFrame:
        """Unpivot finite values into ``slot`` and a double ``value``; see ``stack``."""
        return self.stack(as_finite, "double", slots)

    def stack(
        self,
        value: Callable[[StructField], str],
        value_type: str,
        slots: Collection[int] | None = None,
        **extra_columns: Mapping[str, str],
    ) -> DataFrame:
        """Unpivot the columns into ``slot`` and ``value`` with one scan per table, dropping null values.

        If ``slots`` is given, only those columns are read. ``extra_columns`` adds string columns, each
        specified as a mapping from table name to SQL expression.
        """
        records_by_table = defaultdict(list)
        for slot, (table, column) in enumerate(self.columns):
            if slots is None or slot in slots:
                extras = {
                    name: expr_by_table[table]
                    for name, expr_by_table in extra_columns.items()
                }
                records_by_table[table].append(
                    {
                        "slot": str(slot),
                        "value": value(self.tables[table].schema[column]),
                        **extras,
                    }
                )
        if not records_by_table:
            schema = ", ".join(
                [
                    f"slot int, value {value_type}",
                    *(f"{name} string" for name in extra_columns),
                ]
            )
            return create_local_df(get_session(self.tables), [], schema)
        long_df = union_all(
            self.tables[table].selectExpr(explode_records(records))
            for table, records in records_by_table.items()
        )
        return long_df.filter("value IS NOT NULL")

    def names(self) -> DataFrame:
        """Return the ``slot``, ``table_name`` and ``column_name`` of every selected column."""
        rows = ((slot, *names) for slot, names in enumerate(self.columns))
        return create_local_df(
            get_session(self.tables),
            rows,
            "slot int, table_name string, column_name string",
        )

    def named(self, df: DataFrame, select_exprs: Iterable[str]) -> DataFrame:
        """Resolve each row's slot to ``table_name`` and ``column_name``, followed by the given SQL expressions."""
        table_names, column_names = (
            sql_call("array", (literal(pair[i]) for pair in self.columns))
            for i in (0, 1)
        )
        name_exprs = [
            f"string({table_names}[slot]) AS table_name",
            f"string({column_names}[slot]) AS column_name",
        ]
        return df.selectExpr(*name_exprs, *select_exprs)

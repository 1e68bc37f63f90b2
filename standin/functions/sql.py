"""Helpers for safely rendering identifiers, types and literals in SQL strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql.types import DataType, TimestampType

COUNTER_BITS = 33
"""Number of low bits that hold the row index in ``monotonically_increasing_id``. The high bits hold the partition ID."""

PARTITION_ROW_INDEX = f"(monotonically_increasing_id() & {2**COUNTER_BITS - 1})"
"""SQL for the 0-based row index within a partition. It only counts rows for which the expression is evaluated."""

_SAFE_LITERAL_PATTERN = re.compile(r'[\w ,.:/"+-]*', re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | bool | int | float | Decimal | date) -> str:
    """Render a SQL literal. Unsafe strings are hex-encoded to bypass escape handling and ``${...}`` substitution."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return f"{value}L" if isinstance(value, int) else f"{value!r}D"


def long_array_literal(numbers: Iterable[int]) -> str:
    """Render a non-empty constant bigint array. It is encoded as one string so that long arrays parse quickly."""
    return f"CAST(split('{','.join(map(str, numbers))}', ',') AS ARRAY<BIGINT>)"


def binary_search_floor(sorted_values: Sequence[int], value: str) -> str:
    """Return SQL that binary-searches ascending values for the index of the last one <= ``value``, or 0 if none."""
    steps = sql_call(
        "array",
        (str(2**bit) for bit in reversed(range(len(sorted_values).bit_length()))),
    )
    step_fn = f"(found, step) -> IF(get({long_array_literal(sorted_values)}, found + step) <= {value}, found + step, found)"
    return f"coalesce(aggregate({steps}, 0, {step_fn}), 0)"


def sql_type_name(data_type: DataType) -> str:
    """Return a SQL type name whose meaning does not depend on ``spark.sql.timestampType``."""
    return (
        "timestamp_ltz"
        if isinstance(data_type, TimestampType)
        else data_type.simpleString()
    )


def cast(expression: str, data_type: DataType) -> str:
    """Return SQL that casts the expression to the given type."""
    return f"CAST({expression} AS {sql_type_name(data_type)})"


def sql_call(function: str, arguments: Iterable[str]) -> str:
    """Render a SQL function call with any number of arguments."""
    return f"{function}({', '.join(arguments)})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced expression tree, since a chain of hundreds would overflow Spark's stack."""
    middle = len(terms) // 2
    return (
        f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Return a generator expression that explodes each input row into one row per record of named expressions."""
    structs = (
        sql_call(
            "named_struct",
            (f"{literal(name)}, {value}" for name, value in record.items()),
        )
        for record in records
    )
    return f"inline({sql_call('array', structs)})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of output column name to expression."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]

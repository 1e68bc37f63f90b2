"""Format, parse, split and validate CSV fields in database bulk-load format."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DayTimeIntervalType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from standin.functions.sql import literal, sql_type_name
from standin.model.types import DeclaredType, TypeFamily

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}(:[0-9]{2})?)?"
_PATTERNS_BY_FAMILY = {
    TypeFamily.INTEGER: r"-?[0-9]+",
    TypeFamily.FLOAT: r"NaN|-?(Infinity|[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)",
    TypeFamily.BOOLEAN: r"[tf]",
    TypeFamily.DATE: _DATE_PATTERN,
    TypeFamily.TIME: _TIME_PATTERN + _FRACTION_PATTERN + _TIMEZONE_PATTERN,
    TypeFamily.UUID: r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    TypeFamily.BINARY: r"\\x(\p{XDigit}{2})*+",
}
# Above this scale, Spark's CSV writer uses scientific notation for small decimals; try_cast never does.
_MAX_PLAIN_NOTATION_SCALE = 6
# Maximum formatted width of each type, including sign and exponent.
_MAX_WIDTHS_BY_TYPE = {
    "byte": 4,
    "short": 6,
    "integer": 11,
    "long": 20,
    "float": 15,
    "double": 25,
    "date": 14,
}
_DEFAULT_MAX_WIDTH = 64
# Matches a field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on very long fields.
_DELIMITED_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def format_field(value: str, data_type: DataType) -> str:
    """Return SQL that formats a value as an unquoted CSV field.

    Booleans become ``t`` or ``f``, binary values ``\\x`` followed by hex, and intervals ``N days``.
    Timestamps have either six fractional digits or none, plus a UTC offset if they are timezone-aware.
    Types that Spark's CSV writer already formats correctly are passed through, which is faster.
    """
    if isinstance(data_type, BooleanType):
        return f"CASE WHEN {value} THEN 't' WHEN NOT {value} THEN 'f' END"
    if isinstance(data_type, BinaryType):
        return rf"concat(r'\x', lower(hex({value})))"
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        ts_string = f"string({value})"
        padded = f"IF(contains({ts_string}, '.'), rpad({ts_string}, instr({ts_string}, '.') + 6, '0'), {ts_string})"
        return (
            f"concat({padded}, date_format({value}, 'xxx'))"
            if isinstance(data_type, TimestampType)
            else padded
        )
    if isinstance(data_type, DayTimeIntervalType):
        days = f"extract(DAY FROM {value})"
        seconds = f"CAST({value} - make_dt_interval({days}) AS DECIMAL(11, 6))"
        return f"concat({days}, ' days', IF({seconds} = 0, '', concat(' ', {seconds}, ' seconds')))"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        raise ValueError(f"a CSV field cannot hold {data_type.simpleString()}")
    if (
        isinstance(data_type, DecimalType)
        and data_type.scale > _MAX_PLAIN_NOTATION_SCALE
    ):
        return f"try_cast({value} AS STRING)"
    return value


def parse_field(field: str, data_type: DataType) -> str:
    """Return SQL that parses a field, yielding null if it is malformed. Inverse of ``format_field``."""
    if isinstance(data_type, BinaryType):
        return rf"IF(startswith({field}, r'\x'), try_to_binary(substr({field}, 3), 'hex'), NULL)"
    if isinstance(data_type, DayTimeIntervalType):
        days = f"try_cast(split_part({field}, ' ', 1) AS INT)"
        seconds = (
            f"coalesce(try_cast(split_part({field}, ' ', 3) AS DECIMAL(11, 6)), 0)"
        )
        return f"CAST(make_dt_interval({days}, 0, 0, {seconds}) AS {sql_type_name(data_type)})"
    return f"try_cast({field} AS {sql_type_name(data_type)})"


def parse_field_strict(field: str, column: StructField) -> str:
    """Like ``parse_field``, but a malformed field fails the job."""
    if isinstance(column.dataType, StringType):
        return field
    error_expr = (
        f"raise_error(concat({literal(f'bad value in {column.name}: ')}, {field}))"
    )
    return f"IF({field} IS NULL, NULL, coalesce({parse_field(field, column.dataType)}, {error_expr}))"


def max_field_bytes(field: str, data_type: DataType) -> str:
    """Return SQL for a tight upper bound on the written size in bytes of a ``format_field`` result, with quotes."""
    if isinstance(data_type, StringType):
        quote_count = f"""IF(contains({field}, '"'), octet_length({field}) - octet_length(replace({field}, '"')), 0)"""
        return f"nvl(2L + octet_length({field}) + {quote_count}, 0)"
    if isinstance(data_type, DecimalType):
        return str(len("-0.") + data_type.precision)
    return str(_MAX_WIDTHS_BY_TYPE.get(data_type.typeName(), _DEFAULT_MAX_WIDTH))


def format_header(names: Iterable[str]) -> str:
    """Return the CSV header for the given column names as plain text, not as a SQL expression."""
    return ",".join(
        '"' + name.replace('"', '""') + '"' if re.search(r'^$|[,"\r\n]', name) else name
        for name in names
    )


def is_well_formed(
    field: str, declared: DeclaredType, whole_seconds: bool = False
) -> str:
    """Return a SQL predicate checking that a non-null field has its declared type's exact format and fits that type."""
    if declared.family is TypeFamily.NUMERIC:
        int_digits = declared.stored.precision - declared.scale
        scale = declared.scale
        pattern = (f"-?[0-9]{{1,{int_digits}}}" if int_digits else "-?0") + (
            rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
        )
    elif declared.family is TypeFamily.TIMESTAMP:
        tz_pattern = (
            _TIMEZONE_PATTERN if isinstance(declared.stored, TimestampType) else ""
        )
        pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}{'' if whole_seconds else _FRACTION_PATTERN}{tz_pattern}"
    elif declared.family in _PATTERNS_BY_FAMILY:
        pattern = _PATTERNS_BY_FAMILY[declared.family]
    else:
        return f"(length({field}) <= {declared.length})" if declared.length else "true"
    return rf"({field} RLIKE r'\A(?:{pattern})\z' AND {parse_field(field, declared.stored)} IS NOT NULL)"


def split_record(record: str) -> str:
    """Return SQL that splits a CSV record into an array of raw fields, preserving their quotes."""
    return (
        f"""IF(contains({record}, '"'), """
        f"regexp_extract_all(concat({record}, ','), {literal(_DELIMITED_FIELD_PATTERN)}, 1), split({record}, ','))"
    )


def quote_field(field: str) -> str:
    """Return SQL that quotes and escapes a field only when needed. Null becomes an empty, unquoted field."""
    needs_quotes = rf"""{field} RLIKE r'\A\z|[,"\r\n]'"""
    return f"""IF({needs_quotes}, concat('"', replace({field}, '"', '""'), '"'), coalesce({field}, ''))"""


def unquote_field(raw: str) -> str:
    """Return SQL that unquotes a raw field. An empty field becomes null; a quoted empty field, the empty string."""
    is_quoted = f"""startswith({raw}, '"') AND endswith({raw}, '"') AND {raw} != '"'"""
    return (
        f"CASE WHEN {raw} = '' THEN NULL "
        f"""WHEN {is_quoted} THEN replace(substr({raw}, 2, length({raw}) - 2), '""', '"') ELSE {raw} END"""
    )

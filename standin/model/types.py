"""Declared SQL types, their valid values and their Spark storage types."""

from __future__ import annotations

import ipaddress
import json
import re
import uuid
from dataclasses import dataclass
from datetime import date, datetime, time
from decimal import Decimal
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

MAX_PRECISION = 38
DEFAULT_PRECISION_AND_SCALE = (10, 2)


class TypeFamily(Enum):
    """A group of SQL types that share the same value rules."""

    INTEGER = "integer"
    NUMERIC = "numeric"
    FLOAT = "float"
    BOOLEAN = "boolean"
    DATE = "date"
    TIMESTAMP = "timestamp"
    TIME = "time"
    INTERVAL = "interval"
    CHAR = "char"
    TEXT = "text"
    UUID = "uuid"
    JSON = "json"
    BINARY = "binary"
    INET = "inet"
    NESTED = "nested"
    OTHER = "other"


NUMERIC_FAMILIES = frozenset({TypeFamily.INTEGER, TypeFamily.NUMERIC, TypeFamily.FLOAT})
STRING_FAMILIES = frozenset({TypeFamily.CHAR, TypeFamily.TEXT})

# PostgreSQL type names, followed by their aliases in Spark and other SQL databases.
_TYPE_ALIASES = (
    (TypeFamily.INTEGER, ByteType(), ("int1", "tinyint")),
    (TypeFamily.INTEGER, ShortType(), ("int2", "smallint", "smallserial")),
    (TypeFamily.INTEGER, IntegerType(), ("int4", "int", "integer", "serial")),
    (TypeFamily.INTEGER, LongType(), ("int8", "bigint", "bigserial")),
    (TypeFamily.NUMERIC, DecimalType(), ("numeric", "decimal", "number")),
    (TypeFamily.FLOAT, FloatType(), ("float4", "real", "float")),
    (TypeFamily.FLOAT, DoubleType(), ("float8", "double", "double precision")),
    (TypeFamily.BOOLEAN, BooleanType(), ("bool", "boolean")),
    (TypeFamily.DATE, DateType(), ("date",)),
    (
        TypeFamily.TIMESTAMP,
        TimestampNTZType(),
        ("timestamp", "timestamp without time zone", "datetime", "datetime2"),
    ),
    (
        TypeFamily.TIMESTAMP,
        TimestampType(),
        ("timestamptz", "timestamp with time zone"),
    ),
    (TypeFamily.TEXT, StringType(), ("text", "string", "clob", "longtext")),
    (
        TypeFamily.CHAR,
        StringType(),
        ("varchar", "character varying", "varchar2", "nvarchar"),
    ),
    (TypeFamily.CHAR, StringType(), ("char", "bpchar", "character", "nchar")),
    (
        TypeFamily.TIME,
        StringType(),
        ("time", "timetz", "time without time zone", "time with time zone"),
    ),
    (TypeFamily.INTERVAL, StringType(), ("interval",)),
    (TypeFamily.INTERVAL, DayTimeIntervalType(), ("interval day to second",)),
    (TypeFamily.UUID, StringType(), ("uuid", "uniqueidentifier")),
    (TypeFamily.JSON, StringType(), ("json", "jsonb")),
    (TypeFamily.BINARY, BinaryType(), ("bytea", "binary", "varbinary", "blob")),
    (TypeFamily.INET, StringType(), ("inet",)),
)
_TYPES_BY_NAME = {
    name: (family, spark_type)
    for family, spark_type, names in _TYPE_ALIASES
    for name in names
}
_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
_TYPE_ARGS_PATTERN = re.compile(r"\(([^)]*)\)")

# For each family, a regex for the literal format and a parser that validates the value.
_LITERAL_PARSERS = {
    TypeFamily.INTEGER: (r"[+-]?\d+", int),
    TypeFamily.NUMERIC: (r"[+-]?\d+(\.\d+)?", Decimal),
    TypeFamily.FLOAT: (r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", float),
    TypeFamily.BOOLEAN: (r"(?i:t|f|true|false|y|n|yes|no|0|1)", str),
    TypeFamily.DATE: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    TypeFamily.TIMESTAMP: (
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
        datetime.fromisoformat,
    ),
    TypeFamily.TIME: (r"\d\d:\d\d(:\d\d)?", time.fromisoformat),
    TypeFamily.INTERVAL: (r"-?\d+ days?", str),
    TypeFamily.UUID: (r"[0-9a-fA-F-]{36}", uuid.UUID),
    TypeFamily.JSON: (r"(?s:.+)", json.loads),
    TypeFamily.INET: (r".+", ipaddress.ip_interface),
}


@dataclass(frozen=True)
class DeclaredType:
    """A column type as a catalog declares it, such as ``varchar(12)`` or ``numeric(18,2)``."""

    name: str
    family: TypeFamily
    stored: DataType
    length: int | None = None

    @classmethod
    def named(cls, name: str) -> DeclaredType:
        """Parse a SQL type name. Unknown names map to ``TypeFamily.OTHER`` and are stored as strings."""
        base_name = " ".join(_TYPE_ARGS_PATTERN.sub(" ", name).lower().split())
        if base_name.startswith(
            ("_", "array<", "map<", "struct<")
        ) or base_name.endswith("[]"):
            return cls(name, TypeFamily.NESTED, StringType())
        family, spark_type = _TYPES_BY_NAME.get(
            base_name, (TypeFamily.OTHER, StringType())
        )
        type_args = [
            int(arg)
            for arg in re.findall(r"\d+", "".join(_TYPE_ARGS_PATTERN.findall(name)))
        ]
        if family is TypeFamily.NUMERIC:
            precision, scale = (
                (*type_args, 0)[:2] if type_args else DEFAULT_PRECISION_AND_SCALE
            )
            precision = min(precision, MAX_PRECISION)
            spark_type = DecimalType(precision, min(scale, precision))
        return cls(
            name,
            family,
            spark_type,
            type_args[0] if family is TypeFamily.CHAR and type_args else None,
        )

    @classmethod
    def of_field(cls, field: StructField) -> DeclaredType:
        """Infer the type of a Spark field, including any length recorded by a JDBC or catalog source."""
        canonical_names = (
            names[0]
            for _, spark_type, names in _TYPE_ALIASES
            if spark_type == field.dataType
        )
        name = field.dataType.simpleString()
        if not isinstance(field.dataType, DecimalType):
            name = next(canonical_names, name)
        return cls.named(field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", name))

    @property
    def scale(self) -> int | None:
        """The number of decimal places of an exact numeric type, or None for other types."""
        if self.family is TypeFamily.NUMERIC:
            return self.stored.scale
        return 0 if self.family is TypeFamily.INTEGER else None

    @property
    def limits(self) -> tuple[Decimal, Decimal] | None:
        """The minimum and maximum values of an exact numeric type, or None for other types."""
        if self.family is TypeFamily.INTEGER:
            bound = 2 ** (_INTEGER_BITS[self.stored] - 1)
            return Decimal(-bound), Decimal(bound - 1)
        if self.family is TypeFamily.NUMERIC:
            max_value = Decimal(f"{'9' * self.stored.precision}e-{self.stored.scale}")
            return max_value.copy_negate(), max_value
        return None

    def holds(self, text: str) -> bool:
        """Return whether ``text`` represents a valid value of this type."""
        if self.family not in _LITERAL_PARSERS:
            return self.length is None or len(text) <= self.length
        pattern, parse = _LITERAL_PARSERS[self.family]
        if not re.fullmatch(pattern, text, re.ASCII):
            return False
        try:
            value = parse(text)
        except ValueError:
            return False
        return self.limits is None or self.limits[0] <= value <= self.limits[1]

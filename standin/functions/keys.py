"""Generate unique key values from row indices."""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import FloatType

from standin.functions.draws import RandomStream
from standin.functions.sql import literal
from standin.functions.text import random_uuid4
from standin.functions.values import SECONDS_PER_DAY, timestamp_from_offset
from standin.model.types import (
    NUMERIC_FAMILIES,
    STRING_FAMILIES,
    DeclaredType,
    TypeFamily,
)

# Text key prefixes by keyword. The first listed keyword that occurs in the table name is used.
KEY_PREFIXES = {
    "customer": "CUST",
    "account": "ACCT",
    "arrangement": "ARRG",
    "transaction": "TXN",
    "collateral": "COLL",
    "company": "COMP",
    "product": "PROD",
    "currency": "CCY",
    "country": "CTRY",
    "stmt": "STMT",
    "payment": "PMT",
}
DEFAULT_KEY_LENGTH = 20
KEY_DIGITS, PLAIN_KEY_DIGITS = 8, 10
KEY_START_DATE = date(2010, 1, 1)

_MAX_BIGINT = 2**63 - 1


def get_key_prefix(table: str, plain: bool = False) -> str:
    """Return the prefix for a table's text keys. With ``plain``, always use the start of the table name."""
    name_prefix = table[:4].upper()
    if plain:
        return name_prefix
    return next(
        (prefix for word, prefix in KEY_PREFIXES.items() if word in table.lower()),
        name_prefix.replace("_", ""),
    )


def get_key_capacity(declared: DeclaredType) -> int:
    """Return the number of distinct counter values that a column of this type can hold."""
    max_days = (date.max - KEY_START_DATE).days
    if declared.limits:
        return min(int(declared.limits[1]), _MAX_BIGINT)
    if declared.family in STRING_FAMILIES:
        return min(
            10 ** min(declared.length or DEFAULT_KEY_LENGTH, 19) - 1, _MAX_BIGINT
        )
    return {
        TypeFamily.FLOAT: 2**24 if isinstance(declared.stored, FloatType) else 2**53,
        TypeFamily.BOOLEAN: 2,
        TypeFamily.DATE: max_days,
        TypeFamily.TIMESTAMP: max_days * SECONDS_PER_DAY,
    }.get(declared.family, _MAX_BIGINT)


def generate_sequential_key(
    rng: RandomStream,
    table: str,
    declared: DeclaredType,
    num_keys: int,
    plain: bool = False,
) -> str:
    """Return SQL for the key at 0-based index ``rng.row`` in a sequence of ``num_keys`` distinct keys."""
    counter = f"({rng.row} + 1L)"
    if declared.family in NUMERIC_FAMILIES:
        return counter
    if declared.family in STRING_FAMILIES:
        digits = PLAIN_KEY_DIGITS if plain else KEY_DIGITS
        return _format_text_key(
            counter,
            get_key_prefix(table, plain),
            digits,
            declared.length or DEFAULT_KEY_LENGTH,
            num_keys,
        )
    if declared.family is TypeFamily.UUID:
        return random_uuid4(rng)
    if declared.family is TypeFamily.DATE:
        return f"date_add({literal(KEY_START_DATE)}, int({rng.row}))"
    if declared.family is TypeFamily.TIMESTAMP:
        return timestamp_from_offset(rng.row, KEY_START_DATE, declared)
    return (
        f"({counter} = 2L)"
        if declared.family is TypeFamily.BOOLEAN
        else f"string({counter})"
    )


def extract_key_counter(
    key: str, table: str, declared: DeclaredType, plain: bool = False
) -> str | None:
    """Return SQL that extracts the 1-based counter from a stored key, or None if the type does not allow it.

    Inverse of ``generate_sequential_key``.
    """
    if declared.family in NUMERIC_FAMILIES:
        return f"try_cast(floor({key}) AS BIGINT)"
    if declared.family is TypeFamily.DATE:
        return f"bigint(datediff({key}, {literal(KEY_START_DATE)}) + 1)"
    if declared.family is TypeFamily.TIMESTAMP:
        return f"(timestampdiff(SECOND, {timestamp_from_offset('0', KEY_START_DATE, declared)}, {key}) + 1)"
    if declared.family in STRING_FAMILIES:
        return f"try_cast(replace({key}, {literal(get_key_prefix(table, plain))}) AS BIGINT)"
    return None


def are_keys_ascending(
    table: str, declared: DeclaredType, num_keys: int, plain: bool = False
) -> bool:
    """Return whether the first ``num_keys`` values of ``generate_sequential_key`` are in ascending order.

    Text keys only sort correctly when they are zero-padded to a fixed width.
    """
    if declared.family in STRING_FAMILIES:
        digits = PLAIN_KEY_DIGITS if plain else KEY_DIGITS
        max_length = declared.length or DEFAULT_KEY_LENGTH
        return (
            num_keys < 10**digits
            and len(get_key_prefix(table, plain)) + digits <= max_length
        )
    return declared.family in {*NUMERIC_FAMILIES, TypeFamily.DATE, TypeFamily.TIMESTAMP}


def _format_text_key(
    counter: str, prefix: str, digits: int, max_length: int, num_keys: int
) -> str:
    """Return SQL for the prefix followed by the zero-padded counter.

    If the column is too short, the padding is dropped first, then the prefix. The counter is never truncated.
    """
    number = f"string({counter})"
    max_digits = len(str(num_keys))
    if len(prefix) + max(digits, max_digits) <= max_length:
        width = (
            digits if max_digits <= digits else f"greatest({digits}, length({number}))"
        )
        number = f"lpad({number}, {width}, '0')"
    return (
        f"concat({literal(prefix)}, {number})"
        if len(prefix) + max_digits <= max_length
        else number
    )

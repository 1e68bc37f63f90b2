"""SQL expressions that generate non-key column values from a list of choices, the column name or the data type."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.types import DayTimeIntervalType, StringType, TimestampType

from standin.functions import text
from standin.functions.draws import RandomStream
from standin.functions.sql import sql_call, cast, literal
from standin.model.catalog import Column
from standin.model.types import (
    NUMERIC_FAMILIES,
    STRING_FAMILIES,
    DeclaredType,
    TypeFamily,
)

SECONDS_PER_DAY = 86_400

# Column name substrings used to infer what a column contains.
BIRTH_DATE_KEYWORDS = ("birth", "dob")
FUTURE_DATE_KEYWORDS = ("expir", "maturity", "end_date")
AMOUNT_KEYWORDS = ("amount", "balance", "bal", "_amt", "price", "value")
RATE_KEYWORDS = ("rate", "spread", "percent")
COUNT_KEYWORDS = ("count", "num_", "number_of", "qty", "quantity")
TERM_KEYWORDS = ("period", "tenor", "term", "duration")

# Loan terms in months, and upper bounds for the multi-value position (m, s) and record version (curr_no).
TERM_LENGTHS = (1, 3, 6, 12, 24, 36, 60, 120)
RECORD_NUMBER_LIMITS = {"m": 10, "s": 10, "curr_no": 999}
FLAG_VALUES = ("Y", "N")

# Minimum and maximum age for birth dates, and the horizon for future dates.
YOUNGEST = timedelta(18 * 365)
OLDEST = timedelta(80 * 365)
FUTURE = timedelta(10 * 365)

# More decimal places per draw would exceed the range that one 64-bit hash covers uniformly.
_DECIMALS_PER_DRAW = 8


@dataclass(frozen=True)
class NumericRange:
    """An inclusive range from ``low`` to ``high`` with ``decimals`` decimal places."""

    low: Fraction | int
    high: Fraction | int
    decimals: int = 0


AMOUNT_RANGE = NumericRange(100, 5_000_000, 2)
RATE_RANGE = NumericRange(Fraction(1, 1000), 25, 6)
COUNT_RANGE = NumericRange(1, 999)
INTEGER_RANGE = NumericRange(1, 2_147_483_647)
MEASURE_RANGE = NumericRange(0, 9_999_999, 2)
PLAIN_MEASURE_RANGE = NumericRange(0, 999_999, 2)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @property
    def days(self) -> int:
        """The number of days between ``first`` and ``last``."""
        return (self.last - self.first).days


def random_number(
    rng: RandomStream, value_range: NumericRange, declared: DeclaredType
) -> str | None:
    """Return SQL for a uniform random number from the range narrowed to fit the type, or None if no value fits."""
    decimals = (
        value_range.decimals
        if declared.scale is None
        else min(value_range.decimals, declared.scale)
    )
    high = value_range.high
    if declared.limits:
        high = min(high, Fraction(declared.limits[1]))
    elif declared.length:
        high = min(high, 10 ** min(declared.length, 18) - 1)
    min_unscaled = math.ceil(value_range.low * 10**decimals)
    max_unscaled = math.floor(high * 10**decimals)
    if min_unscaled > max_unscaled:
        return None
    unscaled = rng.between(min_unscaled, max_unscaled)
    if not decimals:
        return unscaled
    if declared.family is TypeFamily.FLOAT:
        return f"({unscaled} / {literal(10.0**decimals)})"
    return f"(CAST({unscaled} AS DECIMAL({len(str(max_unscaled))}, 0)) * {literal(Decimal(1).scaleb(-decimals))})"


def random_date(rng: RandomStream, date_range: DateRange) -> str:
    """Return SQL for a date sampled uniformly from the range."""
    return (
        f"date_add({literal(date_range.first)}, int({rng.between(0, date_range.days)}))"
    )


def timestamp_from_offset(
    seconds: str, start_date: date, declared: DeclaredType
) -> str:
    """Return SQL for the timestamp ``seconds`` after midnight on ``start_date``, independent of session time zone."""
    if isinstance(declared.stored, TimestampType):
        return f"timestamp_seconds({seconds} + {literal((start_date - date(1970, 1, 1)).days * SECONDS_PER_DAY)})"
    return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'{start_date.isoformat()} 00:00:00')"


def typed_literal(value: str, declared: DeclaredType) -> str:
    """Convert a string to a SQL literal of the declared type. The value must be valid for that type."""
    if isinstance(declared.stored, DayTimeIntervalType):
        return f"make_dt_interval({int(value.split()[0])})"
    return (
        literal(value)
        if isinstance(declared.stored, StringType)
        else cast(literal(value), declared.stored)
    )


def random_choice(
    rng: RandomStream, choices: Sequence[str], declared: DeclaredType
) -> str:
    """Return SQL that samples uniformly from ``choices``, which must be valid for the declared type."""
    return rng.pick([typed_literal(choice, declared) for choice in choices])


def generate_value_by_name(
    rng: RandomStream, column: Column, date_range: DateRange
) -> str | None:
    """Return SQL from the first rule that matches the column name and fits its type, or None."""
    return next(filter(None, _iter_name_rule_values(rng, column, date_range)), None)


def _iter_name_rule_values(
    rng: RandomStream, column: Column, date_range: DateRange
) -> Iterator[str | None]:
    name = column.name.lower()
    declared = column.type
    as_of = date_range.last

    def name_contains_any(keywords: Sequence[str]) -> bool:
        return any(keyword in name for keyword in keywords)

    if (
        "date" in name
        and declared.family in STRING_FAMILIES | {TypeFamily.DATE}
        and declared.holds(as_of.isoformat())
    ):
        range_overrides = {
            BIRTH_DATE_KEYWORDS: DateRange(as_of - OLDEST, as_of - YOUNGEST),
            FUTURE_DATE_KEYWORDS: DateRange(as_of, as_of + FUTURE),
        }
        yield random_date(
            rng,
            next(
                (
                    override
                    for keywords, override in range_overrides.items()
                    if name_contains_any(keywords)
                ),
                date_range,
            ),
        )
    fractional_families = {TypeFamily.NUMERIC, TypeFamily.FLOAT}
    integral_families = {TypeFamily.NUMERIC, TypeFamily.INTEGER}
    for keywords, families, value_range in (
        (AMOUNT_KEYWORDS, fractional_families, AMOUNT_RANGE),
        (RATE_KEYWORDS, fractional_families, RATE_RANGE),
        (COUNT_KEYWORDS, integral_families, COUNT_RANGE),
    ):
        if declared.family in families and name_contains_any(keywords):
            yield random_number(rng, value_range, declared)
    if declared.family in integral_families and name_contains_any(TERM_KEYWORDS):
        terms = [literal(term) for term in TERM_LENGTHS if declared.holds(str(term))]
        yield rng.pick(terms) if terms else None
    if (
        name in RECORD_NUMBER_LIMITS
        and declared.family in NUMERIC_FAMILIES | STRING_FAMILIES
        and declared.length != 1
    ):
        yield random_number(rng, NumericRange(1, RECORD_NUMBER_LIMITS[name]), declared)


def generate_value_by_type(
    rng: RandomStream, declared: DeclaredType, date_range: DateRange
) -> str:
    """Return SQL for a random value of the declared type that never overflows it."""
    generators = {
        TypeFamily.INTEGER: lambda: random_number(rng, INTEGER_RANGE, declared),
        TypeFamily.NUMERIC: lambda: _random_decimal(rng, declared),
        TypeFamily.FLOAT: lambda: random_number(rng, MEASURE_RANGE, declared),
        TypeFamily.BOOLEAN: lambda: rng.chance(0.5),
        TypeFamily.DATE: lambda: random_date(rng, date_range),
        TypeFamily.TIMESTAMP: lambda: timestamp_from_offset(
            rng.between(0, date_range.days * SECONDS_PER_DAY),
            date_range.first,
            declared,
        ),
        TypeFamily.TIME: lambda: text.random_time_of_day(rng),
        TypeFamily.INTERVAL: lambda: _format_day_interval(
            rng.between(1, 365), declared
        ),
        TypeFamily.CHAR: lambda: _random_text_for_length(rng, declared),
        TypeFamily.TEXT: lambda: text.random_sentence(rng, 3, 8),
        TypeFamily.UUID: lambda: text.random_uuid4(rng),
        TypeFamily.JSON: lambda: text.random_json_object(rng),
        TypeFamily.BINARY: lambda: text.random_unique_bytes(rng),
        TypeFamily.INET: lambda: text.random_ipv4(rng),
        TypeFamily.OTHER: lambda: text.random_letters(rng, 6, mixed_case=True),
    }
    return generators[declared.family]()


def generate_plain_value(
    rng: RandomStream, declared: DeclaredType, date_range: DateRange
) -> str:
    """Return SQL for a value using the simpler rules for bulk generation, which favor volume over realism.

    Types whose values must be well formed to load, such as JSON, use their default rule.
    """
    if declared.family in (TypeFamily.NUMERIC, TypeFamily.FLOAT):
        return random_number(rng, PLAIN_MEASURE_RANGE, declared)
    if declared.family is TypeFamily.CHAR and declared.length != 1:
        return text.random_letters(rng, min(declared.length or 10, 10))
    if declared.family is TypeFamily.TEXT:
        return text.random_sentence(rng, 5, 5)
    if declared.family is TypeFamily.BINARY:
        return text.random_letters(rng, 6, mixed_case=True)
    return generate_value_by_type(rng, declared, date_range)


def _random_decimal(rng: RandomStream, declared: DeclaredType) -> str:
    """Return SQL for a uniform random decimal at the type's full scale, combining multiple draws if needed."""
    decimal_type = declared.stored
    step = _DECIMALS_PER_DRAW
    high = (
        min(10 ** (decimal_type.precision - decimal_type.scale) - 1, MEASURE_RANGE.high)
        or 1
    )
    if decimal_type.scale <= step:
        return random_number(rng, NumericRange(0, high, decimal_type.scale), declared)
    digit_chunks = [f"string({rng.below(high * 10**step)})"]
    for offset in range(step, decimal_type.scale, step):
        num_digits = min(step, decimal_type.scale - offset)
        digit_chunks.append(
            f"lpad(string({rng.stream(offset).below(10**num_digits)}), {num_digits}, '0')"
        )
    return cast(
        sql_call("concat", [*digit_chunks, f"'E-{decimal_type.scale}'"]), decimal_type
    )


def _format_day_interval(days: str, declared: DeclaredType) -> str:
    if isinstance(declared.stored, DayTimeIntervalType):
        return f"make_dt_interval(int({days}))"
    return f"concat(string({days}), ' days')"


def _random_text_for_length(rng: RandomStream, declared: DeclaredType) -> str:
    """Return SQL for a phrase, word, letter code or Y/N flag, depending on the declared length."""
    length = declared.length or 50
    if length > 50:
        return text.random_phrase(rng, 5, 5)
    if length > 10:
        return text.random_word(rng)
    return (
        text.random_letters(rng, min(length, 6))
        if length > 1
        else random_choice(rng, FLAG_VALUES, declared)
    )

"""Sample synthetic values from the profile of a source column."""

from __future__ import annotations

import math
from fractions import Fraction
from statistics import NormalDist

from standin.functions.draws import RandomStream
from standin.functions.sql import literal
from standin.functions.values import (
    SECONDS_PER_DAY,
    DateRange,
    typed_literal,
    random_date,
    timestamp_from_offset,
)
from standin.model.profile import ColumnProfile
from standin.model.types import NUMERIC_FAMILIES, DeclaredType, TypeFamily

MAX_NORMAL_ATTEMPTS = 10
FLOAT_DECIMALS = 4


def sample_from_profile(
    rng: RandomStream, profile: ColumnProfile, declared: DeclaredType
) -> str | None:
    """Return SQL that samples a non-null value from the profile, or None if no profiled value fits the type."""
    if profile.top_values:
        return _sample_text(rng, profile, declared)
    if profile.min_value is not None and declared.family in NUMERIC_FAMILIES:
        return _sample_number(rng, profile, declared)
    if profile.true_ratio is not None and declared.family is TypeFamily.BOOLEAN:
        return rng.chance(profile.true_ratio)
    if profile.min_date is not None and declared.family in (
        TypeFamily.DATE,
        TypeFamily.TIMESTAMP,
    ):
        date_range = DateRange(profile.min_date, profile.max_date)
        if declared.family is TypeFamily.DATE:
            return random_date(rng, date_range)
        return timestamp_from_offset(
            rng.below((date_range.days + 1) * SECONDS_PER_DAY),
            date_range.first,
            declared,
        )
    return None


def _sample_text(
    rng: RandomStream, profile: ColumnProfile, declared: DeclaredType
) -> str | None:
    """Sample a categorical column by weight, or a high-cardinality column uniformly from its most frequent values."""
    is_binary = declared.family is TypeFamily.BINARY
    candidates = [
        (
            f"unhex({literal(value)})" if is_binary else typed_literal(value, declared),
            index,
        )
        for index, value in enumerate(profile.top_values)
        if declared.holds(value)
    ]
    if not candidates:
        return None
    values = [value for value, _ in candidates]
    if profile.weights:
        return rng.weighted(values, [profile.weights[index] for _, index in candidates])
    return rng.pick(values)


def _sample_number(
    rng: RandomStream, profile: ColumnProfile, declared: DeclaredType
) -> str | None:
    """Sample from a normal distribution truncated to the profiled range, with a uniform fallback.

    Equivalent to rejection sampling that falls back to a uniform value after ten out-of-range attempts.
    The fallback probability is known up front, so one draw selects the branch and another the value.
    """
    low, high = profile.min_value, profile.max_value
    if declared.limits:
        type_min, type_max = (
            math.nextafter(float(limit), 0) for limit in declared.limits
        )
        low = max(low, type_min)
        high = min(high, type_max)
    if low >= high:
        return (
            _round_within_range(literal(low), low, high, declared)
            if low == high
            else None
        )
    if not math.isfinite(profile.mean_value + profile.stddev_value):
        return _round_within_range(rng.real(low, high), low, high, declared)
    dist = _build_stable_normal_dist(profile.mean_value, profile.stddev_value or 1.0)
    fallback_prob = (1 - dist.cdf(high) + dist.cdf(low)) ** MAX_NORMAL_ATTEMPTS
    value = (
        f"IF({rng.stream('miss').chance(min(fallback_prob, 1.0))}, "
        f"{rng.real(low, high)}, {rng.bounded_normal(dist, low, high)})"
    )
    return _round_within_range(value, low, high, declared)


def _build_stable_normal_dist(mean: float, stddev: float) -> NormalDist:
    """Build a normal distribution with both parameters rounded to about a millionth of ``stddev``.

    Their low-order digits depend on Spark's floating-point summation order. Without rounding, a few
    generated values would differ by a cent between runs.
    """
    step = math.ldexp(1, math.frexp(stddev)[1] - 20)
    return NormalDist(round(mean / step) * step, round(stddev / step) * step)


def _round_within_range(
    value: str, low: float, high: float, declared: DeclaredType
) -> str:
    """Return SQL that rounds to the column's precision and clamps to the range. Decimals are rounded when cast."""
    if declared.family is TypeFamily.FLOAT:
        factor = 10**FLOAT_DECIMALS
        value = f"rint({value} * {factor}D) / {factor}D"
        scaled_low = math.ceil(Fraction(repr(low)) * factor)
        scaled_high = math.floor(Fraction(repr(high)) * factor)
        if scaled_low <= scaled_high:
            low = scaled_low / factor
            high = scaled_high / factor
    clamped = f"least(greatest({value}, {literal(low)}), {literal(high)})"
    return f"rint({clamped})" if declared.family is TypeFamily.INTEGER else clamped

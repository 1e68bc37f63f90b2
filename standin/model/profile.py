"""Column statistics collected by profiling source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

MAX_CATEGORIES = 50

PROFILE_SCHEMA = (
    "table_name string, column_name string, kind string, row_count bigint, null_rate double, "
    "min_value double, max_value double, mean_value double, stddev_value double, p25 double, p75 double, "
    "true_ratio double, min_date date, max_date date, "
    "cardinality bigint, top_values array<string>, weights array<double>, avg_length double, max_length int"
)


@dataclass(frozen=True)
class ColumnProfile:
    """Statistics for a single column. Fields that do not apply to its ``kind`` are None.

    ``kind`` is ``null_only``, ``numeric``, ``boolean``, ``date``, ``categorical`` (at most 50
    distinct values, stored with their weights) or ``high_cardinality`` (the 50 most frequent are stored).
    ``max_length`` is the column's declared length, if known.
    """

    table_name: str
    column_name: str
    kind: str
    row_count: int
    null_rate: float
    min_value: float | None = None
    max_value: float | None = None
    mean_value: float | None = None
    stddev_value: float | None = None
    p25: float | None = None
    p75: float | None = None
    true_ratio: float | None = None
    min_date: date | None = None
    max_date: date | None = None
    cardinality: int | None = None
    top_values: Sequence[str] | None = None
    weights: Sequence[float] | None = None
    avg_length: float | None = None
    max_length: int | None = None

    @property
    def missing_rate(self) -> float:
        """The fraction of generated values that should be null; 1.0 if the column contains only nulls and NaN."""
        stats = (self.min_value, self.true_ratio, self.min_date, self.top_values)
        return 1.0 if all(value is None for value in stats) else self.null_rate


Profile = Mapping[tuple[str, str], ColumnProfile]
"""Column profiles keyed by table and column name."""

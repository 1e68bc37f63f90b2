"""Scenarios: named overrides for a run's row counts, value lists and date range."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from fractions import Fraction

from standin.functions.values import DateRange
from standin.model.dictionary import SECTIONS, Dictionary
from standin.plans.sizing import TableSize, scale_row_count

DEFAULT_YEARS = 5
DAYS_FOR_ZERO_YEARS = 30


@dataclass(frozen=True)
class Scenario:
    """Overrides that take precedence over the settings, the dictionary and any learned profile.

    Attributes:
        domain: The dictionary domain to use instead of the default.
        rows: Row count overrides by table.
        factors: Row count multipliers by table, applied after ``rows``.
        lists: Value lists by table prefix and column.
        years: Lookback in years for dates and timestamps, where 0 means 30 days. None disables the override.
        last_day: End of the date range. Defaults to the run's as-of date.
    """

    name: str | None = None
    description: str = ""
    domain: str | None = None
    rows: Mapping[str, int] = field(default_factory=dict)
    factors: Mapping[str, float] = field(default_factory=dict)
    lists: Dictionary = Dictionary()
    years: float | None = None
    last_day: date | None = None

    @classmethod
    def from_document(cls, name: str, config: Mapping) -> Scenario:
        """Parse one entry of the ``scenarios`` section of a settings file."""
        date_context = config.get("date_context") or {}
        dictionary_config = {
            "domain_profile": name,
            "domains": {name: {SECTIONS["table"]: config.get("column_overrides")}},
        }
        return cls(
            name=name,
            description=config.get("description", ""),
            domain=config.get("domain"),
            rows=config.get("anchor_overrides") or {},
            factors=config.get("volume_skews") or {},
            lists=Dictionary.from_document(dictionary_config),
            years=(
                date_context.get("date_range_years", DEFAULT_YEARS)
                if date_context
                else None
            ),
            last_day=parse_optional_date(date_context.get("reference_date")),
        )

    def resize(self, sizes: Mapping[str, TableSize]) -> dict[str, TableSize]:
        """Apply the row count overrides. They do not cascade to child tables, and unknown tables are ignored."""

        def apply_overrides(table: str, size: TableSize) -> TableSize:
            row_count = self.rows.get(table, size.rows)
            if table in self.factors:
                return TableSize(
                    scale_row_count(row_count, self.factors[table]), "scenario"
                )
            return TableSize(row_count, "scenario") if table in self.rows else size

        return {table: apply_overrides(table, size) for table, size in sizes.items()}

    def period(self, as_of: date) -> DateRange | None:
        """Return the range for general date columns, or None if the scenario does not set one."""
        if self.years is None:
            return None
        end_date = self.last_day or as_of
        lookback_days = (
            math.floor(365 * Fraction(str(self.years)))
            if self.years
            else DAYS_FOR_ZERO_YEARS
        )
        return DateRange(end_date - timedelta(lookback_days), end_date)


def parse_optional_date(value: date | str | None) -> date | None:
    """Parse an ISO date setting, returning None if it is unset or ``today``."""
    return None if value in (None, "today") else date.fromisoformat(str(value))

"""Precedence of the value generation rules for a column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from standin.functions.draws import RandomStream
from standin.functions.learned import sample_from_profile
from standin.functions.sql import cast
from standin.functions.values import (
    DateRange,
    random_choice,
    generate_plain_value,
    generate_value_by_name,
    generate_value_by_type,
)
from standin.model.catalog import Column
from standin.model.dictionary import Dictionary
from standin.model.profile import Profile
from standin.model.types import TypeFamily
from standin.plans.scenario import Scenario

DEFAULT_START_DATE = date(2010, 1, 1)


@dataclass(frozen=True)
class ValueRules:
    """Configuration that determines the generated values, apart from the schema and row counts.

    Attributes:
        seed: Default seed for tables that have no entry in ``table_seeds``.
        as_of: The date treated as today during generation. Pin it to reproduce the same rows on another day.
        null_probability: Null rate for nullable columns that have no profiled null rate.
        plain: Whether to use the bulk generation rules, which ignore column names.
        combined_keys: Tables whose composite primary key enumerates all combinations of its columns,
            so it can support more rows than its narrowest counter column.
    """

    seed: int = 42
    as_of: date = field(default_factory=date.today)
    null_probability: float = 0.05
    plain: bool = False
    dictionary: Dictionary = Dictionary()
    profile: Profile = field(default_factory=dict)
    scenario: Scenario = field(default_factory=Scenario)
    table_seeds: Mapping[str, int] = field(default_factory=dict)
    combined_keys: Sequence[str] = ()

    @property
    def domain(self) -> str | None:
        """The active dictionary domain."""
        return self.scenario.domain or self.dictionary.domain

    def draws(self, table: str, row_expr: str) -> RandomStream:
        """Return the table's random stream, scoped by table name so that other tables never affect it."""
        return RandomStream(
            f"{self.table_seeds.get(table, self.seed)}:{table}", row_expr
        )

    def choices(self, table: str, column: Column) -> list[str]:
        """Return the column's value list from the scenario, falling back to the dictionary; empty if it has none."""
        return self.scenario.lists.choices(table, column) or self.dictionary.using(
            self.domain
        ).choices(table, column)

    def cell(self, table: str, column: Column, rng: RandomStream) -> str:
        """Build the SQL expression that generates a non-key column, including its nulls.

        Uses the first source with values that fit the column's type, in this order: scenario,
        learned profile, dictionary, column name, data type.
        """
        rng = rng.stream(column.name)
        column_profile = self.profile.get((table, column.name))
        value_expr = self._scenario_value(table, column, rng)
        if value_expr is None and column_profile:
            value_expr = sample_from_profile(rng, column_profile, column.type)
        if value_expr is None:
            choices = self.choices(table, column)
            value_expr = (
                random_choice(rng, choices, column.type)
                if choices
                else self._ruled_value(column, rng)
            )
        if column.nullable:
            value_expr = rng.or_null(
                value_expr,
                (
                    column_profile.missing_rate
                    if column_profile
                    else self.null_probability
                ),
            )
        return cast(value_expr, column.type.stored)

    def _scenario_value(
        self, table: str, column: Column, rng: RandomStream
    ) -> str | None:
        if choices := self.scenario.lists.choices(table, column):
            return random_choice(rng, choices, column.type)
        if self.scenario.years is not None and column.type.family in (
            TypeFamily.DATE,
            TypeFamily.TIMESTAMP,
        ):
            return self._ruled_value(column, rng)
        return None

    def _ruled_value(self, column: Column, rng: RandomStream) -> str:
        date_range = self.scenario.period(self.as_of) or DateRange(
            DEFAULT_START_DATE, self.as_of
        )
        if self.plain:
            return generate_plain_value(rng, column.type, date_range)
        return generate_value_by_name(
            rng, column, date_range
        ) or generate_value_by_type(rng, column.type, date_range)

"""Define a database as SQL expressions in which every value is a function of its row's position.

A child table recomputes its parent's key instead of looking it up, so related tables can be
generated in any order, without joins or shuffles. See Rabl et al., "A Data Generator for
Cloud-Scale Benchmarking" (TPCTC 2010). Foreign keys that share a column are the exception: no
expression keeps them consistent, so they are looked up in pools of their parents' keys.
"""

from __future__ import annotations

import copy
import hashlib
import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from standin.functions.draws import RandomStream
from standin.functions.keys import generate_sequential_key, get_key_capacity
from standin.functions.sql import cast, literal, quoted
from standin.model.catalog import Catalog, Column, ForeignKey
from standin.model.dependencies import DependencyGraph
from standin.model.families import group_overlapping_keys
from standin.model.types import TypeFamily
from standin.plans.rules import ValueRules
from standin.plans.sizing import TableSize

POSITION_COL = "_position"
"""The column that holds a generated row's 0-based position in its table."""


class ColumnExpressions(NamedTuple):
    """SQL expressions by column name, for the table's ``columns`` and the ``shared`` intermediate columns they use."""

    shared: dict[str, str]
    columns: dict[str, str]


class Blueprint:
    """A catalog with table sizes and value rules, which together determine every generated row.

    Sizes are required only for the generated tables and the tables their keys reference, directly or transitively.
    """

    def __init__(
        self,
        catalog: Catalog,
        sizes: Mapping[str, int | TableSize],
        rules: ValueRules | None = None,
    ):
        self.catalog = catalog
        self.sizes = {
            table: size if isinstance(size, TableSize) else TableSize(size, "anchor")
            for table, size in sizes.items()
        }
        self.rules = rules or ValueRules()
        self.dependencies = DependencyGraph(catalog)
        self._offered: dict[ForeignKey, int] = {}
        for table, size in self.sizes.items():
            if table not in catalog or size.rows < 0:
                raise ValueError(
                    f"cannot generate {size.rows} rows of {table}: undeclared table or negative size"
                )

    @property
    def tables(self) -> list[str]:
        """The tables that have a size, in dependency order (parents first)."""
        return [table for table in self.dependencies.order if table in self.sizes]

    def rows(self, table: str) -> int:
        """Return the table's row count, or 0 if it has no size."""
        return self.sizes[table].rows if table in self.sizes else 0

    def offering(self, pool_sizes: Mapping[ForeignKey, int]) -> Blueprint:
        """Return a copy in which these foreign keys sample from pools of the given sizes instead of generated rows."""
        updated = copy.copy(self)
        updated._offered = self._offered | dict(pool_sizes)
        return updated

    def formulas(
        self,
        table: str,
        column_names: Sequence[str] | None = None,
        existing_cols: Collection[str] = (),
    ) -> ColumnExpressions:
        """Build SQL over ``POSITION_COL`` for the named columns (default: all), passing ``existing_cols`` through.

        Raises:
            ValueError: A parent has no rows, the keys cannot be unique at this size, a type is
                nested, or a column whose key ``needs_pool`` is missing from ``existing_cols``.
        """
        table_def = self.catalog[table]
        rng = self.rules.draws(table, POSITION_COL)
        key_cols = self.catalog.key_columns(table)
        exprs = {}
        for column in (
            table_def.columns
            if column_names is None
            else map(table_def.column, column_names)
        ):
            if column.type.family is TypeFamily.NESTED:
                raise ValueError(
                    f"{table}.{column.name} has the nested type {column.type.name}, which has no rule"
                )
            if column.name in existing_cols:
                exprs[column.name] = cast(quoted(column.name), column.type.stored)
            elif column.name not in key_cols:
                exprs[column.name] = self.rules.cell(table, column, rng)
            else:
                key_expr = (
                    self._key(table, column.name, POSITION_COL)
                    if self.rows(table)
                    else "NULL"
                )
                exprs[column.name] = cast(key_expr, column.type.stored)
        return ColumnExpressions(rng.shared, exprs)

    def fingerprint(self, table: str) -> str:
        """Return a hash that changes whenever the table's definition, size or generated values change."""
        content = (
            self.catalog[table],
            self.catalog.keys_of(table),
            self.rows(table),
            self._recipe(table),
        )
        return hashlib.sha256(repr(content).encode()).hexdigest()[:24]

    def filled_keys(self, table: str) -> list[ForeignKey]:
        """Return the table's non-deferred foreign keys."""
        return [
            key
            for key in self.catalog.keys_of(table)
            if key not in self.dependencies.deferred
        ]

    def counters(self, table: str) -> list[Column]:
        """Return the key columns generated from the table's own sequence rather than inherited from a parent."""
        fk_cols = {name for key in self.catalog.keys_of(table) for name in key.columns}
        counter_cols = self.catalog.key_columns(table) - fk_cols | set(
            self._primary_counters(table)
        )
        return [
            column
            for column in self.catalog[table].columns
            if column.name in counter_cols
        ]

    def counts_combinations(self, table: str) -> bool:
        """Return whether the primary key is generated by enumerating the Cartesian product of its parts.

        This applies to detail and junction tables, whose primary key consists only of foreign keys, and to
        tables in ``combined_keys``. Otherwise, all counters increment together. Table sizes have no effect.
        """
        is_combined = table in self.rules.combined_keys or not self._primary_counters(
            table
        )
        return is_combined and bool(self.catalog[table].primary_key)

    def identifying_keys(self, table: str) -> list[ForeignKey]:
        """Return the foreign keys that identify the table's rows and so are not sampled with replacement."""
        primary_key = set(
            self.catalog[table].primary_key if self.counts_combinations(table) else ()
        )
        return [
            key
            for key in self.filled_keys(table)
            if primary_key.issuperset(key.columns)
        ]

    def unique_keys(self, table: str) -> list[tuple[str, ...]]:
        """Return the column sets that are unique across the table's rows."""
        primary_key = self.catalog[table].primary_key
        unique_cols = {column.name for column in self.counters(table)}
        referenced_keys = [
            key.parent_columns
            for key in self.catalog.foreign_keys
            if key.parent == table
        ]
        if self.counts_combinations(table):
            unique_cols.update(primary_key)
        return sorted(
            {
                tuple(sorted(unique_cols.intersection(key)))
                for key in [primary_key, *referenced_keys]
            }
            - {()}
        )

    def possible_rows(self, table: str) -> int | float:
        """Return the maximum row count the table's keys allow, or infinity if it has no keys."""
        parts = self._parts(table)
        counter_capacities = [
            get_key_capacity(column.type)
            for column in self.counters(table)
            if column.name not in parts
        ]
        return min(
            [*counter_capacities, math.prod(parts.values()) if parts else math.inf]
        )

    def families(
        self, table: str, columns: Collection[str] | None = None
    ) -> list[tuple[ForeignKey, ...]]:
        """Group the non-deferred foreign keys by shared columns, optionally keeping only groups that ``columns`` depend on.

        Each group starts with an identifying key, or else the key with the most columns. Ties are broken by name.
        """
        identifying_keys = self.identifying_keys(table)
        keys = sorted(
            self.filled_keys(table),
            key=lambda key: (key not in identifying_keys, -len(key.columns)),
        )
        key_groups = group_overlapping_keys(keys)
        requested_cols = set(
            self.catalog[table].schema.names if columns is None else columns
        )
        leading_keys = {
            group[0]
            for group in key_groups
            if any(requested_cols.intersection(key.columns) for key in group)
        }
        if leading_keys.intersection(identifying_keys) or requested_cols.intersection(
            self.catalog[table].primary_key
        ):
            leading_keys.update(identifying_keys)
        return [group for group in key_groups if group[0] in leading_keys]

    def needs_pool(self, key: ForeignKey, visited: tuple[ForeignKey, ...] = ()) -> bool:
        """Return whether the key needs a pool lookup: it overlaps another foreign key, or inherits from one that does."""

        def find_overlapping_keys(
            table: str, columns: Sequence[str]
        ) -> list[ForeignKey]:
            other_keys = (
                other
                for other in self.filled_keys(table)
                if other != key and other not in visited
            )
            return [
                other
                for other in other_keys
                if set(columns).intersection(other.columns)
            ]

        upstream_keys = find_overlapping_keys(key.parent, key.parent_columns)
        return bool(find_overlapping_keys(key.table, key.columns)) or any(
            self.needs_pool(other, (*visited, key)) for other in upstream_keys
        )

    def key_draws(self, key: ForeignKey, position: str) -> RandomStream:
        """Return the key's random stream, shared so that all columns of a composite key come from the same parent row."""
        return self.rules.draws(key.table, position).stream(",".join(key.columns))

    def parent_position(self, key: ForeignKey, position: str) -> str:
        """Build SQL for the position of the parent row or pooled key that the row at ``position`` references."""
        if key in self._radices(key.table):
            return self._digit(key.table, key, position)
        return self.key_draws(key, position).below(self._choices(key))

    def _choices(self, key: ForeignKey) -> int:
        return self._offered.get(key, self.rows(key.parent))

    def _primary_counters(self, table: str) -> list[str]:
        fk_cols = {name for key in self.filled_keys(table) for name in key.columns}
        return [name for name in self.catalog[table].primary_key if name not in fk_cols]

    def _recipe(
        self,
        table: str,
        column_names: Sequence[str] | None = None,
        visited: tuple[ForeignKey, ...] = (),
    ) -> object:
        """Return everything the columns' values depend on: their expressions and, recursively, pooled keys' parents."""
        pooled_keys = [
            key
            for group in self.families(table, column_names)
            for key in group
            if self.needs_pool(key)
        ]
        exprs = self.formulas(
            table, column_names, {name for key in pooled_keys for name in key.columns}
        )
        parent_inputs = {}
        for key in pooled_keys:
            if key not in visited and self.rows(key.parent):
                parent_spec = self._recipe(
                    key.parent, key.parent_columns, (*visited, key)
                )
                parent_inputs[key] = (
                    self.key_draws(key, POSITION_COL),
                    self.rows(key.parent),
                    parent_spec,
                )
        return (exprs, parent_inputs) if pooled_keys else exprs

    def _key(
        self, table: str, name: str, position: str, visited: tuple[ForeignKey, ...] = ()
    ) -> str:
        """Build SQL for a key column at ``position``, following foreign keys up to the table that generates it."""
        column = self.catalog[table].column(name)
        if keys := [key for key in self.filled_keys(table) if name in key.columns]:
            key, *other_keys = keys
            if other_keys:
                raise ValueError(
                    f"{table}.{name} is in several foreign keys, so no formula gives it"
                )
            if key in visited:
                raise ValueError(
                    f"{table}.{name} takes its value from itself through foreign keys"
                )
            if not self.rows(key.parent):
                raise ValueError(
                    f"{key.name}: {table} needs rows in its parent {key.parent}, which has none"
                )
            parent_column = key.parent_columns[key.columns.index(name)]
            return self._key(
                key.parent,
                parent_column,
                self.parent_position(key, position),
                (*visited, key),
            )
        if column.nullable and any(
            name in key.columns for key in self.catalog.keys_of(table)
        ):
            return "NULL"

        radices = self._radices(table)
        cardinality = min(self.rows(table), radices.get(name, self.rows(table)))
        if cardinality > get_key_capacity(column.type):
            raise ValueError(
                f"{table} cannot have {cardinality} rows: {name}, a {column.type.name}, has "
                f"{get_key_capacity(column.type)} possible keys. Widen it, or list the table in combined_keys"
            )
        key_position = (
            self._digit(table, name, position) if name in radices else position
        )
        rng = self.rules.draws(table, key_position).stream(name)
        return generate_sequential_key(
            rng, table, column.type, cardinality, self.rules.plain
        )

    def _parts(self, table: str) -> dict[ForeignKey | str, int]:
        """Return the cardinality of each primary key part, or an empty dict unless ``counts_combinations`` is true."""
        if not self.counts_combinations(table):
            return {}
        capacities = {
            name: get_key_capacity(self.catalog[table].column(name).type)
            for name in self._primary_counters(table)
        }
        return {
            key: self._choices(key) for key in self.identifying_keys(table)
        } | capacities

    def _radices(self, table: str) -> dict[ForeignKey | str, int]:
        """Return ``_parts`` after validating that there are enough key combinations for every row."""
        radices = self._parts(table)
        combinations = math.prod(radices.values())
        if self.counts_combinations(table) and combinations < self.rows(table):
            raise ValueError(
                f"{table} cannot have {self.rows(table)} rows: it has {combinations} possible keys"
            )
        return radices

    def _digit(self, table: str, part: ForeignKey | str, position: str) -> str:
        """Build SQL for one digit of ``position`` in the mixed-radix system defined by the key's parts.

        Each foreign key digit after the first is rotated by a hash of the preceding digits. This keeps
        combinations unique while spreading a sparse junction table over all rows of every parent.
        """
        radices = self._radices(table)
        preceding_radices = list(radices.values())[: list(radices).index(part)]
        radix = min(radices[part], 2**62)
        if not preceding_radices:
            return f"({position} % {literal(radix)})"
        stride = literal(min(math.prod(preceding_radices), self.rows(table)))
        digit = f"({position} div {stride})"
        if isinstance(part, ForeignKey):
            offset_rng = self.key_draws(part, f"({position} % {stride})")
            digit = f"({digit} + {offset_rng.below(radix)})"
        return f"({digit} % {literal(radix)})"

"""Sample foreign keys that share columns, such as a company code, while preserving referential integrity.

Foreign keys linked by shared columns form a *key group*. The leading key is sampled uniformly. Each
dependent key is sampled uniformly from the parent keys that match the columns populated so far. Keys
with no match for a later key are filtered out up front, so sampling never needs a retry.

A dependent key's pool is sorted by the shared columns, so matching keys form a contiguous ordinal range.
The preceding key's pool stores that range's start and length. Each sample is therefore a single lookup
by ordinal, and no step collects all keys of one company in one place.

When dependent keys are part of the primary key, as in a junction table, the group indexes the valid
combinations without materializing them. Dependent keys that add the same columns form a cycle, and
``resolve_cycle`` narrows their ranges to mutually consistent keys before they are sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.draws import RandomStream
from standin.functions.sql import (
    format_column_list,
    binary_search_floor,
    long_array_literal,
    quoted,
)
from standin.model.catalog import ForeignKey
from standin.model.families import find_dependent_keys, find_key_cycles
from standin.operators.joins import lookup_join
from standin.operators.pools import ORDINAL_COL, KeyPool, distinct_complete_keys
from standin.operators.rings import (
    CycleMember,
    filter_solvable_keys,
    resolve_cycle,
    solutions_column_name,
)
from standin.plans.blueprint import Blueprint
from standin.session import checkpoint_with_metrics

Parent = KeyPool | DataFrame
"""A parent table's keys: a pool, or a DataFrame of only its key columns, converted to a pool on demand."""

_WEIGHT_COL = "_combinations"


class NoUsableKeyError(ValueError):
    """Raised when a parent table has no key that a child row could reference."""


@dataclass(frozen=True, eq=False)
class KeyGroup:
    """A foreign key, the pool of its valid values, and the dependent keys sampled conditionally on it.

    Attributes:
        columns: The pool's columns: the key columns and the ordinal range of each dependent key.
        weights: Sorted ``(weight, key count)`` pairs, set if some dependent keys are enumerated (``counted``)
            rather than sampled. A key's weight, the pool's first column, is its number of combinations with them.
    """

    key: ForeignKey
    pool: KeyPool
    columns: tuple[str, ...]
    drawn: tuple[KeyGroup, ...] = ()
    counted: tuple[KeyGroup, ...] = ()
    weights: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(
        cls,
        parents: Mapping[ForeignKey, Parent],
        identifying_keys: Collection[ForeignKey] = (),
    ) -> KeyGroup:
        """Build a key group from one or more foreign keys. The first one is the leading key.

        Args:
            identifying_keys: The foreign keys that together uniquely identify a row of the table.

        Raises:
            NoUsableKeyError: A parent has no non-null key, or the parents have no common value in their shared columns.
            ValueError: ``find_dependent_keys`` finds no order, or identifying keys share columns in a chain or a cycle.
        """
        leading_key = next(iter(parents))
        dependents = find_dependent_keys(list(parents))
        enumerated_keys = [
            key for key in parents if key in identifying_keys and key != leading_key
        ]
        if not set(dependents[leading_key]).issuperset(enumerated_keys):
            raise ValueError(
                f"the foreign keys within the primary key of {leading_key.table} must all follow {leading_key.name}"
            )
        if any(
            key in enumerated_keys
            for cycle in find_key_cycles(dependents[leading_key], leading_key)
            for key in cycle
        ):
            raise ValueError(
                f"the foreign keys within the primary key of {leading_key.table} cannot be sides of a ring"
            )
        return _prepare_key_group(leading_key, (), dependents, parents, enumerated_keys)

    @property
    def size(self) -> int:
        """The number of valid leading keys, or of their combinations with the enumerated keys, if any."""
        return (
            sum(weight * key_count for weight, key_count in self.weights)
            if self.counted
            else self.pool.size
        )

    @property
    def is_small(self) -> bool:
        """Whether the group has no cycles and all its pools are broadcast, so rows are not shuffled."""
        is_shuffle_free = self.pool.is_small and not _build_cycles(self.key, self.drawn)
        return is_shuffle_free and all(
            dependent.is_small for dependent in self.drawn + self.counted
        )

    @property
    def keys(self) -> DataFrame:
        """The valid keys with their ``ORDINAL_COL``, using the child table's column names."""
        return self.pool.keys.toDF(ORDINAL_COL, *self.columns).select(
            ORDINAL_COL, *map(quoted, self.key.columns)
        )

    def at(
        self,
        df: DataFrame,
        index_expr: str,
        get_rng: Callable[[ForeignKey], RandomStream],
        leads: bool = True,
    ) -> DataFrame:
        """Add the keys at ``index_expr``, a SQL index below ``size``, and sample matching values for the other keys."""
        if self.counted:
            df = self._unfolded(df, index_expr)
            index_expr = "_leader"
        # Skip the lookup if all columns are already populated: such a key only acts as a filter.
        if not set(df.columns).issuperset(self.columns):
            df = self.pool.at(
                df, index_expr, self.columns, skewed=bool(self.counted) or not leads
            )
        for members in _build_cycles(self.key, self.drawn):
            leading_keys_df = self.pool.keys.toDF(ORDINAL_COL, *self.columns)
            df = resolve_cycle(
                df, members, get_rng(self.key).stream(members[0].start), leading_keys_df
            )
        combination_expr = "_combination"
        for dependent in self.counted + self.drawn:
            start, length = map(quoted, _range_column_names(dependent.key))
            offset_expr = (
                f"{combination_expr} % {length}"
                if dependent in self.counted
                else get_rng(dependent.key).below(length)
            )
            df = dependent.at(df, f"{start} + {offset_expr}", get_rng, leads=False)
            combination_expr = f"{combination_expr} div {length}"
        temp_columns = [name for name in self.columns if name not in self.key.columns]
        return df.drop(
            *temp_columns, *(("_leader", "_combination") if self.counted else ())
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose leading and enumerated keys form a valid combination."""
        for group in (self, *self.counted):
            df = (
                lookup_join(df, group.keys, group.key.columns, group.pool.size)
                .dropna(subset=ORDINAL_COL)
                .drop(ORDINAL_COL)
            )
        return df

    def _unfolded(self, df: DataFrame, index_expr: str) -> DataFrame:
        """Decode an index into a ``_leader`` ordinal and a ``_combination``. Keys of equal weight are contiguous."""
        index_offsets = list(
            accumulate(
                (weight * key_count for weight, key_count in self.weights[:-1]),
                initial=0,
            )
        )
        ordinal_offsets = long_array_literal(
            accumulate((key_count for _, key_count in self.weights), initial=0)
        )
        weight = f"{long_array_literal(weight for weight, _ in self.weights)}[_class]"
        offset_expr = f"({index_expr} - {long_array_literal(index_offsets)}[_class])"
        classified_df = df.selectExpr(
            "*", f"{binary_search_floor(index_offsets, index_expr)} AS _class"
        )
        decoded_exprs = (
            f"{ordinal_offsets}[_class] + {offset_expr} div {weight} AS _leader",
            f"{offset_expr} % {weight} AS _combination",
        )
        return classified_df.selectExpr("*", *decoded_exprs).drop("_class")


def get_pool_sizes(groups: Collection[KeyGroup]) -> dict[ForeignKey, int]:
    """Return pool sizes for ``Blueprint.offering``. Enumerated keys get 1, as the leading key's size includes them."""
    dependent_sizes = {
        dependent.key: 1 for group in groups for dependent in group.counted
    }
    return dependent_sizes | {group.key: group.size for group in groups}


class KeyGroupCache:
    """Thread-safe cache that builds each key group once and shares it across tables."""

    def __init__(
        self, blueprint: Blueprint, get_parent: Callable[[ForeignKey], Parent]
    ):
        self._blueprint = blueprint
        self._parent_of = get_parent
        self._lock = RLock()
        self._ready: dict[tuple[ForeignKey, ...], KeyGroup] = {}
        self._begun: set[tuple[ForeignKey, ...]] = set()

    def __getitem__(self, keys: tuple[ForeignKey, ...]) -> KeyGroup:
        with self._lock:
            if keys in self._begun:
                raise ValueError(
                    f"{keys[0].name} takes its value from itself through foreign keys"
                )
            if keys not in self._ready:
                self._begun.add(keys)
                try:
                    parents = {key: self._parent_of(key) for key in keys}
                    self._ready[keys] = KeyGroup.of(
                        parents, self._blueprint.identifying_keys(keys[0].table)
                    )
                finally:
                    self._begun.remove(keys)
            return self._ready[keys]


def _range_column_names(key: ForeignKey) -> tuple[str, str]:
    return f"_start_{key.name}", f"_length_{key.name}"


def _build_cycle_member(leading_key: ForeignKey, dependent: KeyGroup) -> CycleMember:
    added_columns = sorted(set(dependent.key.columns).difference(leading_key.columns))
    return CycleMember(
        dependent.pool,
        dependent.keys,
        *_range_column_names(dependent.key),
        added_columns,
    )


def _build_cycles(
    leading_key: ForeignKey, dependents: Sequence[KeyGroup]
) -> list[list[CycleMember]]:
    groups_by_key = {group.key: group for group in dependents}
    return [
        [_build_cycle_member(leading_key, groups_by_key[key]) for key in cycle]
        for cycle in find_key_cycles(list(groups_by_key), leading_key)
    ]


def _prepare_key_group(
    key: ForeignKey,
    populated_columns: Sequence[str],
    dependents: Mapping[ForeignKey, Sequence[ForeignKey]],
    parents: Mapping[ForeignKey, Parent],
    enumerated_keys: Collection[ForeignKey] = (),
) -> KeyGroup:
    """Recursively build the subgroup rooted at ``key``, for rows that already have ``populated_columns``."""
    parent, subgroups = parents[key], []
    if (
        isinstance(parent, KeyPool)
        and parent.size
        and not populated_columns
        and not dependents[key]
    ):
        return KeyGroup(key, parent, key.columns)

    valid_df = (
        parent.keys.drop(ORDINAL_COL)
        if isinstance(parent, KeyPool)
        else distinct_complete_keys(parent)
    ).toDF(*key.columns)
    columns = [
        *populated_columns,
        *(name for name in key.columns if name not in populated_columns),
    ]
    for dependent in dependents[key]:
        shared_columns = [name for name in dependent.columns if name in key.columns]
        group, (start, length) = _prepare_key_group(
            dependent, shared_columns, dependents, parents
        ), _range_column_names(dependent)
        ranges = group.pool.keys.toDF(ORDINAL_COL, *group.columns).groupBy(
            *map(quoted, shared_columns)
        )
        ranges = ranges.agg(F.min(ORDINAL_COL).alias(start), F.count("*").alias(length))
        if any(dependent in cycle for cycle in find_key_cycles(dependents[key], key)):
            ranges = _build_cycle_member(key, group).with_values(ranges, shared_columns)
            valid_df = (
                valid_df
                if group.pool.is_small
                else checkpoint_with_metrics(valid_df)[0]
            )
        ranges, metrics = checkpoint_with_metrics(ranges, rows=F.count("*"))
        valid_df = lookup_join(
            valid_df, ranges, shared_columns, metrics["rows"]
        ).filter(f"{quoted(start)} IS NOT NULL")
        subgroups.append(group)
        columns += [start, length]
    for members in _build_cycles(key, subgroups):
        valid_df = filter_solvable_keys(
            valid_df, members, RandomStream(key.name, format_column_list(key.columns))
        )
        columns.append(solutions_column_name(members))
    if enumerated_keys:
        valid_df = valid_df.withColumn(
            _WEIGHT_COL,
            F.expr(
                " * ".join(
                    quoted(_range_column_names(other)[1]) for other in enumerated_keys
                )
            ),
        )
        columns.insert(0, _WEIGHT_COL)

    pool = KeyPool.ranking(valid_df.select(*map(quoted, columns)))
    if not pool.size:
        other_parents = " and ".join(dependent.parent for dependent in dependents[key])
        raise NoUsableKeyError(
            f"{key.name}: {key.parent} has no complete key{other_parents and f' that agrees with {other_parents}'}"
        )
    # Ranges covering n keys in total have at most sqrt(2 n) distinct lengths, so there are few weights to collect.
    weights = (
        pool.keys.toDF(ORDINAL_COL, *columns).groupBy(_WEIGHT_COL).count().collect()
        if enumerated_keys
        else []
    )
    sampled, enumerated = (
        tuple(
            group
            for group in subgroups
            if (group.key in enumerated_keys) == is_enumerated
        )
        for is_enumerated in (False, True)
    )
    return KeyGroup(
        key,
        pool,
        tuple(columns),
        sampled,
        enumerated,
        tuple(sorted(map(tuple, weights))),
    )

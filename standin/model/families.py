"""Group a table's overlapping foreign keys and determine their sampling order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from standin.model.catalog import ForeignKey


def group_overlapping_keys(keys: Sequence[ForeignKey]) -> list[tuple[ForeignKey, ...]]:
    """Group keys that share columns, directly or transitively. Groups and their members keep the input order."""
    groups: list[set[ForeignKey]] = []
    for key in keys:
        overlapping = [
            group
            for group in groups
            if any(set(key.columns) & set(other.columns) for other in group)
        ]
        groups = [group for group in groups if group not in overlapping] + [
            {key}.union(*overlapping)
        ]
    sorted_groups = (tuple(sorted(group, key=keys.index)) for group in groups)
    return sorted(sorted_groups, key=lambda group: keys.index(group[0]))


def find_dependent_keys(
    key_group: Sequence[ForeignKey],
) -> dict[ForeignKey, list[ForeignKey]]:
    """Map each key to the keys that are sampled conditionally on it. The first key is the root.

    A key depends on an earlier key, its *leader*, that contains every column it shares with earlier keys.
    Always picking the key with the most shared columns next finds such an order if one exists (maximum
    cardinality search; Tarjan and Yannakakis, 1984). None exists for a cycle such as (a, b), (b, c) and
    (c, a). In that case the last two keys both depend on the first.

    Raises:
        ValueError: If a cycle spans four or more keys, or its later keys add different columns.
    """
    dependents: dict[ForeignKey, list[ForeignKey]] = {key_group[0]: []}
    while len(dependents) < len(key_group):
        covered_columns = {name for key in dependents for name in key.columns}
        shared_columns = {
            key: covered_columns.intersection(key.columns)
            for key in key_group
            if key not in dependents
        }
        key = max(shared_columns, key=lambda candidate: len(shared_columns[candidate]))
        leader = next(
            (
                other
                for other in dependents
                if shared_columns[key].issubset(other.columns)
            ),
            None,
        )
        dependents[leader or _assign_cycle_leader(key, dependents)].append(key)
        dependents[key] = []
    return dependents


def find_key_cycles(
    dependents: Sequence[ForeignKey], leader: ForeignKey
) -> list[list[ForeignKey]]:
    """Return the groups of dependent keys that add the same columns to ``leader`` and must be sampled jointly."""
    keys_by_added_columns: dict[frozenset[str], list[ForeignKey]] = {}
    for key in dependents:
        keys_by_added_columns.setdefault(_added(key, leader), []).append(key)
    return [
        keys
        for columns, keys in keys_by_added_columns.items()
        if columns and len(keys) > 1
    ]


def _added(key: ForeignKey, leader: ForeignKey) -> frozenset[str]:
    return frozenset(key.columns).difference(leader.columns)


def _assign_cycle_leader(
    key: ForeignKey, dependents: dict[ForeignKey, list[ForeignKey]]
) -> ForeignKey:
    """Return the earlier key to which ``key`` and a sibling add the same columns, and move the sibling under it."""
    for leader, sibling in combinations(dependents, 2):
        old_leader = next(other for other in dependents if sibling in dependents[other])
        can_move = leader == old_leader or not any(
            sibling in cycle
            for cycle in find_key_cycles(dependents[old_leader], old_leader)
        )
        if can_move and _added(key, leader) == _added(sibling, leader) == _added(
            sibling, old_leader
        ):
            dependents[old_leader].remove(sibling)
            dependents[leader].append(sibling)
            return leader
    raise ValueError(
        f"the foreign keys of {key.table} share columns in a ring that cannot be drawn, at {key.name}"
    )

"""Topological ordering of tables after breaking foreign key cycles."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from standin.model.catalog import Catalog, ForeignKey


class DependencyGraph:
    """Table dependency graph that determines a catalog's load order.

    In each foreign key cycle, including self-references, the nullable key that sorts first by name
    is *deferred*: it is generated as null and can be backfilled later. If a cycle has no nullable
    key, all its keys are generated and the first is only excluded from the ordering.

    Attributes:
        deferred: The deferred foreign keys.
        levels: The depth of each table: 0 for a root, otherwise its deepest parent's level plus one.
        order: All tables, sorted by level and then by name.
    """

    def __init__(self, catalog: Catalog):
        def is_required(key: ForeignKey) -> bool:
            return not any(
                catalog[key.table].column(name).nullable for name in key.columns
            )

        self._links = {
            table: [key for key in catalog.keys_of(table) if key.parent in catalog]
            for table in catalog
        }
        self.deferred: set[ForeignKey] = set()
        for key in sorted(catalog.foreign_keys, key=is_required):
            if key.parent in catalog and key.table in _find_ancestors(
                key.parent, self._links
            ):
                self._links[key.table].remove(key)
                if not is_required(key):
                    self.deferred.add(key)

        parents = {
            table: {key.parent for key in keys} for table, keys in self._links.items()
        }
        self.levels: dict[str, int] = {}
        for table in TopologicalSorter(parents).static_order():
            self.levels[table] = max(
                (self.levels[parent] + 1 for parent in parents[table]), default=0
            )
        self.order = sorted(catalog, key=lambda table: (self.levels[table], table))

    def parents(self, table: str) -> list[str]:
        """Return the parent of each of the table's foreign keys used for ordering, sorted by constraint name."""
        return [key.parent for key in self._links[table]]

    def first_parent(self, table: str) -> str | None:
        """Return the parent used to size and seed the table, or None for a root table."""
        return next(iter(self.parents(table)), None)


def _find_ancestors(
    table: str, keys_by_table: Mapping[str, list[ForeignKey]]
) -> set[str]:
    """Return the table and all tables reachable through its foreign keys."""
    visited, frontier = {table}, {table}
    while frontier:
        frontier = {
            key.parent for child in frontier for key in keys_by_table[child]
        } - visited
        visited |= frontier
    return visited

"""Compute row counts for every table in a schema, from settings or from a live database."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from graphlib import TopologicalSorter

from standin.model.catalog import Catalog
from standin.model.dependencies import DependencyGraph

DEFAULT_ROOT_ROWS = 50
DEFAULT_RATIO = 3
DEFAULT_NAME_RATIO = 5

# Child rows per parent row, keyed by a substring of the child table's name. The first matching entry is used.
NAME_RATIOS = {
    "_detail": 1,
    "_history": 3,
    "_audit": 2,
    "_log": 5,
    "stmt_entry": 20,
    "transaction": 15,
    "atm_txn": 10,
    "activity": 8,
    "entry": 10,
    "arrangement": 3,
    "account": 3,
    "collateral": 1,
    "contract": 2,
    "charge": 4,
    "payment": 5,
    "customer": 50,
    "client": 50,
    "currency": 10,
    "country": 20,
    "sector": 8,
    "industry": 10,
    "category": 6,
    "product": 8,
}


@dataclass(frozen=True)
class Ratio:
    """The number of rows to generate per row of the ``parent`` table."""

    parent: str
    ratio: float = DEFAULT_NAME_RATIO


@dataclass(frozen=True)
class TableSize:
    """A table's row count and the rule that produced it.

    ``source`` is ``anchor``, ``ratio``, ``default``, ``live``, ``name_rule``, ``one_to_one`` or ``scenario``.
    """

    rows: int
    source: str
    ratio: float | None = None


def scale_row_count(row_count: int, factor: float) -> int:
    """Multiply by the exact decimal value of ``factor`` and round down, to at least 1 unless ``row_count`` is 0."""
    return max(1, math.floor(row_count * Fraction(str(factor)))) if row_count else 0


def ratio_by_name(table: str) -> int:
    """Estimate the number of rows per parent row from the table's name."""
    return next(
        (ratio for keyword, ratio in NAME_RATIOS.items() if keyword in table.lower()),
        DEFAULT_NAME_RATIO,
    )


def live_ratio(
    live_row_counts: Mapping[str, int], table: str, parent: str
) -> int | None:
    """Return the observed rows per parent row, rounded down to at least 1, or None if either table has no rows."""
    if live_row_counts.get(table) and live_row_counts.get(parent):
        return max(1, live_row_counts[table] // live_row_counts[parent])
    return None


def configured_sizes(
    catalog: Catalog, anchors: Mapping[str, int], ratios: Mapping[str, Ratio]
) -> dict[str, TableSize]:
    """Size tables from settings. Root tables default to the smallest anchor, child tables to three rows per parent."""
    root_size = TableSize(min(anchors.values(), default=DEFAULT_ROOT_ROWS), "default")
    return _sizes(
        catalog,
        anchors,
        ratios,
        lambda table: root_size,
        lambda table, parent: (DEFAULT_RATIO, "default"),
    )


def inferred_sizes(
    catalog: Catalog,
    live_row_counts: Mapping[str, int],
    anchors: Mapping[str, int],
    ratios: Mapping[str, Ratio],
) -> dict[str, TableSize]:
    """Size tables, inferring unconfigured ones from live row counts and fan-out, or else from table names."""

    def get_root_size(table: str) -> TableSize:
        return (
            TableSize(live_row_counts[table], "live")
            if live_row_counts.get(table)
            else TableSize(DEFAULT_ROOT_ROWS, "default")
        )

    def get_child_ratio(table: str, parent: str) -> tuple[int, str]:
        observed_ratio = live_ratio(live_row_counts, table, parent)
        return (
            (observed_ratio, "live")
            if observed_ratio
            else (ratio_by_name(table), "name_rule")
        )

    return _sizes(catalog, anchors, ratios, get_root_size, get_child_ratio)


def _sizes(
    catalog: Catalog,
    anchors: Mapping[str, int],
    ratios: Mapping[str, Ratio],
    get_root_size: Callable[[str], TableSize],
    get_child_ratio: Callable[[str, str], tuple[float, str]],
) -> dict[str, TableSize]:
    """Resolve each table's size from its anchor, else its configured ratio, else the root or child fallback.

    A one-to-one table that uses the fallback always gets a ratio of 1 to the parent whose key it
    shares. Sizes are never capped here: the blueprint rejects any size that exceeds the capacity
    of the table's key.
    """
    unknown_tables = {
        *anchors,
        *ratios,
        *(ratio.parent for ratio in ratios.values()),
    } - set(catalog)
    if unknown_tables:
        raise ValueError(
            f"the size settings name undeclared tables: {', '.join(sorted(unknown_tables))}"
        )
    dependencies = DependencyGraph(catalog)
    sizing_parents = {table: dependencies.parents(table) for table in catalog}
    sizing_parents |= {table: [ratio.parent] for table, ratio in ratios.items()} | {
        table: [] for table in anchors
    }

    sizes: dict[str, TableSize] = {}
    for table in TopologicalSorter(sizing_parents).static_order():
        if table in anchors:
            sizes[table] = TableSize(anchors[table], "anchor")
        elif not sizing_parents[table]:
            sizes[table] = get_root_size(table)
        else:
            parent = sizing_parents[table][0]
            ratio, source = (
                (ratios[table].ratio, "ratio")
                if table in ratios
                else get_child_ratio(table, parent)
            )
            one_to_one_parent = _find_one_to_one_parent(catalog, table)
            if (
                table not in ratios
                and one_to_one_parent in sizing_parents[table]
                and (parent, ratio) != (one_to_one_parent, 1)
            ):
                parent, ratio, source = one_to_one_parent, 1, "one_to_one"
            sizes[table] = TableSize(
                scale_row_count(sizes[parent].rows, ratio), source, ratio
            )
    return {table: sizes[table] for table in dependencies.order}


def _find_one_to_one_parent(catalog: Catalog, table: str) -> str | None:
    """Return the parent referenced by a foreign key that is also the table's entire primary key, if any."""
    primary_key = set(catalog[table].primary_key)
    return next(
        (fk.parent for fk in catalog.keys_of(table) if set(fk.columns) == primary_key),
        None,
    )

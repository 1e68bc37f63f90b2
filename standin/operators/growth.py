"""Generate rows to append to the tables of a populated database.

Like any generated row, a new row is a function of its position. Growing a table therefore means
choosing positions whose keys do not exist yet:

- Counters continue from the maximum existing value.
- Otherwise positions are scanned in order, skipping those whose keys already exist. This covers
  one-to-one and junction tables, whose positions map to a keyed permutation of their parents' keys or
  key pairs; keys whose counter cannot be recovered, like UUIDs; and counters that would overflow.

A parent's pool holds its existing keys followed by its new ones. New keys are indexed by position and
computed from expressions, so no table has to wait for another to be written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.keys import extract_key_counter
from standin.functions.sql import literal, quoted
from standin.model.catalog import Catalog
from standin.operators.cells import Tables, get_session
from standin.operators.families import KeyGroupCache, NoUsableKeyError, get_pool_sizes
from standin.operators.generate import (
    generate_positions,
    choose_num_partitions,
    with_generated_columns,
    with_foreign_keys,
)
from standin.operators.membership import flag_existing_keys
from standin.operators.numbering import add_row_numbers
from standin.operators.pools import KeyPool, distinct_complete_keys
from standin.plans.blueprint import POSITION_COL, Blueprint
from standin.plans.rules import ValueRules
from standin.session import run_concurrently, materialize

_NEW_ROW_COL = "_new_row"


class _TableExtent(NamedTuple):
    """An existing table's row count and the position after its maximum counter (None if not derivable from its keys)."""

    rows: int
    end: int | None


class _NewRowPositions(NamedTuple):
    """Each new row's ``POSITION_COL`` and zero-based ``_NEW_ROW_COL``, with a blueprint that covers those positions."""

    rows: DataFrame
    blueprint: Blueprint


class Growth:
    """A plan for appending the given number of ``rows`` to each table. The new rows do not depend on partitioning.

    New primary keys are non-null, unique and distinct from existing ones. Foreign keys are sampled as whole tuples,
    uniformly from the parent's distinct non-null keys, both existing and new; deferred foreign keys are null.
    Existing rows may violate any constraint. Only their key columns are read, and each parent's pool is built once.

    Args:
        existing_tables: The current rows of the target tables and their parents.
        get_pool: Returns the pool of a parent's existing keys, given a table and columns. Built here by default.
    """

    def __init__(
        self,
        existing_tables: Tables,
        catalog: Catalog,
        rows: Mapping[str, int],
        rules: ValueRules | None = None,
        get_pool: Callable[[str, Sequence[str]], KeyPool] | None = None,
    ):
        self._spark = get_session(existing_tables)
        self._stored = existing_tables
        self._added = Blueprint(
            catalog, {table: count for table, count in rows.items() if count}, rules
        )
        self._places, get_combined_pool = cache(self._find_places), cache(
            self._whole_pool
        )
        self._families = KeyGroupCache(
            self._added, lambda key: get_combined_pool(key.parent, key.parent_columns)
        )

        parents = {
            (key.parent, key.parent_columns)
            for table in self.tables
            for key in self._added.filled_keys(table)
        }
        if missing := {*self.tables, *(table for table, _ in parents)} - set(
            existing_tables
        ):
            raise ValueError(
                f"the stored rows of {', '.join(sorted(missing))} are needed"
            )
        read_jobs = {
            parent: partial(get_pool or self._stored_pool, *parent)
            for parent in parents
        }
        read_jobs |= {table: partial(self._extent, table) for table in self.tables}
        results = dict(
            zip(read_jobs, run_concurrently(self._spark, read_jobs.values()))
        )
        self._stored_pools = {parent: results[parent] for parent in parents}
        self._extents = {table: results[table] for table in self.tables}

    @property
    def tables(self) -> list[str]:
        """The tables that receive new rows, parents first."""
        return self._added.tables

    def new_rows(self, table: str) -> DataFrame:
        """Return the rows to append to one of the ``tables``.

        Raises:
            ValueError: A parent has no non-null key, or the table has fewer unused keys than requested rows.
        """
        return self._cells(self._places(table), table)

    def all_new_rows(self) -> dict[str, DataFrame]:
        """Return ``new_rows`` for all ``tables``, in order. Tables at the same dependency level are planned concurrently."""
        new_dfs = []
        for _, tables in groupby(self.tables, self._added.dependencies.levels.get):
            new_dfs += run_concurrently(
                self._spark, (partial(self.new_rows, table) for table in tables)
            )
        return dict(zip(self.tables, new_dfs))

    def _columns(self, table: str, columns: Sequence[str]) -> DataFrame:
        return self._stored[table].select(*map(quoted, columns))

    def _stored_pool(self, table: str, columns: Sequence[str]) -> KeyPool:
        return KeyPool.ranking(distinct_complete_keys(self._columns(table, columns)))

    def _whole_pool(self, table: str, columns: Sequence[str]) -> KeyPool:
        existing_pool = self._stored_pools[table, columns]
        if table not in self.tables:
            return existing_pool
        new_keys_df = self._cells(self._places(table), table, columns, _NEW_ROW_COL)
        return existing_pool.extended(
            KeyPool.indexed(new_keys_df, self._added.rows(table))
        )

    def _extent(self, table: str) -> _TableExtent:
        plain = self._added.rules.plain
        counter_exprs = [
            extract_key_counter(quoted(column.name), table, column.type, plain)
            for column in self._added.counters(table)
        ]
        rows, *max_counters = (
            self._stored[table]
            .selectExpr("count(*)", *(f"max({c})" for c in counter_exprs if c))
            .first()
        )
        if rows and (not all(counter_exprs) or self._added.counts_combinations(table)):
            return _TableExtent(rows, None)
        return _TableExtent(
            rows,
            max(
                (counter for counter in max_counters if counter is not None),
                default=rows,
            ),
        )

    def _reaching(self, table: str, stop: int) -> Blueprint:
        """Return a blueprint that covers the table's positions up to ``stop``."""
        identifying_keys = self._added.identifying_keys(table)
        groups = [
            self._families[keys]
            for keys in self._added.families(table)
            if keys[0] in identifying_keys
        ]
        blueprint = Blueprint(self._added.catalog, {table: stop}, self._added.rules)
        return blueprint.offering(get_pool_sizes(groups))

    def _cells(
        self,
        positions: _NewRowPositions,
        table: str,
        columns: Sequence[str] | None = None,
        *passthrough_columns: str,
    ) -> DataFrame:
        groups = [self._families[keys] for keys in self._added.families(table, columns)]
        blueprint = positions.blueprint.offering(get_pool_sizes(groups))
        keyed_df = with_foreign_keys(positions.rows, blueprint, table, groups)
        return with_generated_columns(
            keyed_df,
            blueprint,
            table,
            columns,
            dict(zip(passthrough_columns, passthrough_columns)),
        )

    def _find_places(self, table: str) -> _NewRowPositions:
        count = self._added.rows(table)
        start = self._extents[table].end
        capacity = self._reaching(table, 0).possible_rows(table)
        num_partitions = choose_num_partitions(
            self._spark, count * len(self._added.catalog[table].columns)
        )
        if start is None or max(start, 0) + count > capacity:
            unused_positions = self._unused_places(table, count, capacity)
            return unused_positions._replace(
                rows=unused_positions.rows.repartition(num_partitions, POSITION_COL)
            )
        rows = generate_positions(self._spark, start, start + count, num_partitions)
        rows = rows.selectExpr(
            "*", f"{POSITION_COL} - {literal(start)} AS {_NEW_ROW_COL}"
        )
        return _NewRowPositions(rows, self._reaching(table, max(start, 0) + count))

    def _unused_places(self, table: str, count: int, capacity: int) -> _NewRowPositions:
        """Find the first ``count`` positions whose keys are unused.

        The first attempt scans enough positions for evenly distributed existing keys, so a small append
        to a large table stays cheap. The second covers the worst case. Both give the same result.
        """
        unique_keys = self._added.unique_keys(table)
        columns = list(dict.fromkeys(name for key in unique_keys for name in key))
        lookups = {
            f"_taken_{i}": (key, self._columns(table, key))
            for i, key in enumerate(unique_keys)
        }
        max_collisions = self._extents[table].rows * len(unique_keys)
        # Previously generated rows occupy the first positions, so skip those if capacity allows.
        start = max_collisions if 2 * max_collisions + count <= capacity else 0
        stop = min(capacity, start + max_collisions + count)
        estimated_stop = start + (count + 6 * math.isqrt(count) + 6) * capacity // max(
            capacity - max_collisions, 1
        )
        blueprint = self._reaching(table, stop)

        for end in sorted({min(estimated_stop, stop), stop}):
            candidates_df = generate_positions(
                self._spark,
                start,
                end,
                choose_num_partitions(self._spark, (end - start) * len(columns)),
            )
            keys_df, _ = materialize(
                self._cells(
                    _NewRowPositions(candidates_df, blueprint),
                    table,
                    columns,
                    POSITION_COL,
                )
            )
            unused_df = flag_existing_keys(keys_df, lookups).filter(
                f"NOT ({' OR '.join(lookups)})"
            )
            unused_df, metrics = add_row_numbers(
                unused_df.select(POSITION_COL), [POSITION_COL], _NEW_ROW_COL
            )
            if metrics["rows"] >= count:
                return _NewRowPositions(
                    unused_df.filter(F.col(_NEW_ROW_COL) < count), blueprint
                )
        raise ValueError(
            f"{table} cannot gain {count} rows: it has {metrics['rows']} free keys"
        )


def generate_additional_rows(
    existing_df: DataFrame,
    catalog: Catalog,
    table: str,
    rows: int,
    parents: Tables,
    rules: ValueRules,
) -> DataFrame:
    """Generate one or more rows for a populated table, continuing its keys and referencing the existing ``parents``."""
    return Growth(
        {**parents, table: existing_df}, catalog, {table: rows}, rules
    ).new_rows(table)


def count_free_keys(existing_tables: Tables, catalog: Catalog, table: str) -> int:
    """Count the parent keys, or key combinations, that a one-to-one or junction table does not use yet.

    Duplicate rows count once, and orphan rows are ignored.

    Raises:
        ValueError: The table's primary key does not consist solely of foreign keys.
    """
    blueprint = Blueprint(catalog, {})
    if not (identifying_keys := blueprint.identifying_keys(table)):
        raise ValueError(
            f"the primary key of {table} is not made of foreign keys alone"
        )
    group_cache = KeyGroupCache(
        blueprint,
        lambda key: existing_tables[key.parent].select(
            *map(quoted, key.parent_columns)
        ),
    )
    try:
        groups = [
            group_cache[keys]
            for keys in blueprint.families(table)
            if keys[0] in identifying_keys
        ]
    except NoUsableKeyError:
        return 0
    used_keys_df = (
        existing_tables[table]
        .select(*map(quoted, catalog[table].primary_key))
        .distinct()
    )
    for group in groups:
        used_keys_df = group.usable(used_keys_df)
    return math.prod(group.size for group in groups) - used_keys_df.count()

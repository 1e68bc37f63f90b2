"""Load tables into a target, parent tables first and each one atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from standin.functions.sql import quoted
from standin.model.catalog import Catalog, Table
from standin.operators.admission import OUTCOME_COL, classify_incoming_rows
from standin.operators.cells import Tables
from standin.operators.key_checks import compute_key_stats
from standin.operators.membership import prefilter_by_keys
from standin.operators.records import accepted_rows, rejected_records, validate_chunks
from standin.session import run_concurrently, short_error_message, started
from standin.sources.jdbc import SqlDatabase
from standin.sources.tables import FolderDatabase, StagedLoad, StoredTable

log = logging.getLogger(__name__)

Target = FolderDatabase | SqlDatabase


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table: ``loaded``, ``failed``, or ``skipped`` because an earlier table failed."""

    status: str
    rows: int = 0
    error: Exception | None = None


def load_tables(
    sources: Tables,
    target: Target,
    *,
    replace: bool = False,
    primary_keys: Mapping[str, Sequence[str]] | None = None,
    tags: Mapping[str, str] | None = None,
) -> dict[str, TableLoadResult]:
    """Load the tables in the given order and stop at the first failure.

    Tables are staged concurrently, invisible to readers, and then published sequentially. A failed
    table therefore exposes none of its new rows, earlier tables stay loaded and later ones are untouched.
    Tables that come after one with an enforced primary key are read only once that check has passed.

    Args:
        replace: Overwrite the existing rows instead of appending. In a SQL database, where foreign
            keys link the tables, all tables are replaced atomically.
        primary_keys: Keys to enforce. A table fails if a new row's key is null, duplicated or already present.
        tags: The tag to publish each table's load under.
    """
    target_tables = {
        name: target.table(name, df.schema) for name, df in sources.items()
    }
    staged: dict[str, StagedLoad] = {}
    primary_keys = primary_keys or {}

    def stage_table(name: str) -> None:
        table = target_tables[name]
        staged[name] = table.stage(sources[name])
        if key := primary_keys.get(name):
            keys_df = table.read_staged(staged[name]).select(*map(quoted, key))
            if not replace:
                keys_df = keys_df.union(
                    prefilter_by_keys(
                        table.read().select(*map(quoted, key)), keys_df
                    ).distinct()
                )
            _enforce_primary_key(name, keys_df, key)

    def iter_staging_futures() -> Iterator[Future]:
        """Yield each table's staging future in order. A batch starts only when its first future is requested."""
        for batch in _split_into_batches(sources, primary_keys):
            with started(
                target.spark, (partial(stage_table, name) for name in batch)
            ) as futures:
                yield from futures

    def try_action(names: Sequence[str], action: Callable[[], object]) -> bool:
        try:
            action()
        except Exception as error:
            log.error(
                "loading %s failed: %s", ", ".join(names), short_error_message(error)
            )
            results.update(dict.fromkeys(names, TableLoadResult("failed", error=error)))
            return False
        return True

    results = dict.fromkeys(sources, TableLoadResult("skipped"))
    publish_groups = (
        [list(sources)]
        if replace and isinstance(target, SqlDatabase)
        else [[name] for name in sources]
    )
    with closing(iter_staging_futures()) as staging_futures:
        for names in publish_groups:
            if not all(
                try_action([name], next(staging_futures).result) for name in names
            ):
                break
            to_publish = {name: staged[name] for name in names}
            if not try_action(
                names, partial(target.publish, to_publish, replace, tags or {})
            ):
                break
            for name in names:
                log.info("loaded %d rows into %s", staged[name].rows, name)
                results[name] = TableLoadResult("loaded", staged[name].rows)
    for name, staged_load in staged.items():
        target_tables[name].release(staged_load)
    return results


def raise_if_failed(results: Mapping[str, TableLoadResult]) -> None:
    """Raise a ``RuntimeError`` if ``load_tables`` reported a failure."""
    for table, result in results.items():
        if result.error:
            raise RuntimeError(
                f"loading {table} failed: {short_error_message(result.error)}"
            ) from result.error


def _split_into_batches(
    names: Iterable[str], primary_keys: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    """Split the tables into ordered batches, ending a batch at each table whose key check could abort the load."""
    batches = [[]]
    for name in names:
        batches[-1].append(name)
        if primary_keys.get(name):
            batches.append([])
    return batches


def _enforce_primary_key(name: str, df: DataFrame, key: Sequence[str]) -> None:
    stats = compute_key_stats({name: df}, {name: key}).collect()[0]
    if stats.null_rows or stats.duplicate_keys:
        raise ValueError(
            f"{name} would have {stats.null_rows} null and {stats.duplicate_keys} repeated primary keys"
        )


def read_tables_with_parents(
    target: Target, catalog: Catalog, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given tables and their declared parents from the target. Missing tables are returned empty."""
    names = {
        name
        for table in tables
        for name in (table, *(key.parent for key in catalog.keys_of(table)))
    }
    target_tables = {
        name: target.table(name, catalog[name].schema)
        for name in sorted(names)
        if name in catalog
    }
    return dict(
        zip(
            target_tables,
            run_concurrently(
                target.spark, (table.read for table in target_tables.values())
            ),
        )
    )


def load_delivery(
    incoming_dfs: Tables,
    target: Target,
    catalog: Catalog,
    quarantine: FolderDatabase,
    name: str,
    precedence: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, int]:
    """Append the rows of related tables that satisfy a populated target's constraints, and return counts by table.

    See ``classify_incoming_rows`` for the validation rules and ``precedence``. Rejected rows are written in
    full, with their ``OUTCOME_COL``, to the quarantine table of the same name. Existing rows are never
    modified, and redelivered rows are rejected as duplicate keys.

    Tables are published parents first, tagged with the delivery's ``name``. After a partial failure, retrying
    the same call completes the load: tables that already have that tag are skipped.
    """
    pending_dfs = {
        table: df
        for table, df in incoming_dfs.items()
        if name not in target.table(table).tags()
    }
    if not pending_dfs:
        return {}
    existing_dfs = read_tables_with_parents(target, catalog, pending_dfs)
    classified_dfs = classify_incoming_rows(
        pending_dfs, existing_dfs, catalog, precedence
    )
    accepted_dfs = {
        table: df.filter(df[OUTCOME_COL] == "loaded").to(
            existing_dfs[table].schema.toNullable()
        )
        for table, df in classified_dfs.items()
    }
    rejected_dfs = {
        table: df.filter(df[OUTCOME_COL] != "loaded")
        for table, df in classified_dfs.items()
        if name not in quarantine.table(table).tags()
    }
    raise_if_failed(
        load_tables(rejected_dfs, quarantine, tags=dict.fromkeys(rejected_dfs, name))
    )
    results = load_tables(accepted_dfs, target, tags=dict.fromkeys(accepted_dfs, name))
    raise_if_failed(results)
    return {table: result.rows for table, result in results.items()}


def load_records(
    chunks_df: DataFrame,
    declared: Table,
    table: StoredTable,
    quarantine: StoredTable,
    whole_seconds: bool = False,
) -> int:
    """Append the valid records from incoming CSV chunks to a table, and return the number loaded.

    A record is rejected if its primary key already appears in the table or in an earlier record, so a
    delivery can safely be reloaded. All rejected records are written to the quarantine with a reason.
    """
    validated_df = validate_chunks(
        chunks_df, declared, whole_seconds, table.read() if table.paths() else None
    )
    staging_tasks = [
        partial(table.stage, accepted_rows(validated_df)),
        partial(quarantine.stage, rejected_records(validated_df)),
    ]
    accepted_load, rejected_load = run_concurrently(table.spark, staging_tasks)
    quarantine.publish(rejected_load)
    table.publish(accepted_load)
    log.info(
        "loaded %d rows into %s and refused %d",
        accepted_load.rows,
        table.path,
        rejected_load.rows,
    )
    return accepted_load.rows

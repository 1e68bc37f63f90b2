"""Update stored tables. Each update is committed atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from standin.functions.sql import quoted
from standin.model.catalog import Catalog, ForeignKey
from standin.operators.generate import (
    FEWEST_CELLS_PER_TASK,
    MOST_CELLS_PER_TASK,
    choose_num_partitions,
)
from standin.operators.growth import Growth, generate_additional_rows
from standin.operators.joins import broadcast_if_small
from standin.operators.merging import (
    category_counts,
    get_latest_versions,
    filter_newer_versions,
)
from standin.operators.pools import KeyPool, backfill, all_null_expr
from standin.plans.rules import ValueRules
from standin.session import checkpoint_with_metrics, run_concurrently, create_local_df
from standin.sources.tables import FolderDatabase, StoredTable
from standin.workflows.loading import (
    Target,
    load_tables,
    raise_if_failed,
    read_tables_with_parents,
)
from standin.workflows.stored_pools import sync_key_pool

NUM_KEY_RANGES = 2**14
"""Approximate maximum number of ranges that a batch's integer keys are bucketed into for partition pruning."""


def upsert(
    table: StoredTable,
    batch_df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> None:
    """Merge a batch into a table that has one row per non-null key.

    The row with the highest version is kept, whether stored or incoming, so the merge is idempotent
    and independent of batch order. The table is range-partitioned by the first key column. Only
    partitions near the incoming keys are read, only their keys and versions are compared, and only
    those containing an updated row are rewritten. Updates are routed to their existing partitions
    without shuffling the unchanged rows, unless a partition is small or large enough to need
    repartitioning.
    """
    key_cols = list(map(quoted, key))
    first_key = F.col(quoted(key[0]))
    key_bucket = F.lit(0)
    if isinstance(batch_df.schema[key[0]].dataType, IntegralType) and table.paths():
        min_key, max_key = (
            value or 0
            for value in batch_df.agg(F.min(first_key), F.max(first_key)).first()
        )
        key_bucket = F.shiftright(
            first_key.cast("long"), ((max_key - min_key) // NUM_KEY_RANGES).bit_length()
        )
    candidate_paths = table.paths_near(batch_df, key[0], key_bucket)
    schema = (table.read([]) if table.paths() else batch_df).schema.toNullable()

    changes_df = get_latest_versions(batch_df, key, version_cols).withColumn(
        "_folder", F.lit(None).cast("string")
    )
    folder_col = F.regexp_extract(
        F.input_file_name(), r"/(load-\w+(/[^/]+=[^/]+)?)/[^/]+$", 1
    ).alias("_folder")
    if candidate_paths:
        versions_df = table.read(candidate_paths).select(
            *key_cols, *map(quoted, version_cols), folder_col
        )
        changes_df = filter_newer_versions(
            changes_df, versions_df, key, version_cols
        ).withColumn("_folder", F.col("_stored._folder"))
    changes_df, metrics = checkpoint_with_metrics(
        changes_df,
        rows=F.count("*"),
        corrections=F.count("_folder"),
        folders=F.collect_set("_folder"),
    )
    if not metrics["rows"]:
        return
    stale_paths = {name: f"{table.path}/{name}" for name in sorted(metrics["folders"])}
    cell_counts = {
        name: table.row_count([path]) * len(schema)
        for name, path in stale_paths.items()
    }
    balanced_folders = [
        name
        for name, num_cells in cell_counts.items()
        if FEWEST_CELLS_PER_TASK // 2 <= num_cells <= 2 * MOST_CELLS_PER_TASK
    ]
    skewed_folders = sorted(set(stale_paths).difference(balanced_folders))
    partition_ids_df = F.broadcast(
        create_local_df(
            table.spark, enumerate(balanced_folders), "_part long, _folder string"
        )
    )
    updated_keys_df = broadcast_if_small(
        changes_df.filter("_folder IS NOT NULL").select(*key_cols),
        metrics["corrections"],
    )

    def read_unchanged_rows(folders: Sequence[str]) -> DataFrame:
        stored_df = table.read([stale_paths[name] for name in folders]).select(
            "*", folder_col
        )
        return stored_df.join(updated_keys_df, list(key), "left_anti")

    staging_tasks = []
    if balanced_folders:
        updates_df = changes_df.join(partition_ids_df, "_folder").repartition("_part")
        output_df = (
            read_unchanged_rows(balanced_folders)
            .join(partition_ids_df, "_folder")
            .select(*map(quoted, schema.names), "_part")
        )
        output_df = output_df.unionByName(updates_df.to(output_df.schema.toNullable()))
        staging_tasks.append(
            partial(
                table.stage_parts, output_df, key[0], F.col("_part"), without=["_part"]
            )
        )
    if num_cells := (metrics["rows"] - metrics["corrections"]) * len(schema) + sum(
        cell_counts[name] for name in skewed_folders
    ):
        output_df = changes_df.join(partition_ids_df, "_folder", "left_anti").to(schema)
        if skewed_folders:
            output_df = output_df.unionByName(
                read_unchanged_rows(skewed_folders).drop("_folder")
            )
        output_df = output_df.repartitionByRange(
            choose_num_partitions(table.spark, num_cells), *key_cols
        )
        staging_tasks.append(
            partial(table.stage_parts, output_df, key[0], F.spark_partition_id())
        )
    table.swap(
        list(stale_paths.values()),
        [
            part
            for parts in run_concurrently(table.spark, staging_tasks)
            for part in parts
        ],
    )


def top_up(
    table: StoredTable,
    catalog: Catalog,
    name: str,
    num_rows: int,
    parents: Mapping[str, DataFrame],
    rules: ValueRules,
) -> None:
    """Append generated rows that continue the stored key sequence and reference the stored ``parents``."""
    if num_rows:
        stored_df = table.read()
        table.append(
            generate_additional_rows(
                stored_df, catalog, name, num_rows, parents, rules
            ).to(stored_df.schema)
        )


def append_generated_rows(
    target: Target,
    catalog: Catalog,
    row_counts: Mapping[str, int],
    rules: ValueRules | None = None,
    name: str | None = None,
    pools: str | None = None,
) -> dict[str, int]:
    """Append generated rows to related tables as given by ``row_counts``, and return the row count of each load.

    New child rows reference both new and existing parent rows. One-to-one and junction tables use
    only unused keys; see ``Growth`` for details. All tables are planned before any is modified.
    They are then written concurrently and committed parents first.

    Args:
        name: Tag to commit the loads under. Tables that already have a load with this tag are
            skipped, so retrying a partially failed run completes it.
        pools: Directory in which to persist key pools; requires a folder target. Later runs then
            index only the parent loads added since, instead of all parent keys.

    Raises:
        ValueError: A table is not declared, has too few unused keys, or has a parent without a
            complete key. The target is left unchanged.
    """
    if undeclared := set(row_counts) - set(catalog):
        raise ValueError(
            f"cannot top up undeclared tables: {', '.join(sorted(undeclared))}"
        )
    completed = {
        table
        for table in row_counts
        if name is not None and name in target.table(table).tags()
    }
    pending = {
        table: count
        for table, count in row_counts.items()
        if count and table not in completed
    }
    if not pending:
        return {}
    stored_dfs = read_tables_with_parents(target, catalog, pending)
    growth = Growth(
        stored_dfs,
        catalog,
        pending,
        rules,
        partial(_get_persisted_pool, target, catalog, pools) if pools else None,
    )
    new_dfs = {
        table: df.to(stored_dfs[table].schema.toNullable())
        for table, df in growth.all_new_rows().items()
    }
    loads = load_tables(new_dfs, target, tags=dict.fromkeys(new_dfs, name))
    raise_if_failed(loads)
    return {table: load.rows for table, load in loads.items()}


def _get_persisted_pool(
    target: Target, catalog: Catalog, path: str, table: str, columns: Sequence[str]
) -> KeyPool:
    if not isinstance(target, FolderDatabase):
        raise ValueError(
            "pools can only be kept for a folder, since a SQL table does not tell which rows are new"
        )
    ordinals = "-".join(
        str(catalog[table].schema.names.index(name)) for name in columns
    )
    return sync_key_pool(
        target.table(table, catalog[table].schema),
        columns,
        f"{path}/{table}/columns-{ordinals}",
    )


def backfill_foreign_key(
    table: StoredTable,
    key: ForeignKey,
    parent: DataFrame,
    id_cols: Sequence[str],
    seed: int = 42,
) -> None:
    """Fill null foreign keys with random parent keys. Skip the write if there are none to fill."""
    df = table.read()
    if not df.filter(all_null_expr(key.columns)).isEmpty():
        pool = KeyPool.of(parent.select(*map(quoted, key.parent_columns)))
        table.replace(backfill(df, key.columns, pool, id_cols, seed))


def add_category_counts(counts: StoredTable, batch_df: DataFrame, name: str) -> None:
    """Add a named batch to the stored ``category_counts``, unless already applied. Earlier batches are not reread."""
    if not counts.has_seen(name):
        counts.replace(
            category_counts(batch_df, counts.read() if counts.paths() else None),
            tag=name,
        )

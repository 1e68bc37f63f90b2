"""Classify incoming rows as loaded or rejected by enforcing the constraints of a populated target database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.sql import format_column_list, quoted
from standin.model.catalog import Catalog, ForeignKey, Table
from standin.model.dependencies import DependencyGraph
from standin.operators.cells import Tables, get_session
from standin.operators.column_checks import build_violation_exprs
from standin.operators.joins import lookup_join
from standin.operators.links import cascade_rejections
from standin.operators.membership import flag_existing_keys, all_not_null_expr
from standin.session import checkpoint_with_metrics, run_concurrently, materialize

OUTCOME_COL = "load_outcome"

_ROW_ID_COL = "_delivered_row"


class _ValidatedRows(NamedTuple):
    """A table's incoming rows and their count.

    Each row has an ID in ``_ROW_ID_COL`` and an ``OUTCOME_COL`` that is null until the row is rejected.
    ``_lacks_N`` is true if the table's Nth foreign key is non-null and matches no stored parent row.
    """

    rows: DataFrame
    count: int


def classify_incoming_rows(
    incoming: Tables,
    stored: Tables,
    catalog: Catalog,
    precedence: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Return every incoming row, including duplicates, with the first applicable outcome in ``OUTCOME_COL``.

    - ``stored_key``: the primary key already exists in the target table.
    - ``bad_value``: the row violates a NOT NULL, length or numeric range constraint.
    - ``orphan``: a fully non-null foreign key matches neither a stored parent nor one loaded in this batch.
    - ``repeated_key``: another remaining row with the same primary key is loaded instead.
    - ``loaded``: the row is accepted.

    Tables are returned in dependency order, parents first. Only the key columns of the stored tables
    are read, and they are filtered before any shuffle, so shuffle volume scales with the size of the
    batch rather than the database.

    Args:
        stored: Existing rows of the target tables and their parents. A missing table is treated as empty.
        precedence: Per table, the sort columns used to deduplicate on the primary key. The first row in
            ascending order, nulls first, is kept. Ties are broken by a row hash so reruns are deterministic.
    """
    if undeclared := set(incoming) - set(catalog):
        raise ValueError(
            f"the delivery has undeclared tables: {', '.join(sorted(undeclared))}"
        )
    spark = get_session(incoming)
    load_order = [
        table for table in DependencyGraph(catalog).order if table in incoming
    ]
    validation_tasks = (
        partial(_validate_rows, incoming[table], table, stored, catalog)
        for table in load_order
    )
    validated = _reject_orphans(
        dict(zip(load_order, run_concurrently(spark, validation_tasks))), catalog
    )

    def finalize_outcomes(table: str) -> DataFrame:
        df = _resolve_duplicate_keys(
            validated[table].rows, catalog[table], (precedence or {}).get(table, ())
        )
        return df.select(*map(quoted, incoming[table].columns), OUTCOME_COL)

    return dict(
        zip(
            load_order,
            run_concurrently(
                spark, (partial(finalize_outcomes, table) for table in load_order)
            ),
        )
    )


def _validate_rows(
    rows: DataFrame, table: str, stored: Tables, catalog: Catalog
) -> _ValidatedRows:
    """Validate a table's incoming rows against its column constraints and the stored keys."""
    table_def = catalog[table]
    keys = catalog.keys_of(table)
    violation_exprs = [
        build_violation_exprs(column, rows.schema[column.name]).values()
        for column in table_def.columns
    ]
    is_invalid = " OR ".join(
        [
            "false",
            *(
                f"({expr})"
                for column_exprs in violation_exprs
                for expr in column_exprs
                if expr
            ),
        ]
    )
    rows, metrics = materialize(
        rows.withColumn(_ROW_ID_COL, F.monotonically_increasing_id()), rows=F.count("*")
    )

    lookup_specs = {"_is_stored": (table_def.primary_key, table, table_def.primary_key)}
    lookup_specs |= {
        f"_found_{i}": (key.columns, key.parent, key.parent_columns)
        for i, key in enumerate(keys)
    }
    lookups = {
        flag: (columns, stored[lookup_table].select(*map(quoted, lookup_columns)))
        for flag, (columns, lookup_table, lookup_columns) in lookup_specs.items()
        if columns and lookup_table in stored
    }
    flags = {flag: flag if flag in lookups else "false" for flag in lookup_specs}
    outcome = f"CASE WHEN {flags['_is_stored']} THEN 'stored_key' WHEN {is_invalid} THEN 'bad_value' END AS {OUTCOME_COL}"
    unmatched = (
        f"{all_not_null_expr(key.columns)} AND NOT {flags[f'_found_{i}']} AS _lacks_{i}"
        for i, key in enumerate(keys)
    )
    return _ValidatedRows(
        flag_existing_keys(rows, lookups).selectExpr(
            *map(quoted, rows.columns), outcome, *unmatched
        ),
        metrics["rows"],
    )


def _reject_orphans(
    validated: dict[str, _ValidatedRows], catalog: Catalog
) -> dict[str, _ValidatedRows]:
    """Reject rows whose parent is neither stored nor among the valid incoming rows.

    One pass in dependency order is enough unless the incoming tables have self-referencing or cyclic
    foreign keys. Their rows can then satisfy each other's references, so passes repeat until no new
    orphans are found.
    """
    load_order = list(validated)
    orphan_counts = dict.fromkeys(validated, 0)
    validated = dict(validated)
    forward_referenced = {
        key.parent
        for i, table in enumerate(load_order)
        for key in catalog.keys_of(table)
        if key.parent in load_order[i:]
    }
    converged = False
    while not converged:
        converged = True
        for table in load_order:
            for i, key in enumerate(catalog.keys_of(table)):
                if key.parent == table and orphan_counts[table]:
                    validated[table] = _reject_orphan_chains(
                        validated[table], key, f"_lacks_{i}"
                    )
            marked_df = _mark_orphans(table, validated, catalog)
            df, metrics = checkpoint_with_metrics(
                marked_df, orphans=F.count_if(F.col(OUTCOME_COL) == "orphan")
            )
            converged &= (
                table not in forward_referenced
                or metrics["orphans"] == orphan_counts[table]
            )
            validated[table], orphan_counts[table] = (
                validated[table]._replace(rows=df),
                metrics["orphans"],
            )
    return validated


def _mark_orphans(
    table: str, validated: Mapping[str, _ValidatedRows], catalog: Catalog
) -> DataFrame:
    df = validated[table].rows
    orphan_conditions = ["false"]
    for i, key in enumerate(catalog.keys_of(table)):
        orphan_conditions.append(f"_lacks_{i}")
        if parent := validated.get(key.parent):
            parent_keys_df = (
                parent.rows.filter(f"{OUTCOME_COL} IS NULL")
                .select(*map(quoted, key.parent_columns))
                .distinct()
            )
            parent_keys_df = parent_keys_df.toDF(*key.columns).withColumn(
                f"_arrives_{i}", F.lit(True)
            )
            df = lookup_join(df, parent_keys_df, key.columns, parent.count)
            orphan_conditions[-1] += f" AND _arrives_{i} IS NULL"
    outcome = F.expr(
        f"coalesce({OUTCOME_COL}, IF({' OR '.join(orphan_conditions)}, 'orphan', NULL))"
    )
    return df.withColumn(OUTCOME_COL, outcome).select(
        *map(quoted, validated[table].rows.columns)
    )


def _reject_orphan_chains(
    validated: _ValidatedRows, key: ForeignKey, unmatched_col: str
) -> _ValidatedRows:
    """Reject entire chains of self-referencing orphans by pointer doubling, instead of one level per pass.

    A key value is part of a chain if all its valid rows depend on the same incoming parent.
    """
    df, row_count = validated
    row_key, parent_key = (
        F.struct(*map(quoted, columns)) for columns in (key.parent_columns, key.columns)
    )
    valid_df = df.filter(f"{OUTCOME_COL} IS NULL").select(
        row_key.alias("key"), parent_key.alias("wanted"), unmatched_col, _ROW_ID_COL
    )
    link = F.expr(
        f"IF(bool_and({unmatched_col}) AND min(wanted) = max(wanted), min(wanted), NULL)"
    )
    keys_df = valid_df.groupBy("key").agg(
        F.min(_ROW_ID_COL).alias("id"),
        link.try_cast(valid_df.schema["key"].dataType).alias("link"),
    )
    linked_df = lookup_join(
        keys_df, keys_df.selectExpr("key AS link", "id AS next"), ["link"], row_count
    )
    nodes_df, _ = checkpoint_with_metrics(
        linked_df.selectExpr(
            "key", "id", "IF(link IS NULL, NULL, coalesce(next, -1)) AS next"
        )
    )

    next_fk = ForeignKey("next", "keys", ["next"], "keys", ["id"])
    rejected_df = cascade_rejections(
        {"keys": nodes_df}, {"keys": "id"}, [next_fk]
    ).join(nodes_df, F.expr("row_id = id"))
    marked_df = lookup_join(
        df.withColumn("_key", row_key),
        rejected_df.selectExpr("key AS _key", "true AS _fell"),
        ["_key"],
        row_count,
    )
    outcome = F.expr(f"coalesce({OUTCOME_COL}, IF(_fell, 'orphan', NULL))")
    return _ValidatedRows(
        marked_df.withColumn(OUTCOME_COL, outcome).select(*map(quoted, df.columns)),
        row_count,
    )


def _resolve_duplicate_keys(
    rows: DataFrame, table: Table, precedence: Sequence[str]
) -> DataFrame:
    """Mark one valid row per primary key as loaded and the rest as duplicates. Only duplicated keys are joined back."""
    is_duplicate = "false"
    if table.primary_key:
        sort_columns = [
            *map(quoted, precedence),
            F.expr(f"xxhash64({format_column_list(table.schema.names)})"),
            _ROW_ID_COL,
        ]
        grouped = rows.filter(f"{OUTCOME_COL} IS NULL").groupBy(
            *map(quoted, table.primary_key)
        )
        duplicates_df = grouped.agg(
            F.min(F.struct(*sort_columns))[_ROW_ID_COL].alias("_winner"),
            F.count("*").alias("_claims"),
        )
        duplicates_df, metrics = checkpoint_with_metrics(
            duplicates_df.filter("_claims > 1").drop("_claims"), rows=F.count("*")
        )
        rows = lookup_join(rows, duplicates_df, table.primary_key, metrics["rows"])
        is_duplicate = f"_winner != {_ROW_ID_COL}"
    return rows.withColumn(
        OUTCOME_COL,
        F.expr(
            f"coalesce({OUTCOME_COL}, IF({is_duplicate}, 'repeated_key', 'loaded'))"
        ),
    )

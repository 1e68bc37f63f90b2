"""Traverse row-level foreign key references to assign load waves and find rows that a target would reject.

Self-references are traversed by pointer doubling, so the number of iterations is logarithmic in the
length of the longest chain. Each iteration is checkpointed to the shared directory, and every join
handles the skew caused by many rows referencing the same parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.sql import literal, quoted
from standin.model.catalog import ForeignKey
from standin.operators.cells import Tables, get_session
from standin.operators.joins import fits_broadcast, lookup_join
from standin.operators.summaries import row_counts
from standin.session import checkpoint_with_metrics, create_local_df, union_all


def _join_next_node(
    nodes_df: DataFrame, targets_df: DataFrame, max_target_count: int, *exprs: str
) -> DataFrame:
    """Join each node to the target whose ``id`` equals its ``next``, adding the SQL ``exprs`` from that target."""
    return lookup_join(
        nodes_df,
        targets_df.selectExpr("id AS next", *exprs),
        ["next"],
        max_target_count,
    )


def _propagate_depths(nodes_df: DataFrame, node_count: int) -> tuple[DataFrame, int]:
    """Set each node's ``depth`` to the minimum of depth plus hop count over all nodes reachable from it.

    Nodes have a unique ``id``, a nullable ``next`` id, and a ``depth`` and ``origin`` that may both be null.
    Also returns the number of nodes left with a ``next`` but no depth. Their ``next`` has been advanced
    many hops by then. A node whose path has ended is final, and is not joined or written again.
    """
    nodes_df, metrics = checkpoint_with_metrics(nodes_df, linked=F.count("next"))
    finished_dfs = []
    stride = 1
    active_count = metrics["linked"]
    can_broadcast_all = fits_broadcast(nodes_df, node_count)
    while True:
        active_df = nodes_df.filter("next IS NOT NULL")
        targets_df = union_all([*finished_dfs, nodes_df])
        finished_dfs.append(nodes_df.filter("next IS NULL"))
        next_ids_df = active_df.selectExpr("next AS id")
        target_count = node_count
        if not can_broadcast_all and fits_broadcast(next_ids_df, active_count):
            targets_df = targets_df.join(F.broadcast(next_ids_df), "id", "left_semi")
            target_count = active_count
        target_exprs = (
            "next AS beyond",
            f"depth + {stride} AS reach",
            "origin AS reached",
        )
        joined_df = _join_next_node(active_df, targets_df, target_count, *target_exprs)
        updated_df = joined_df.selectExpr(
            "*", "coalesce(reach < depth, reach IS NOT NULL) AS closer"
        ).selectExpr(
            "id",
            "beyond AS next",
            "least(reach, depth) AS depth",
            "IF(closer, reached, origin) AS origin",
            "closer",
        )
        updated_df, metrics = checkpoint_with_metrics(
            updated_df,
            closer=F.expr("count_if(closer)"),
            linked=F.expr("count(next)"),
            unreached=F.expr("count_if(depth IS NULL AND next IS NOT NULL)"),
        )
        nodes_df = updated_df.drop("closer")
        stride = 2 * stride
        active_count = metrics["linked"]
        # Safe to stop early: a depth can only improve later if a node on its path improved in this iteration.
        if not metrics["closer"] or not active_count:
            return union_all([*finished_dfs, nodes_df]), metrics["unreached"]


def _find_cycle_nodes(nodes_df: DataFrame, node_count: int) -> DataFrame:
    """Return the ``id`` of each node on a cycle. Every input node must lead to a cycle.

    Each pointer-doubling iteration prunes nodes with no incoming edge, until only cycle nodes remain.
    """
    while True:
        referenced_df = nodes_df.join(
            nodes_df.selectExpr("next AS id").distinct(), "id", "left_semi"
        )
        doubled_df = _join_next_node(
            referenced_df, nodes_df, node_count, "next AS beyond"
        ).selectExpr("id", "beyond AS next")
        nodes_df, metrics = checkpoint_with_metrics(doubled_df, left=F.count("*"))
        if metrics["left"] == node_count:
            return nodes_df.select("id")
        node_count = metrics["left"]


def assign_load_waves(df: DataFrame, key: str, link: str) -> DataFrame:
    """Assign a parents-first load order to a table whose ``link`` column references its own unique ``key``.

    ``is_deferred`` is true for rows on a cycle. ``load_wave`` is 0 for those rows and for rows with no parent
    in the table, and otherwise the parent's wave plus one. ``root_id`` is the wave-0 row that a row descends from.
    """
    nodes_df = df.selectExpr(f"{quoted(key)} AS id", f"{quoted(link)} AS next")
    node_count = nodes_df.count()

    def propagate_from_roots(
        flagged_df: DataFrame, is_root_expr: str, row_count: int
    ) -> tuple[DataFrame, int]:
        exprs = [
            f"IF({is_root_expr}, NULL, next) AS next",
            f"IF({is_root_expr}, 0L, NULL) AS depth",
        ]
        return _propagate_depths(
            flagged_df.selectExpr(
                "id", *exprs, f"IF({is_root_expr}, id, NULL) AS origin"
            ),
            row_count,
        )

    def select_waves(depths_df: DataFrame, is_deferred_expr: str) -> DataFrame:
        return depths_df.filter("depth IS NOT NULL").selectExpr(
            f"id AS {quoted(key)}",
            f"{is_deferred_expr} AS is_deferred",
            "int(depth) AS load_wave",
            "origin AS root_id",
        )

    tree_depths_df, unresolved_count = propagate_from_roots(
        _join_next_node(nodes_df, nodes_df, node_count, "true AS found"),
        "found IS NULL",
        node_count,
    )
    if not unresolved_count:
        return select_waves(tree_depths_df, "false")
    unresolved_df = tree_depths_df.filter("depth IS NULL").select("id", "next")
    cycle_nodes_df = _find_cycle_nodes(unresolved_df, unresolved_count).selectExpr(
        "id", "true AS on_loop"
    )
    flagged_df = nodes_df.join(unresolved_df, "id", "left_semi").join(
        cycle_nodes_df, "id", "left"
    )
    cycle_depths_df, _ = propagate_from_roots(flagged_df, "on_loop", unresolved_count)
    return select_waves(tree_depths_df, "false").unionByName(
        select_waves(cycle_depths_df, "depth = 0")
    )


def cascade_rejections(
    tables: Tables, id_columns: Mapping[str, str], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``depth`` of every row that a target enforcing ``foreign_keys`` would reject.

    Orphans have depth 0. Any other rejected row references a rejected row, and its depth is one more
    than the lowest depth it references. A duplicated id is rejected if any of its rows is.

    Args:
        id_columns: The id column of each table.
        foreign_keys: Single-column foreign keys to those ids. A table may have one self-reference;
            other cycles are an error.
    """
    for key in foreign_keys:
        if tuple(key.parent_columns) != (id_columns[key.parent],):
            raise ValueError(
                f"{key.name} must refer to {key.parent}.{id_columns[key.parent]} alone"
            )
    table_sizes = dict(row_counts(tables).collect())
    parents_by_table = {
        table: {key.parent for key in foreign_keys if key.table == table} - {table}
        for table in tables
    }
    rejected_by_table: dict[str, DataFrame] = {}

    def get_known_depths(table: str) -> DataFrame:
        """Return the table's distinct ids, with a depth for those already known to be rejected."""
        ids_df = tables[table].selectExpr(
            f"{quoted(id_columns[table])} AS id", "bigint(NULL) AS depth"
        )
        return _min_depth_by_id(
            [ids_df, rejected_by_table[table]]
            if table in rejected_by_table
            else [ids_df]
        )

    def find_rejected_rows(key: ForeignKey) -> DataFrame:
        edges_df = _select_edges(tables, id_columns, key).filter("next IS NOT NULL")
        joined_df = _join_next_node(
            edges_df,
            get_known_depths(key.parent),
            table_sizes[key.parent],
            "true AS found",
            "depth",
        )
        return joined_df.selectExpr("id", "IF(found, depth + 1, 0) AS depth").filter(
            "depth IS NOT NULL"
        )

    for table in TopologicalSorter(parents_by_table).static_order():
        table_fks = [key for key in foreign_keys if key.table == table]
        self_references = [key for key in table_fks if key.parent == table]
        if len(self_references) > 1:
            raise ValueError(f"{table} has more than one key to itself")
        if not table_fks:
            continue
        rejected_df = _min_depth_by_id([find_rejected_rows(key) for key in table_fks])
        if self_references:
            nodes_df = (
                _select_edges(tables, id_columns, self_references[0])
                .join(rejected_df, "id", "left")
                .selectExpr("*", "id AS origin")
            )
            rejected_df = _propagate_depths(nodes_df, table_sizes[table])[0].filter(
                "depth IS NOT NULL"
            )
        elif any(table in parents for parents in parents_by_table.values()):
            rejected_df, _ = checkpoint_with_metrics(rejected_df)
        rejected_by_table[table] = rejected_df.select("id", "depth")

    if not rejected_by_table:
        return create_local_df(
            get_session(tables), [], "table_name string, row_id bigint, depth int"
        )
    return union_all(
        df.selectExpr(
            f"{literal(table)} AS table_name", "id AS row_id", "int(depth) AS depth"
        )
        for table, df in rejected_by_table.items()
    )


def _select_edges(
    tables: Tables, id_columns: Mapping[str, str], key: ForeignKey
) -> DataFrame:
    return tables[key.table].selectExpr(
        f"{quoted(id_columns[key.table])} AS id", f"{quoted(key.columns[0])} AS next"
    )


def _min_depth_by_id(depth_dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(depth_dfs).groupBy("id").agg(F.expr("min(depth) AS depth"))

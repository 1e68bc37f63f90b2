"""Validate primary and foreign keys against the data, since file formats do not enforce constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from standin.functions.sql import sql_call, cast, quoted, explode_records
from standin.model.catalog import Catalog, ForeignKey
from standin.model.types import MAX_PRECISION
from standin.operators.cells import Tables, get_session
from standin.operators.joins import lookup_join
from standin.session import create_local_df, union_all

CHILDREN_PER_GROUP = 2
"""Maximum foreign keys that share one copy of their parent's keys. Each adds a counter to every shuffled row."""

_COUNT_EXPRS = (
    "sum(uses) AS row_count",
    "sum(IF(complete, 0, uses)) AS null_rows",
    "count_if(complete AND uses > 0) AS distinct_keys",
    "count_if(complete AND uses > 1) AS duplicate_keys",
    "sum(IF(complete AND uses > 1, uses - 1, 0)) AS surplus_rows",
    "sum(IF(complete AND NOT resolves, uses, 0)) AS orphan_rows",
    "count_if(complete AND NOT resolves) AS orphan_keys",
)


class _KeySource(NamedTuple):
    """The key columns of a table. ``check`` is the index of their key check, or None if no stats are needed."""

    check: int | None
    table: str
    columns: Sequence[str]


class _ShuffleGroup(NamedTuple):
    """Key sources that are cast to ``types`` and shuffled together: a parent, then foreign keys that reference it."""

    sides: Sequence[_KeySource]
    types: Sequence[DataType]


def compute_key_stats(
    tables: Tables,
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey] = (),
) -> DataFrame:
    """Compute integrity statistics for each key. A table missing from ``tables`` is treated as empty.

    Returns one row per key: ``table_name``, ``constraint_name`` (empty for a primary key), ``row_count``,
    ``null_rows`` (any key column is null), and, over the remaining rows, ``distinct_keys``,
    ``duplicate_keys``, ``surplus_rows`` (rows after the first for a key), ``orphan_rows`` and
    ``orphan_keys`` (no matching parent row).

    All keys share one scan per table and one shuffle, which matches children to parents with a
    group-by instead of a join. Rows are partially aggregated before the shuffle, so hot keys cause no skew.
    One copy of a primary key is used for its own stats and those of ``CHILDREN_PER_GROUP`` foreign keys.
    """
    check_names = [(table, "") for table in primary_keys] + [
        (key.table, key.name) for key in foreign_keys
    ]
    groups = list(_build_shuffle_groups(tables, primary_keys, foreign_keys))
    check_positions = {
        source.check: (group_no, side_no)
        for group_no, group in enumerate(groups)
        for side_no, source in enumerate(group.sides)
    }
    checks_df = create_local_df(
        get_session(tables),
        (
            (*check_positions.get(check_idx, (None, None)), *name)
            for check_idx, name in enumerate(check_names)
        ),
        "group_no int, side_no int, table_name string, constraint_name string",
    )
    keys_df = _union_key_sources(tables, groups)
    part_cols = [name for name in keys_df.columns if name.startswith("part_")]
    count_cols = [
        f"uses_{side_no}"
        for side_no in range(max((len(group.sides) for group in groups), default=1))
    ]
    per_key_df = keys_df.groupBy(*part_cols, "group_no").agg(
        *(
            F.expr(f"count_if(side_no = {side_no}) AS {name}")
            for side_no, name in enumerate(count_cols)
        )
    )
    per_source_df = per_key_df.selectExpr(
        "group_no",
        " OR ".join(f"{name} IS NOT NULL" for name in part_cols) + " AS complete",
        "uses_0 > 0 AS resolves",
        f"posexplode({sql_call('array', count_cols)}) AS (side_no, uses)",
    )
    stats_df = (
        per_source_df.filter("uses > 0")
        .groupBy("group_no", "side_no")
        .agg(*map(F.expr, _COUNT_EXPRS))
    )
    return (
        checks_df.join(stats_df, ["group_no", "side_no"], "left")
        .drop("group_no", "side_no")
        .fillna(0)
    )


def _build_shuffle_groups(
    tables: Tables,
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> Iterator[_ShuffleGroup]:
    """Group foreign keys with a primary key when they reference its columns and use the same comparison types."""

    def get_common_types(*sources: tuple[str, Sequence[str]]) -> tuple[DataType, ...]:
        source_types = (
            [tables[table].schema[name].dataType for name in names]
            for table, names in sources
            if table in tables
        )
        return tuple(common_type(types) for types in zip(*source_types))

    pk_checks, children = {}, defaultdict(list)
    for check_idx, (table, columns) in enumerate(primary_keys.items()):
        if table in tables:
            pk_checks[table, tuple(columns), get_common_types((table, columns))] = (
                check_idx
            )
    for check_idx, key in enumerate(foreign_keys, len(primary_keys)):
        if key.table in tables:
            types = get_common_types(
                (key.table, key.columns), (key.parent, key.parent_columns)
            )
            children[key.parent, tuple(key.parent_columns), types].append(
                _KeySource(check_idx, key.table, key.columns)
            )

    for parent in pk_checks | children:
        table, columns, types = parent
        for offset in range(0, len(children[parent]) or 1, CHILDREN_PER_GROUP):
            parent_source = _KeySource(
                None if offset else pk_checks.get(parent), table, columns
            )
            yield _ShuffleGroup(
                [
                    parent_source,
                    *children[parent][offset : offset + CHILDREN_PER_GROUP],
                ],
                types,
            )


def common_type(types: Sequence[DataType]) -> DataType:
    """Return a common type for comparing values of all the given types without loss."""
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if len(set(types)) == 1:
        return types[0]
    if all(isinstance(data_type, (IntegralType, DecimalType)) for data_type in types):
        return DecimalType(
            MAX_PRECISION, max(getattr(data_type, "scale", 0) for data_type in types)
        )
    return (
        DoubleType()
        if all(isinstance(data_type, NumericType) for data_type in types)
        else StringType()
    )


def _union_key_sources(tables: Tables, groups: Sequence[_ShuffleGroup]) -> DataFrame:
    """Emit each row once per key source of its table, in a shared schema with one column per key position and type."""
    sources = [
        (group_no, side_no, source.table, _parts(source.columns, group.types))
        for group_no, group in enumerate(groups)
        for side_no, source in enumerate(group.sides)
        if source.table in tables
    ]
    part_specs = list(
        dict.fromkeys(spec for *_, part_exprs in sources for spec in part_exprs)
    )
    records_by_table = defaultdict(list)
    for group_no, side_no, table, part_exprs in sources:
        columns = {
            f"part_{i}": part_exprs.get(spec, cast("NULL", spec[1]))
            for i, spec in enumerate(part_specs)
        }
        records_by_table[table].append(
            {"group_no": str(group_no), "side_no": str(side_no), **columns}
        )
    if not records_by_table:
        return create_local_df(
            get_session(tables), [], "group_no int, side_no int, part_0 bigint"
        )
    return union_all(
        tables[table].selectExpr(explode_records(records))
        for table, records in records_by_table.items()
    )


def _parts(
    columns: Sequence[str], types: Sequence[DataType]
) -> dict[tuple[int, DataType], str]:
    """Return a SQL expression for each key column, keyed by position and type.

    All expressions evaluate to null if any key column is null. A key with no columns maps to a constant.
    """
    if not columns:
        return {(0, LongType()): "0L"}
    not_null_expr = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return {
        (
            position,
            data_type,
        ): f"IF({not_null_expr}, {cast(quoted(name), data_type)}, NULL)"
        for position, (name, data_type) in enumerate(zip(columns, types))
    }


def check_primary_keys(
    tables: Tables, primary_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each table's row count and whether it has a primary key.

    Also counts null-key rows, duplicate keys and surplus rows. These are null for tables without a primary key.
    """
    has_primary_key = F.col("table_name").isin(
        [table for table, columns in primary_keys.items() if columns]
    )
    return compute_key_stats(tables, primary_keys).select(
        "table_name",
        has_primary_key.alias("has_primary_key"),
        "row_count",
        F.when(has_primary_key, F.col("null_rows")).alias("null_key_rows"),
        F.when(has_primary_key, F.col("duplicate_keys")).alias("duplicate_keys"),
        F.when(has_primary_key, F.col("surplus_rows")).alias("surplus_rows"),
    )


def check_foreign_keys(tables: Tables, catalog: Catalog) -> DataFrame:
    """Count checked rows and orphans per foreign key. Orphan counts are null if the parent is not in the catalog."""
    constraints_df = create_local_df(
        get_session(tables),
        (
            (key.name, key.table, key.parent, key.parent in catalog)
            for key in catalog.foreign_keys
        ),
        "constraint_name string, table_name string, ref_table string, parent_known boolean",
    )
    return constraints_df.join(
        compute_key_stats(tables, {}, catalog.foreign_keys),
        ["constraint_name", "table_name"],
    ).selectExpr(
        *constraints_df.columns,
        "row_count - null_rows AS checked_rows",
        "IF(parent_known, orphan_rows, NULL) AS orphan_rows",
        "IF(parent_known, orphan_keys, NULL) AS orphan_keys",
    )


def audit_keys(tables: Tables, catalog: Catalog) -> DataFrame:
    """Return ``row_count``, ``distinct_keys``, ``orphan_rows`` and ``bad_key_rows`` for each table.

    An orphan row has at least one foreign key with no matching parent. A bad-key row is an orphan or has
    a duplicate primary key. Each row is counted once, however many constraints it violates. This requires
    joins, which run only for keys where ``compute_key_stats`` found violations.
    """
    primary_keys = {table: catalog[table].primary_key for table in tables}
    foreign_keys = [key for key in catalog.foreign_keys if key.table in tables]
    key_stats = {
        row[:2]: row
        for row in compute_key_stats(tables, primary_keys, foreign_keys).collect()
    }

    def audit_table(table: str) -> tuple:
        pk_stats = key_stats[table, ""]
        primary_key = primary_keys[table]
        violated_fks = [
            key
            for key in catalog.keys_of(table)
            if key_stats[table, key.name].orphan_rows
        ]
        orphan_count = (
            _count_bad_key_rows(tables, key_stats, table, violated_fks)
            if violated_fks
            else 0
        )
        has_duplicates = primary_key and pk_stats.duplicate_keys
        bad_row_count = (
            _count_bad_key_rows(tables, key_stats, table, violated_fks, primary_key)
            if has_duplicates
            else orphan_count
        )
        return (
            table,
            pk_stats.row_count,
            pk_stats.distinct_keys if primary_key else None,
            orphan_count,
            bad_row_count,
        )

    schema = "table_name string, row_count bigint, distinct_keys bigint, orphan_rows bigint, bad_key_rows bigint"
    return create_local_df(get_session(tables), map(audit_table, tables), schema)


def _count_bad_key_rows(
    tables: Tables,
    key_stats: Mapping[tuple, Row],
    table: str,
    foreign_keys: Sequence[ForeignKey],
    unique_cols: Sequence[str] = (),
) -> int:
    """Count the rows that violate any of ``foreign_keys`` or have duplicate values in ``unique_cols``."""
    columns = list(
        map(
            quoted,
            dict.fromkeys(
                [*unique_cols, *(name for key in foreign_keys for name in key.columns)]
            ),
        )
    )
    key_counts_df = tables[table].groupBy(*columns).agg(F.expr("count(*) AS _rows"))
    violation_dfs = []
    for key in foreign_keys:
        parent_row_count = (
            key_stats[key.parent, ""].row_count if key.parent in tables else 0
        )
        violation_dfs.append(
            _find_orphans(key_counts_df, key, tables.get(key.parent), parent_row_count)
        )
    if unique_cols:
        non_null_df = key_counts_df.filter(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in unique_cols)
        )
        duplicates_df = (
            non_null_df.groupBy(*map(quoted, unique_cols))
            .agg(F.expr("sum(_rows) AS _uses"))
            .filter("_uses > 1")
        )
        violation_dfs.append(
            lookup_join(
                non_null_df,
                duplicates_df,
                unique_cols,
                key_stats[table, ""].duplicate_keys,
            ).filter("_uses > 1")
        )
    deduplicated_df = union_all(
        df.select(*columns, "_rows") for df in violation_dfs
    ).distinct()
    return deduplicated_df.selectExpr("coalesce(sum(_rows), 0)").first()[0]


def _find_orphans(
    df: DataFrame, key: ForeignKey, parent: DataFrame | None, parent_row_count: int
) -> DataFrame:
    """Return the rows whose foreign key has no null columns and no matching row in ``parent``."""
    non_null_df = df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key.columns)
    )
    if parent is None:
        return non_null_df
    parent_keys_df = (
        parent.select(*map(quoted, key.parent_columns)).toDF(*key.columns).distinct()
    )
    return lookup_join(
        non_null_df,
        parent_keys_df.selectExpr("*", "true AS _known"),
        key.columns,
        parent_row_count,
    ).filter("_known IS NULL")

"""Generate DataFrames from blueprints."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standin.functions.draws import RandomStream
from standin.functions.learned import sample_from_profile
from standin.functions.sql import (
    alias_expressions,
    cast,
    format_column_list,
    literal,
    quoted,
)
from standin.model.catalog import Catalog, ForeignKey, Table
from standin.model.profile import Profile
from standin.model.types import DeclaredType
from standin.operators.families import KeyGroupCache, KeyGroup, Parent, get_pool_sizes
from standin.operators.pools import ORDINAL_COL, KeyPool
from standin.plans.blueprint import POSITION_COL, Blueprint, ColumnExpressions
from standin.plans.rules import ValueRules

FEWEST_CELLS_PER_TASK = 200_000
MOST_CELLS_PER_TASK = 16_000_000

_SHUFFLE_PASSES = 2


def choose_num_partitions(spark: SparkSession, num_cells: int) -> int:
    """Choose enough partitions to use all cores and limit each output file to a few hundred megabytes."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_cells / FEWEST_CELLS_PER_TASK),
    )
    return max(1, parallelism, math.ceil(num_cells / MOST_CELLS_PER_TASK))


def generate_positions(
    spark: SparkSession, start: int, stop: int, partitions: int
) -> DataFrame:
    """Generate one row per ``POSITION_COL`` value in ``[start, stop)``, with a contiguous range in each partition."""
    return spark.range(start, stop, 1, partitions).toDF(POSITION_COL)


def evaluate_expressions(rows: DataFrame, expressions: ColumnExpressions) -> DataFrame:
    """Evaluate the shared subexpressions, then select the output columns."""
    if expressions.shared:
        rows = rows.selectExpr("*", *alias_expressions(expressions.shared))
    return rows.selectExpr(*alias_expressions(expressions.columns))


def with_foreign_keys(
    rows: DataFrame, blueprint: Blueprint, table: str, groups: Sequence[KeyGroup]
) -> DataFrame:
    """Add the key groups' columns to rows with a ``POSITION_COL``. Set their sizes with ``Blueprint.offering`` first.

    Identifying keys enumerate their pools. Each of their ordinals is then permuted, keyed on the
    others, so any prefix of the rows is a uniform sample of all combinations, without replacement.
    """
    if not groups:
        return rows
    groups_by_column = {f"_choice_{i}": group for i, group in enumerate(groups)}
    index_exprs = {
        name: blueprint.parent_position(group.key, POSITION_COL)
        for name, group in groups_by_column.items()
    }
    rows = rows.selectExpr("*", *alias_expressions(index_exprs))
    enumerated_columns = [
        name
        for name, group in groups_by_column.items()
        if group.key in blueprint.identifying_keys(table)
    ]
    for step, name in enumerate(
        enumerated_columns * min(_SHUFFLE_PASSES, len(enumerated_columns))
    ):
        permutation_key = ", ".join(
            [str(step), *(other for other in enumerated_columns if other != name)]
        )
        permuted_expr = blueprint.key_draws(
            groups_by_column[name].key, permutation_key
        ).permuted(name, groups_by_column[name].size)
        rows = rows.withColumn(name, F.expr(permuted_expr))
    for name, group in groups_by_column.items():
        rows = group.at(rows, name, lambda key: blueprint.key_draws(key, POSITION_COL))
    return rows.drop(*groups_by_column)


def with_generated_columns(
    rows: DataFrame,
    blueprint: Blueprint,
    table: str,
    columns: Sequence[str] | None,
    leading_exprs: Mapping[str, str],
) -> DataFrame:
    """Select ``leading_exprs`` (SQL by alias), then the table's columns, passing through those already in ``rows``."""
    expressions = blueprint.formulas(table, columns, rows.columns)
    return evaluate_expressions(
        rows,
        ColumnExpressions(expressions.shared, {**leading_exprs, **expressions.columns}),
    )


class Generation:
    """Generates the tables of a blueprint. Key pools shared by several tables are built once.

    Args:
        pools: Existing parent keys to sample from instead of generated ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        blueprint: Blueprint,
        pools: Mapping[ForeignKey, Parent] | None = None,
    ):
        self.spark = spark
        self.blueprint = blueprint
        self._pools = pools or {}
        self._generated_pool = cache(self._pool_of_formulas)
        self._families = KeyGroupCache(blueprint, self._parent_of)

    def table(
        self,
        table: str,
        *,
        columns: Sequence[str] | None = None,
        start: int = 0,
        stop: int | None = None,
        row_number: str | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Generate a table or a slice of it. See ``generate_table`` for the arguments."""
        row_count = self.blueprint.rows(table)
        stop = row_count if stop is None else stop
        if not start <= stop <= row_count:
            raise ValueError(
                f"rows {start} to {stop} are not within the {row_count} rows of {table}"
            )
        pooled_keys = [
            keys
            for keys in self.blueprint.families(table, columns)
            if any(map(self._is_pooled, keys))
        ]
        groups = [
            self._families[keys]
            for keys in pooled_keys
            if row_count or self._pools.keys() >= set(keys)
        ]
        blueprint = self.blueprint.offering(get_pool_sizes(groups))

        num_columns = len(
            blueprint.catalog[table].columns if columns is None else columns
        )
        partitions = partitions or choose_num_partitions(
            self.spark, (stop - start) * num_columns
        )
        rows = with_foreign_keys(
            generate_positions(self.spark, start, stop, partitions),
            blueprint,
            table,
            groups,
        )
        if not all(group.is_small for group in groups):
            # The join shuffled the rows; restore one contiguous position range per partition.
            partition_id = F.expr(
                f"int(({POSITION_COL} - {literal(start)}) div {literal((stop - start) // partitions + 1)})"
            )
            rows = rows.repartitionById(partitions, partition_id).sortWithinPartitions(
                POSITION_COL
            )
        return with_generated_columns(
            rows,
            blueprint,
            table,
            columns,
            {row_number: f"{POSITION_COL} + 1"} if row_number else {},
        )

    def _is_pooled(self, key: ForeignKey) -> bool:
        return key in self._pools or self.blueprint.needs_pool(key)

    def _parent_of(self, key: ForeignKey) -> Parent:
        if key in self._pools:
            return self._pools[key]
        if not self.blueprint.rows(key.parent):
            raise ValueError(
                f"{key.name}: {key.table} needs rows in its parent {key.parent}, which has none"
            )
        return self._generated_pool(key.parent, key.parent_columns)

    def _pool_of_formulas(self, table: str, columns: Sequence[str]) -> KeyPool:
        keys_df = self.table(table, columns=columns, row_number=ORDINAL_COL).withColumn(
            ORDINAL_COL, F.col(ORDINAL_COL) - 1
        )
        return KeyPool.indexed(keys_df, self.blueprint.rows(table))


def generate_table(
    spark: SparkSession,
    blueprint: Blueprint,
    table: str,
    *,
    columns: Sequence[str] | None = None,
    start: int = 0,
    stop: int | None = None,
    pools: Mapping[str, Parent] | None = None,
    row_number: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Generate a blueprint table in a single stage, without shuffles or Python UDFs, one row range per task.

    Joins are only needed for existing parents and for foreign keys that share a column. Such keys are sampled
    as a ``KeyGroup`` to preserve referential integrity. Keys of one-to-one and junction tables are always unique.

    Args:
        columns: Generate only these columns. Their values are the same as in the full table.
        start: Zero-based position of the first row. Any slice equals the same rows of the full table.
        stop: Exclusive end position. Defaults to the table's row count.
        pools: Existing parent keys to sample from instead of generated ones, by constraint name. They are
            joined before the other columns are generated, so only positions and keys are ever shuffled.
        row_number: Name of an extra leading column holding the one-based row number.
        partitions: Number of partitions. Does not affect the generated values.
    """
    keys_by_name = {key.name: key for key in blueprint.filled_keys(table)}
    generation = Generation(
        spark,
        blueprint,
        {keys_by_name[name]: pool for name, pool in (pools or {}).items()},
    )
    return generation.table(
        table,
        columns=columns,
        start=start,
        stop=stop,
        row_number=row_number,
        partitions=partitions,
    )


def generate_tables(spark: SparkSession, blueprint: Blueprint) -> dict[str, DataFrame]:
    """Return a lazy DataFrame for every table of the blueprint, parents first."""
    generation = Generation(spark, blueprint)
    return {table: generation.table(table) for table in blueprint.tables}


def generate_like(
    source: DataFrame,
    name: str,
    primary_key: Sequence[str] = (),
    not_null: Collection[str] = (),
    rows: int | None = None,
    rules: ValueRules | None = None,
) -> DataFrame:
    """Generate a synthetic table with the schema and, by default, the row count of ``source``, using none of its values."""
    catalog = Catalog([Table.like(name, source.schema, primary_key, not_null)])
    blueprint = Blueprint(
        catalog, {name: source.count() if rows is None else rows}, rules
    )
    return generate_table(source.sparkSession, blueprint, name)


def generate_children(
    parents: DataFrame,
    child: Table,
    parent_key: Sequence[str],
    counter: str,
    per_parent: int,
    rules: ValueRules,
) -> DataFrame:
    """Generate a fixed number of ``child`` rows for each row of a batch or streaming DataFrame.

    Child rows inherit the ``parent_key`` columns and are numbered within each parent in ``counter``. All
    other values depend only on these two, not on when the parent arrives or on other parents.
    """
    if per_parent < 1:
        raise ValueError("every parent must get at least one child")
    id_columns = [*parent_key, counter]
    counter_expr = f"explode(sequence(1, {per_parent})) AS {quoted(counter)}"
    rng = rules.draws(child.name, format_column_list(id_columns))
    columns = {
        column.name: (
            cast(quoted(column.name), column.type.stored)
            if column.name in id_columns
            else rules.cell(child.name, column, rng)
        )
        for column in child.columns
    }
    return evaluate_expressions(
        parents.selectExpr(*map(quoted, parent_key), counter_expr),
        ColumnExpressions(rng.shared, columns),
    )


def sample_keys(
    spark: SparkSession,
    rows: int,
    pools: Mapping[tuple[str, ...], KeyPool],
    seed: int = 42,
) -> DataFrame:
    """Generate ``row_no`` and an independent sample from each pool. ``pools`` is keyed by output column names."""
    sampled_df = generate_positions(
        spark, 0, rows, choose_num_partitions(spark, rows * sum(map(len, pools)))
    )
    for columns, pool in pools.items():
        sampled_df = pool.draw(
            sampled_df,
            RandomStream(f"{seed}:keys:{','.join(columns)}", POSITION_COL),
            columns,
        )
    return sampled_df.selectExpr(
        f"{POSITION_COL} + 1 AS row_no",
        *(quoted(name) for columns in pools for name in columns),
    )


def draw_learned(
    spark: SparkSession,
    profile: Profile,
    table: str,
    schema: StructType,
    rows: int,
    seed: int = 42,
) -> DataFrame:
    """Generate ``row_no`` and independent samples from each column's profile; null only if it has no values."""
    rng = RandomStream(f"{seed}:{table}", POSITION_COL)
    columns = {"row_no": f"{POSITION_COL} + 1"}
    for field in schema:
        column_profile = profile.get((table, field.name))
        value_expr = column_profile and sample_from_profile(
            rng.stream(field.name), column_profile, DeclaredType.of_field(field)
        )
        columns[field.name] = cast(value_expr or "NULL", field.dataType)
    return evaluate_expressions(
        generate_positions(
            spark, 0, rows, choose_num_partitions(spark, rows * len(columns))
        ),
        ColumnExpressions(rng.shared, columns),
    )


def inject_nulls(
    rows: DataFrame,
    columns: Iterable[str],
    id_columns: Sequence[str],
    probability: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Set each value in ``columns`` to null with the given probability, deterministically based on ``id_columns``."""
    rng = RandomStream(f"{seed}:inject", format_column_list(id_columns))
    masked_exprs = {
        name: rng.stream(name).or_null(quoted(name), probability) for name in columns
    }
    return rows.selectExpr(
        *alias_expressions(
            {name: masked_exprs.get(name, quoted(name)) for name in rows.columns}
        )
    )

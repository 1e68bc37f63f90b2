"""Deterministic, hash-based sampling to a target size.

The same rule applies at every size. A row's content is hashed to a number ``u`` between 0 and 1, and
its ``i``-th duplicate is kept if some integer plus ``u`` lies between ``(i - 1) * p`` and ``i * p``. Every
row is therefore sampled with probability ``p``, and each group of duplicates is sampled proportionally to
within one row. Unlike ``DataFrame.sample``, the result does not depend on partitioning or row order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.draws import RandomStream
from standin.functions.sql import format_column_list, literal, quoted
from standin.operators.joins import lookup_join
from standin.session import checkpoint_with_metrics, materialize

DEFAULT_SAMPLE_SIZE = 5000
MIN_SAMPLE_PERCENT = 0.1
COPIES_PER_TASK = 100_000
SMALL_GROUP_SIZE = 4


class Sample(NamedTuple):
    """Sampled rows, with the source table's row count and the sampling percentage."""

    rows: DataFrame
    total_rows: int
    percent: float


def sample_percent(total_rows: int, size: int = DEFAULT_SAMPLE_SIZE) -> float:
    """Return the sampling percentage to two decimals: 100 for up to ``2 * size`` rows, and never below 0.1."""
    if total_rows <= 2 * size:
        return 100.0
    basis_points = (2 * 10_000 * size + total_rows) // (2 * total_rows)
    return max(MIN_SAMPLE_PERCENT, basis_points / 100)


def draw_sample(
    rows: DataFrame,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 42,
    total_rows: int | None = None,
) -> Sample:
    """Sample about ``size`` rows and materialize them so that later passes do not rescan the table.

    A group of ``n`` duplicates contributes rows only if ``u < n * p``. Small groups are prefiltered
    without a shuffle, and larger ones are found by counting hashes. As a result, only about
    ``SMALL_GROUP_SIZE`` times the sample size is shuffled as full rows.

    Args:
        total_rows: The table's row count, if the source can provide it more cheaply than a scan.
    """
    row_count = rows.count() if total_rows is None else total_rows
    percent = sample_percent(row_count, size)
    if percent == 100:
        return Sample(rows, row_count, percent)
    fraction = literal(percent / 100)
    columns = list(map(quoted, rows.columns))
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_input = ", ".join(
        [format_column_list(rows.columns), *(f"{column} IS NULL" for column in columns)]
    )
    hashed_df = rows.selectExpr(
        "*", f"{RandomStream(f'{seed}:sample', hash_input).real()} AS _draw"
    )

    large_groups_df = hashed_df.groupBy("_draw").agg(F.count("*").alias("_copies"))
    large_groups_df, metrics = checkpoint_with_metrics(
        large_groups_df.filter(
            f"_copies > {SMALL_GROUP_SIZE} AND _draw < _copies * {fraction}"
        ),
        rows=F.count("*"),
    )
    candidates_df = lookup_join(
        hashed_df, large_groups_df, ["_draw"], metrics["rows"]
    ).filter(f"_draw < nvl(_copies, {SMALL_GROUP_SIZE}) * {fraction}")
    groups_df = candidates_df.groupBy(*columns, "_draw").agg(
        F.expr(f"ceil(count(*) * {fraction} - _draw) AS _kept")
    )

    # Split very large groups into blocks so that exploding them back into rows is spread across tasks.
    blocks_df = groups_df.filter("_kept > 0").selectExpr(
        "*", f"explode(sequence(1, _kept, {COPIES_PER_TASK})) AS _first"
    )
    copies_expr = f"explode(sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _kept))) AS _copy"
    sample_df, _ = materialize(
        blocks_df.repartition("_draw", "_first")
        .selectExpr(*columns, copies_expr)
        .drop("_copy")
    )
    return Sample(sample_df, row_count, percent)

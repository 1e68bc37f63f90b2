"""Assign global row numbers in a given order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.functions.sql import COUNTER_BITS, long_array_literal, quoted
from standin.session import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` with a 0-based row number column. The ``order_by`` columns must uniquely identify each row.

    Each task sorts and counts one range partition, and only the partition sizes are collected to the driver.
    Row numbers therefore depend only on the data, not on its partitioning, and a hot value in the first
    sort column can span multiple partitions.

    Returns:
        The materialized DataFrame, and a dict with the row count as ``rows`` plus the named aggregates.
    """
    id_col = quoted(name)
    sorted_df = df.orderBy(*map(quoted, order_by)).withColumn(
        name, F.monotonically_increasing_id()
    )
    materialized_df, metrics = materialize(
        sorted_df, rows=F.count("*"), last_place=F.max(id_col), **aggregates
    )
    if metrics.pop("last_place") in (None, metrics["rows"] - 1):
        return materialized_df, metrics
    partition_id_expr = f"shiftright({id_col}, {COUNTER_BITS})"
    partition_sizes = dict(
        materialized_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets_expr = long_array_literal(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=0
        )
    )
    return (
        materialized_df.withColumn(
            name,
            F.expr(
                f"{offsets_expr}[{partition_id_expr}] + ({id_col} & {2**COUNTER_BITS - 1})"
            ),
        ),
        metrics,
    )

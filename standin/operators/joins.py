"""Skew-tolerant joins that only broadcast data known to be small."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from standin.functions.sql import quoted

BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 16
HOT_KEYS = 10_000
HOT_KEY_ROWS = 100_000
NUM_SALTS = 64


def _variable_widths(df: DataFrame) -> list[Column]:
    """Return a byte-length expression for each variable-width column."""
    widths = []
    for field in df.schema:
        column = F.col(quoted(field.name))
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.octet_length(column))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            widths.append(F.octet_length(F.to_json(column)))
    return widths


def fits_broadcast(df: DataFrame, count: int) -> bool:
    """Check whether any ``count`` rows of the DataFrame fit within ``BROADCAST_BYTES``.

    Fixed-width columns are sized from the schema. String, binary and nested columns are measured from the data.
    """
    remaining_bytes = BROADCAST_BYTES - count * BYTES_PER_FIELD * len(df.columns)
    widths = _variable_widths(df)
    if remaining_bytes < 0 or not widths or not count:
        return remaining_bytes >= 0
    upper_bounds = (
        F.least(F.sum(width), F.max(width).cast("long") * count) for width in widths
    )
    return sum(size or 0 for size in df.agg(*upper_bounds).first()) <= remaining_bytes


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of at most ``count`` rows if it fits. Otherwise a join will shuffle it."""
    return F.broadcast(df) if fits_broadcast(df, count) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], lookup_count: int
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which has at most ``lookup_count`` narrow rows, one per join key.

    The lookup table is broadcast if it fits. Otherwise only its entries for hot keys are broadcast, so rows
    with those keys, including a hot null key, are never shuffled; if even those entries are too wide, the hot
    keys are salted. Each key left for the regular shuffle join has at most 100,000 rows, or 1/10,000 of all rows.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df, lookup_count):
        return rows.join(F.broadcast(lookup_df), join_keys, "left")

    # Identify hot keys by their fixed-width hashes. Cast to a common type so that equal keys hash equally.
    key_hash = F.xxhash64(
        *(
            F.col(quoted(name)).try_cast(lookup_df.schema[name].dataType)
            for name in join_keys
        )
    )
    hash_col, salt_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("hot", "salt"))
    key_counts_df = (
        rows.groupBy(key_hash.alias(hash_col))
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS)
    )
    hot_keys_df = F.broadcast(
        key_counts_df.orderBy(F.desc("count"), hash_col).limit(HOT_KEYS).drop("count")
    )
    hot_rows_df, hot_lookup_df = (
        df.join(hot_keys_df, key_hash == F.col(hash_col), "left_semi")
        for df in (rows, lookup_df)
    )
    if fits_broadcast(lookup_df, HOT_KEYS):
        joined_df = hot_rows_df.join(F.broadcast(hot_lookup_df), join_keys, "left")
    else:
        salted_lookup_df = hot_lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        joined_df = (
            hot_rows_df.withColumn(salt_col, F.spark_partition_id() % NUM_SALTS)
            .join(salted_lookup_df, [*join_keys, salt_col], "left")
            .drop(salt_col)
        )
    return joined_df.unionByName(
        rows.join(hot_keys_df, key_hash == F.col(hash_col), "left_anti").join(
            lookup_df, join_keys, "left"
        )
    )

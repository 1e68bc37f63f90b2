"""Look up an incoming batch's keys in a large stored table without shuffling that table.

The keys are inserted into a split-block Bloom filter (Putze et al., 2007): each key hashes to one block
of eight 64-bit words and sets one bit per word. Each block is a row of a small table, so the filter is
built with an aggregation and probed with a broadcast join. An exact comparison then removes false positives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, TimestampNTZType

from standin.functions.sql import cast, format_column_list, literal, quoted
from standin.operators.joins import lookup_join
from standin.operators.key_checks import common_type
from standin.session import checkpoint_with_metrics, run_concurrently

MOST_BLOCKS = 2**20
"""Maximum number of blocks in the broadcast Bloom filter, at 72 bytes per block."""

# The false positive rate is about one in a million at the target load, and about 30% at the maximum load.
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 8, 128

_WORDS_PER_BLOCK = 8


def prefilter_by_keys(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``stored_df`` that match a row of ``keys``, plus some false positives.

    Both inputs must contain only key columns, in the same order. The stored rows are not shuffled. If the
    first column is numeric or temporal, a range predicate is also pushed down so that files and databases
    can skip data. The result has the column names of ``keys``, cast to types common to both inputs. If there
    are too many keys, the Bloom filter is skipped and its work is left to the exact comparison.
    """
    key_cols = [f"_key_{i}" for i in range(len(keys.columns))]
    types = [
        common_type([key_field.dataType, stored_field.dataType])
        for key_field, stored_field in zip(keys.schema, stored_df.schema, strict=True)
    ]
    cast_exprs = [
        f"{cast(name, data_type)} AS {name}" for name, data_type in zip(key_cols, types)
    ]
    lookup_keys_df, candidates_df = (
        df.toDF(*key_cols).selectExpr(*cast_exprs).filter(all_not_null_expr(key_cols))
        for df in (keys, stored_df)
    )
    if stored_df.isEmpty():
        return candidates_df.toDF(*keys.columns)

    # Collect the bounds as strings so that calendar and time zone conversions cannot alter them.
    key_count, *bounds = lookup_keys_df.selectExpr(
        "count(*)", "string(min(_key_0))", "string(max(_key_0))"
    ).first()
    if not key_count:
        return candidates_df.limit(0).toDF(*keys.columns)
    # Skip the range predicate for strings: a database would apply its own collation and could drop matches.
    if isinstance(types[0], (LongType, DecimalType, DateType, TimestampNTZType)):
        lower_bound, upper_bound = (cast(literal(bound), types[0]) for bound in bounds)
        candidates_df = candidates_df.filter(
            f"_key_0 >= {lower_bound} AND _key_0 <= {upper_bound}"
        )
    if key_count <= MOST_BLOCKS * MOST_KEYS_PER_BLOCK:
        candidates_df = _apply_bloom_filter(
            candidates_df,
            lookup_keys_df,
            min(MOST_BLOCKS, key_count // KEYS_PER_BLOCK + 1),
        )
    return candidates_df.toDF(*keys.columns)


def flag_existing_keys(
    rows: DataFrame, lookups: Mapping[str, tuple[Sequence[str], DataFrame]]
) -> DataFrame:
    """Add a boolean column per lookup that indicates whether the given columns match one of its stored keys.

    A key with any null column never matches. ``rows`` is scanned several times, so it should be materialized.
    Shuffle size scales with the size of ``rows``, and a hot key does not overload a single task.
    """

    def find_candidate_keys(flag_col: str) -> tuple[DataFrame, dict]:
        columns, stored_df = lookups[flag_col]
        candidates_df = prefilter_by_keys(
            stored_df, rows.select(*map(quoted, columns))
        ).distinct()
        return checkpoint_with_metrics(
            candidates_df.withColumn(flag_col, F.lit(True)), rows=F.count("*")
        )

    flagged_df = rows
    for flag_col, (candidates_df, metrics) in zip(
        lookups,
        run_concurrently(
            rows.sparkSession,
            (partial(find_candidate_keys, flag_col) for flag_col in lookups),
        ),
    ):
        flagged_df = lookup_join(
            flagged_df, candidates_df, lookups[flag_col][0], metrics["rows"]
        )
    return flagged_df.selectExpr(
        *map(quoted, rows.columns),
        *(f"{flag_col} IS NOT NULL AS {flag_col}" for flag_col in lookups),
    )


def all_not_null_expr(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when none of the columns is null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def _apply_bloom_filter(
    stored_df: DataFrame, keys: DataFrame, num_blocks: int
) -> DataFrame:
    def add_hash_columns(df: DataFrame, prefix: str) -> DataFrame:
        hashed_df = df.selectExpr(
            "*", f"xxhash64({format_column_list(df.columns)}) AS bits"
        )
        return hashed_df.selectExpr(
            "*", f"pmod(xxhash64(bits), {num_blocks}) AS {prefix}_block"
        )

    masks = {
        f"word_{i}": f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_df = add_hash_columns(keys, "filter").groupBy("filter_block").agg(*word_aggs)
    join_condition = " AND ".join(
        [
            "own_block = filter_block",
            *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
        ]
    )
    return (
        add_hash_columns(stored_df, "own")
        .join(F.broadcast(bloom_df), F.expr(join_condition), "left_semi")
        .select(*stored_df.columns)
    )

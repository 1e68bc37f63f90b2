"""Sample foreign key values from the keys of stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from standin.functions.draws import RandomStream
from standin.functions.sql import format_column_list, quoted
from standin.operators.joins import BROADCAST_BYTES, BYTES_PER_FIELD, lookup_join
from standin.operators.membership import all_not_null_expr
from standin.operators.numbering import add_row_numbers
from standin.session import union_all

ORDINAL_COL = "_ordinal"


@dataclass(frozen=True)
class KeyPool:
    """Distinct keys with contiguous 0-based ordinals, so that keys can be sampled uniformly by ordinal.

    Attributes:
        keys: ``ORDINAL_COL`` followed by the key columns.
        byte_size: Estimated broadcast size. May exclude string data if the pool is far too large to broadcast.
    """

    keys: DataFrame
    size: int
    byte_size: int

    @classmethod
    def of(cls, *source_dfs: DataFrame) -> KeyPool:
        """Build a pool from the ``distinct_complete_keys`` of DataFrames that contain only key columns, in the same order.

        The pool is materialized once, however many tables sample from it. Its ordinals depend only on
        the set of keys, not on how they were stored.

        Raises:
            ValueError: No keys remain after filtering.
        """
        pool = cls.ranking(distinct_complete_keys(*source_dfs))
        if not pool.size:
            raise ValueError("cannot draw from an empty key pool")
        return pool

    @classmethod
    def ranking(cls, keys: DataFrame) -> KeyPool:
        """Materialize a pool, possibly empty, from already distinct keys. Ordinals follow ascending key order."""
        keys = _with_positional_names(keys)
        numbered_df, metrics = add_row_numbers(
            keys, keys.columns, ORDINAL_COL, text_bytes=_text_bytes(keys)
        )
        fixed_bytes = metrics["rows"] * BYTES_PER_FIELD * len(numbered_df.columns)
        return cls(
            numbered_df.select(ORDINAL_COL, *keys.columns),
            metrics["rows"],
            fixed_bytes + metrics["text_bytes"],
        )

    @classmethod
    def indexed(cls, keys: DataFrame, size: int) -> KeyPool:
        """Build a pool from ``size`` distinct keys whose first column is already the ordinal, such as generated keys."""
        keys = keys.toDF(ORDINAL_COL, *_key_names(len(keys.columns) - 1))
        byte_size = size * BYTES_PER_FIELD * len(keys.columns)
        if 0 < byte_size <= BROADCAST_BYTES and _byte_length_exprs(keys):
            byte_size += keys.agg(_text_bytes(keys)).first()[0]
        return cls(keys, size, byte_size)

    @property
    def is_small(self) -> bool:
        """Whether the pool's measured size is within the broadcast threshold."""
        return self.byte_size <= BROADCAST_BYTES

    def extended(self, other: KeyPool) -> KeyPool:
        """Return this pool with ``other`` appended, preserving this pool's ordinals. The pools must be disjoint."""
        shifted_df = other.keys.withColumn(ORDINAL_COL, F.col(ORDINAL_COL) + self.size)
        return KeyPool(
            self.keys.union(shifted_df),
            self.size + other.size,
            self.byte_size + other.byte_size,
        )

    def draw(
        self, rows: DataFrame, rng: RandomStream, columns: Sequence[str]
    ) -> DataFrame:
        """Sample one full key per row, uniformly and with replacement, and add it as ``columns``."""
        return self.at(rows, rng.below(self.size), columns)

    def at(
        self,
        rows: DataFrame,
        ordinal_expr: str,
        columns: Sequence[str],
        skewed: bool = False,
    ) -> DataFrame:
        """Add the key at the SQL ``ordinal_expr`` to each row. Any ``columns`` already in ``rows`` are left unchanged.

        Small pools use a broadcast join and large pools a regular join. Set ``skewed`` if the ordinals may
        be skewed, so that rows with the most frequent ordinals are joined without being shuffled.

        Raises:
            ValueError: The pool is empty.
        """
        if not self.size:
            raise ValueError("cannot draw from an empty key pool")
        keys = self.keys.toDF(ORDINAL_COL, *columns).drop(*rows.columns)
        with_ordinal_df = rows.selectExpr("*", f"{ordinal_expr} AS {ORDINAL_COL}")
        if skewed and not self.is_small:
            return lookup_join(with_ordinal_df, keys, [ORDINAL_COL], self.size).drop(
                ORDINAL_COL
            )
        return with_ordinal_df.join(
            F.broadcast(keys) if self.is_small else keys, ORDINAL_COL
        ).drop(ORDINAL_COL)


def distinct_complete_keys(*source_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate the keys of the DataFrames, dropping keys with any null or empty column."""
    keys = union_all(map(_with_positional_names, source_dfs))
    non_empty_exprs = (f"{length_expr} > 0" for length_expr in _byte_length_exprs(keys))
    return keys.filter(
        " AND ".join([all_not_null_expr(keys.columns), *non_empty_exprs])
    ).distinct()


def _key_names(count: int) -> list[str]:
    return [f"_key_{i}" for i in range(count)]


def _with_positional_names(keys: DataFrame) -> DataFrame:
    return keys.toDF(*_key_names(len(keys.columns)))


def _byte_length_exprs(keys: DataFrame) -> list[str]:
    variable_length_cols = (
        field.name
        for field in keys.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    )
    return [f"bigint(octet_length({name}))" for name in variable_length_cols]


def _text_bytes(keys: DataFrame) -> Column:
    """Return an aggregate of the total bytes in string, binary and array columns, measuring arrays as JSON."""
    array_cols = (
        field.name for field in keys.schema if isinstance(field.dataType, ArrayType)
    )
    size_exprs = [
        "0L",
        *_byte_length_exprs(keys),
        *(f"nvl(octet_length(to_json({name})), 0)" for name in array_cols),
    ]
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def all_null_expr(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all of the columns are null."""
    return " AND ".join(f"{quoted(name)} IS NULL" for name in columns)


def backfill(
    rows: DataFrame,
    columns: Sequence[str],
    pool: KeyPool,
    id_columns: Sequence[str],
    seed: int,
) -> DataFrame:
    """Fill a null foreign key, such as a deferred one, with keys sampled from the pool.

    Rows with a value in any of ``columns`` pass through unchanged and are not shuffled. The
    sampled key depends on the row's ``id_columns``.
    """
    rng = RandomStream(
        f"{seed}:backfill:{','.join(columns)}", format_column_list(id_columns)
    )
    filled_df = pool.draw(
        rows.filter(all_null_expr(columns)).drop(*columns), rng, columns
    ).to(rows.schema)
    return rows.filter(f"NOT ({all_null_expr(columns)})").unionByName(filled_df)

"""A key pool that persists between runs and grows incrementally with its parent table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.sql import quoted
from standin.operators.membership import prefilter_by_keys
from standin.operators.pools import ORDINAL_COL, KeyPool, distinct_complete_keys
from standin.sources.tables import StoredTable

POOL_POSITION_COL = "pool_position"


class StoredPool:
    """Distinct keys stored in a folder, each with a stable ``POOL_POSITION_COL``. Not safe for concurrent writers.

    Positions are contiguous and 0-based, ordered by delivery and then by key.
    Child tables sample by stored position, so they need neither a parent scan nor a sort.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    @property
    def size(self) -> int:
        """The number of keys in the pool."""
        return self._table.row_count()

    def deliveries(self) -> set[str | None]:
        """Return the names of the deliveries that have added keys."""
        return set(self._table.tags())

    def register(self, keys_df: DataFrame, delivery: str | None = None) -> int:
        """Append the ``distinct_complete_keys`` of ``keys_df`` that are not yet in the pool, and return their count.

        The append is atomic and idempotent, and rewrites no existing files. Existing keys are prefiltered
        before the join, so the shuffle is roughly the size of the incoming keys.

        Args:
            delivery: A tag that ``read`` can use to select the keys added by this call.
        """
        new_keys_df = distinct_complete_keys(keys_df)
        current_size = self.size
        if current_size:
            new_keys_df = new_keys_df.join(
                prefilter_by_keys(self.read().drop(POOL_POSITION_COL), keys_df).toDF(
                    *new_keys_df.columns
                ),
                new_keys_df.columns,
                "anti",
            )
        new_key_pool = KeyPool.ranking(new_keys_df)
        if not new_key_pool.size:
            return 0
        indexed_df = new_key_pool.keys.withColumn(
            ORDINAL_COL, F.col(ORDINAL_COL) + current_size
        ).toDF(POOL_POSITION_COL, *keys_df.columns)
        if current_size:
            schema = self._table.read([]).schema
            indexed_df = indexed_df.toDF(*schema.names).select(
                *(F.col(quoted(field.name)).cast(field.dataType) for field in schema)
            )
        return self._table.append(indexed_df, delivery)

    def read(self, delivery: str | None = None) -> DataFrame:
        """Read a snapshot of the positions and keys, optionally limited to those added by ``delivery``."""
        return self._table.read(self._table.paths(delivery))

    def pool(self) -> KeyPool:
        """Return a snapshot of the keys that any number of child tables can sample from.

        Raises:
            ValueError: No keys are registered.
        """
        paths = self._table.paths()
        if not paths:
            raise ValueError(
                f"cannot draw from the empty key pool at {self._table.path}"
            )
        return KeyPool.indexed(self._table.read(paths), self._table.row_count(paths))


def sync_key_pool(table: StoredTable, columns: Sequence[str], path: str) -> KeyPool:
    """Update and return a stored table's key pool under ``path``, reading only new loads. The pool may be empty.

    Pools are append-only, so a new version is created once a load is removed from the table, e.g. by an overwrite.
    """
    load_paths = {
        load_path.removeprefix(f"{table.path}/"): load_path
        for load_path in table.paths()
    }
    pool_versions = (
        StoredPool(table.spark, f"{path}/{version}") for version in count(1)
    )
    stored_pool = next(
        pool for pool in pool_versions if pool.deliveries() <= set(load_paths)
    )
    registered_loads = stored_pool.deliveries()
    key_cols = list(map(quoted, columns))
    for name, load_path in load_paths.items():
        if name not in registered_loads:
            stored_pool.register(table.read([load_path]).select(*key_cols), name)
    return (
        stored_pool.pool()
        if stored_pool.size
        else KeyPool.ranking(table.read([]).select(*key_cols))
    )

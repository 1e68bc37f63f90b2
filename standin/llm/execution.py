"""Spark execution helpers for the corpus operators: input columns, Arrow batching and executor setup."""

from __future__ import annotations

import ctypes
import functools
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from standin.session import new_scratch_path
from standin.sources.files import Folder

# Small blocks keep their arrays in the CPU cache. Large blocks amortize high per-block or per-word overhead.
BLOCK_BYTES = 2**17
LARGE_BLOCK_BYTES = 2**21
ARROW_BATCH_BYTES = 5 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the SHA-256 of the sanitized text, a safe join key even when ids are null or duplicated."""
    return F.unhex(F.sha2(sanitized_text(), 256))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, so input columns cannot collide with intermediate ones."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def compute_bucket_count(
    spark: SparkSession, total: int | None, bucket_size: int
) -> int:
    """Return ``ceil(total / bucket_size)``, or the number of shuffle partitions if that is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-(total or 0) // bucket_size),
    )


@functools.cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless it is already configured.

    Each batch is copied several times, off-heap and in the worker, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for path in sorted([*package_dir.rglob("*.py"), *package_dir.rglob("*.yaml")]):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, f"{package_dir.name}.zip", buffer.getvalue())
    )


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared scratch directory under a unique name based on ``name``, and return its path."""
    stem, _, suffix = name.partition(".")
    folder, _, unique_name = f"{new_scratch_path(spark, stem)}.{suffix}".rpartition("/")
    Folder(spark, folder).write_bytes(unique_name, content)
    return f"{folder}/{unique_name}"


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``max_bytes`` of ``text`` to bound the size of a task's arrays."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(
                    end_offsets,
                    (end_offsets[start - 1] if start else 0) + max_bytes,
                    "right",
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def release_memory() -> None:
    """Return freed memory to the OS, since workers are reused across tasks.

    Also switches Arrow to the system allocator, so that Arrow and NumPy share one heap afterwards.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts keyed by the column names of ``schema``."""
    prepare_workers(rows.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows. Columns of ``schema`` that it does not return are passed through."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, max_bytes):
            yield dict(zip(block.column_names, block.columns)) | func(block)

    return map_batches(rows, process_blocks, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    prepare_workers(rows.sparkSession)
    build_batch = _make_batch_builder(schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )

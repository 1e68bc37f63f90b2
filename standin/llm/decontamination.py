"""Find benchmark items in a corpus within a maximum edit distance, using the pigeonhole principle (see ``item_index``).

The corpus is scanned twice regardless of benchmark size: once to search, and once to join the matches
back to each row. Items are indexed in shards of bounded size, stored on the executors' local disks.
Each task normalises a block of texts once and searches it against each shard in turn.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.execution import (
    LARGE_BLOCK_BYTES,
    Columns,
    iter_blocks,
    unique_column_name,
    map_batches,
    write_shared_file,
    text_digest,
    select_id_and_text,
    sanitized_text,
)
from standin.llm.item_index import ItemIndex, ConcatenatedTexts
from standin.operators.joins import lookup_join
from standin.session import checkpoint_with_metrics

SHARD_BYTES = 8 * 2**20
"""Approximate bytes of item text per index shard. Bounds memory use on the driver and in each task."""


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, max_edit_percent: int = 10
) -> DataFrame:
    """Return each document's ``doc_id`` and ``leaks``: the ``distance``, ``item_id`` and ``length`` of each match.

    Full documents and items are lowercased before matching, and each run of ASCII punctuation and
    whitespace is collapsed to one space. Every item containing any other character is searched for,
    however short; use its normalised length to identify possible chance matches. Leaks are sorted by
    edit distance, then id; for items that share an id, the closest match is kept. Each input row
    produces one output row, including duplicate rows and null ids; other columns are ignored. A null
    text is treated as empty and has no leaks.

    Args:
        benchmark_df: Benchmark items with ``item_id`` and ``text`` columns.
        max_edit_percent: Maximum edit distance as a percentage of the item's character count, rounded down.
    """
    annotated_df, leaks_column = _with_leaks(
        select_id_and_text(docs_df), benchmark_df, max_edit_percent
    )
    return annotated_df.select(
        "doc_id", F.coalesce(leaks_column, F.array()).alias("leaks")
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, max_edit_percent: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a leak, preserving all input columns."""
    annotated_df, leaks_column = _with_leaks(docs_df, benchmark_df, max_edit_percent)
    return annotated_df.filter(F.col(leaks_column).isNull()).drop(leaks_column)


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, max_edit_percent: int
) -> tuple[DataFrame, str]:
    """Add a column of each row's leaks (null if none), and return the DataFrame and the new column's name."""
    if not 0 <= max_edit_percent < 100:
        raise ValueError("max_edit_percent must be from 0 to 99")
    search = partial(
        _search_shards, list(_distribute_index_shards(benchmark_df, max_edit_percent))
    )
    schema = f"digest binary, item_id {benchmark_df.schema['item_id'].dataType.simpleString()}, distance int, length long"
    matches_df = map_batches(
        docs_df.select(text_digest().alias("digest"), sanitized_text().alias("text")),
        search,
        schema,
    )
    best_matches_df = matches_df.groupBy("digest", "item_id").agg(
        F.min(F.struct("distance", "item_id", "length")).alias("leak")
    )
    leaks_df, metrics = checkpoint_with_metrics(
        best_matches_df.groupBy("digest").agg(F.sort_array(F.collect_list("leak"))),
        n=F.count("*"),
    )
    join_key = unique_column_name(docs_df, "digest")
    leaks_column = unique_column_name(docs_df, "leaks")
    return (
        lookup_join(
            docs_df.withColumn(join_key, text_digest()),
            leaks_df.toDF(join_key, leaks_column),
            [join_key],
            metrics["n"],
        ).drop(join_key),
        leaks_column,
    )


def _distribute_index_shards(
    benchmark_df: DataFrame, max_edit_percent: int
) -> Iterator[str]:
    """Build an index per shard, distribute it with its item ids to the executors, and yield its file name."""
    items_df = benchmark_df.select("item_id", sanitized_text().alias("text")).distinct()
    items_df, metrics = checkpoint_with_metrics(
        items_df, bytes=F.sum(F.octet_length("text"))
    )
    num_shards = -(-(metrics["bytes"] or 0) // SHARD_BYTES)
    for shard_id in range(num_shards):
        shard_table = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        item_ids, texts = (column.combine_chunks() for column in shard_table.columns)
        path = write_shared_file(
            items_df.sparkSession,
            "items.pickle",
            pickle.dumps((ItemIndex(texts, max_edit_percent), item_ids)),
        )
        items_df.sparkSession.sparkContext.addFile(path)
        yield path.rpartition("/")[2]


def _search_shards(
    shard_files: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    @lru_cache(maxsize=1)
    def load_shard(file_name: str) -> tuple[ItemIndex, pa.Array]:
        return pickle.loads(Path(SparkFiles.get(file_name)).read_bytes())

    for block in iter_blocks(batches, LARGE_BLOCK_BYTES):
        concatenated_texts = ConcatenatedTexts.of(block["text"])
        for index, item_ids in map(load_shard, shard_files):
            text_indices, item_indices, distances = index.find(concatenated_texts).T
            match_columns = {
                "item_id": item_ids.take(item_indices),
                "distance": distances,
                "length": index.lengths[item_indices],
            }
            yield {"digest": block["digest"].take(text_indices), **match_columns}

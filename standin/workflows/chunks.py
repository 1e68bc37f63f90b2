"""Compact CSV chunks into ordered files, split large CSV files, and generate very large tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standin.functions.csv_fields import format_header
from standin.functions.keys import extract_key_counter, are_keys_ascending
from standin.functions.sql import quoted
from standin.operators.families import Parent
from standin.operators.generate import generate_table, choose_num_partitions
from standin.operators.joins import lookup_join
from standin.operators.pools import ORDINAL_COL, KeyPool
from standin.operators.records import RECORD_ID_COLS, get_data_records
from standin.plans.blueprint import Blueprint
from standin.session import run_concurrently, create_local_df, materialize
from standin.sources import csv
from standin.sources.csv_bytes import split_file, join_files, list_part_files
from standin.sources.csv_scan import CsvScan
from standin.sources.tables import StoredTable

CHUNK_ROWS = 500_000
FILES_PER_JOB = 256


def merge_chunks(chunks: DataFrame, path: str, files: int | None = None) -> None:
    """Write the chunks' records, unchanged and in order, to approximately ``files`` files with one header each.

    Duplicate and empty records are dropped. The header comes from the first chunk. File names sort in
    record order, and even a single large chunk is distributed across the files. By default the file
    count is derived from the total size in bytes. The text is shuffled once.
    """
    header, total_bytes = chunks.selectExpr(
        "min_by(csv_text, chunk_id) FILTER (WHERE record_no = 0)",
        "nvl(sum(octet_length(csv_text) + 1), 0)",
    ).first()
    files = files or max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / csv.BYTES_PER_FILE),
    )
    # Duplicates land in the same range partition, so deduplication needs no second shuffle.
    records_df = get_data_records(
        chunks.filter("csv_text != ''").repartitionByRange(files, *RECORD_ID_COLS)
    )
    csv.write_records(
        records_df.sortWithinPartitions(*RECORD_ID_COLS), header or "", path
    )


def read_merged(
    spark: SparkSession, files: Mapping[str, int], keep_cr: bool = True
) -> DataFrame:
    """Read the data records from one folder's files, as returned by ``list_part_files``.

    Each row has a 1-based ``record_position``, ``csv_text``, a 0-based ``file_no`` and ``file_bytes``.
    ``merge_chunks`` terminates records with LF, so by default a preceding CR is treated as part of the text.
    """
    scan = CsvScan.of(spark, list(files))
    counts_by_name = {
        file.rpartition("/")[2]: (file, count)
        for file, count in scan.record_counts().items()
    }
    file_stats = [
        (*counts_by_name.get(path.rpartition("/")[2], (path, 0)), size)
        for path, size in files.items()
    ]
    non_empty_files = [entry for entry in file_stats if entry[1]]
    offsets = accumulate((count for _, count, _ in non_empty_files), initial=0)
    offsets_df = create_local_df(
        spark,
        (
            (file, file_no, size, offset)
            for file_no, ((file, _, size), offset) in enumerate(
                zip(non_empty_files, offsets)
            )
        ),
        "file string, file_no int, file_bytes bigint, before bigint",
    )
    joined_df = lookup_join(
        scan.records(keep_cr).filter("record_no > 0"),
        offsets_df,
        ["file"],
        len(non_empty_files),
    )
    return joined_df.selectExpr(
        "before + record_no AS record_position", "csv_text", "file_no", "file_bytes"
    )


def load_and_cut(
    file: str, schema: StructType, table: StoredTable, path: str, max_bytes: int
) -> dict[str, int]:
    """Append a CSV file of any size to a table, and split it into independently loadable part files.

    Both steps share one scan for record boundaries. Returns the paths and sizes of the part files; see
    ``split_file`` for details. If the file ends inside a quoted field or has a record that does not fit
    the schema, nothing is loaded and no part files are written.
    """
    scan = CsvScan.of(table.spark, [file])
    staged = table.stage(scan.rows(schema))
    part_files = split_file(scan, path, max_bytes)
    table.publish(staged)
    return part_files


@dataclass(frozen=True)
class BulkTable:
    """A table backed by its merged files.

    Attributes:
        counter: SQL expression for the 1-based row number, if it can be derived from the key.
    """

    rows: DataFrame
    primary_key: tuple[str, ...]
    counter: str | None

    def key_pool(self) -> KeyPool:
        """Build a primary key pool for child tables to sample from. Counter keys are indexed without a shuffle."""
        key_cols = list(map(quoted, self.primary_key))
        if self.counter is None:
            return KeyPool.of(self.rows.select(*key_cols))
        keys_df, metrics = materialize(
            self.rows.selectExpr(f"{self.counter} - 1 AS {ORDINAL_COL}", *key_cols),
            rows=F.count("*"),
        )
        return KeyPool.indexed(keys_df, metrics["rows"])


def generate_in_bulk(
    spark: SparkSession,
    blueprint: Blueprint,
    table: str,
    path: str,
    pools: Mapping[str, Parent] | None = None,
    chunk_rows: int = CHUNK_ROWS,
    files: int | None = None,
) -> BulkTable:
    """Generate a table as independent CSV chunks, then merge them into files sorted by primary key.

    The chunks are written to ``path/chunks``, each covering its own key range in order; if any fails, Spark
    commits none of them. Counter keys are already sorted, and other keys are sorted during generation.
    Merging therefore only concatenates the bytes of consecutive chunks, into numbered folders in ``path/merged``.
    """
    table_def = blueprint.catalog[table]
    num_rows = blueprint.rows(table)
    if not table_def.primary_key:
        raise ValueError(f"{table} has no primary key to order its files by")
    files = files or max(
        spark.sparkContext.defaultParallelism,
        choose_num_partitions(spark, num_rows * len(table_def.columns)),
    )
    # Use the same number of chunks per file, so no stage ends with straggler tasks while other cores sit idle.
    num_partitions = files * max(1, math.ceil(num_rows / (chunk_rows * files)))
    generated_df = generate_table(
        spark, blueprint, table, pools=pools, partitions=num_partitions
    )
    if not (counter_expr := _monotonic_counter_expr(blueprint, table)):
        key_cols = list(map(quoted, table_def.primary_key))
        generated_df = generated_df.repartitionByRange(
            num_partitions, *key_cols
        ).sortWithinPartitions(*key_cols)
    csv.write_chunks(generated_df, f"{path}/chunks")

    chunk_paths = list(list_part_files(spark, f"{path}/chunks"))
    boundaries = sorted({len(chunk_paths) * i // files for i in range(files + 1)})
    chunk_groups = [
        chunk_paths[start:stop] for start, stop in zip(boundaries, boundaries[1:])
    ]
    groups_by_folder = {
        f"{path}/merged/{n:08d}": chunk_groups[n : n + FILES_PER_JOB]
        for n in range(0, len(chunk_groups), FILES_PER_JOB)
    }
    header_lines = format_header(table_def.schema.names).count("\n") + 1
    run_concurrently(
        spark,
        (
            partial(join_files, spark, groups, folder, header_lines)
            for folder, groups in groups_by_folder.items()
        ),
    )
    return BulkTable(
        csv.read_written(spark, list(groups_by_folder), table_def.schema),
        table_def.primary_key,
        counter_expr,
    )


def _monotonic_counter_expr(blueprint: Blueprint, table: str) -> str | None:
    """Return a SQL expression for the counter in the first key column, if that column is strictly increasing."""
    first_key_col = blueprint.catalog[table].column(
        blueprint.catalog[table].primary_key[0]
    )
    plain = blueprint.rules.plain
    is_counter = first_key_col in blueprint.counters(
        table
    ) and not blueprint.counts_combinations(table)
    is_ascending = is_counter and are_keys_ascending(
        table, first_key_col.type, blueprint.rows(table), plain
    )
    return (
        extract_key_counter(
            quoted(first_key_col.name), table, first_key_col.type, plain
        )
        if is_ascending
        else None
    )

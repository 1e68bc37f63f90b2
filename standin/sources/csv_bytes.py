"""Split CSV files by size and concatenate them at the byte level, without parsing fields or modifying records."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.sql import (
    PARTITION_ROW_INDEX,
    binary_search_floor,
    long_array_literal,
)
from standin.session import materialize, union_all
from standin.sources.csv_scan import CsvScan
from standin.sources.files import Folder

RECORDS_PER_BLOCK = 2**18


def split_id_expr(start: str, size: str, capacity: int, slack: int) -> str:
    """Build SQL for a record's non-decreasing output split ID, using only its ``start`` offset and ``size``.

    Offsets are divided into buckets of ``capacity - slack``, and the records that start in one bucket form a
    split. The last record may overflow into the slack; if it extends further, it gets its own split. Only a
    single-record split can therefore exceed ``capacity``, and no ID depends on earlier split boundaries.
    """
    bucket_size = max(1, capacity - slack)
    return f"(2 * (({start}) div {bucket_size}L) + int(({start}) % {bucket_size}L + {size} > {capacity}L))"


def list_part_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the paths and sizes of the Spark part files in a directory, in task order."""
    file_sizes = {
        name: size
        for name, size in Folder(spark, path).sizes().items()
        if name.startswith("part-")
    }
    sorted_names = sorted(
        file_sizes, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )
    return {f"{path}/{name}": file_sizes[name] for name in sorted_names}


def split_file(scan: CsvScan, path: str, max_bytes: int) -> dict[str, int]:
    """Split one scanned file into smaller files in a new directory, and return their paths and sizes in order.

    Each output file holds the header and one or more consecutive whole records, copied byte for byte, except
    that a missing final line ending is added. No file exceeds ``max_bytes`` unless it holds a single record,
    and the file count is at most twice the minimum. Split boundaries are computed from the record sizes,
    then the text is shuffled once, into one partition per output file.

    Raises:
        ValueError: The scan covers more than one file.
    """
    record_counts = scan.record_counts()
    if len(record_counts) > 1:
        raise ValueError(
            f"only one file can be cut at a time, not {len(record_counts)}"
        )
    if not any(record_counts.values()):
        return {}
    # The fast path stops at the file's first line. Only a multiline header needs the fallback.
    single_line_header = (
        scan.lines.filter("record_no = 0 AND is_whole").select("value").first()
    )
    header = (
        single_line_header or scan.records(keep_cr=True).filter("record_no = 0").first()
    )[-1] + "\n"
    split_starts = _find_split_starts(scan, max(1, max_bytes - len(header.encode())))

    output_split_expr = f"{binary_search_floor(split_starts, 'record_no')} AS piece"
    lines_df = scan.lines.filter("record_no > 0").selectExpr(
        output_split_expr, "split", "line", "value"
    )
    sorted_df = lines_df.repartitionById(
        len(split_starts), "piece"
    ).sortWithinPartitions("split", "line")
    text_col = F.concat(
        F.when(F.expr(PARTITION_ROW_INDEX) == 0, header).otherwise(""), "value"
    )
    sorted_df.select(text_col).write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )
    return list_part_files(scan.lines.sparkSession, path)


def _find_split_starts(scan: CsvScan, capacity: int) -> list[int]:
    """Return the first record number of each output split, using a running byte total computed per block."""
    line_sizes_df = scan.lines.filter("record_no > 0").selectExpr(
        f"record_no div {RECORDS_PER_BLOCK} AS block",
        "record_no",
        "octet_length(value) + 1 AS size",
    )
    # An oversized record fills exactly one split, so cap its size at the capacity.
    record_sizes_df = (
        line_sizes_df.repartition("block")
        .groupBy("block", "record_no")
        .agg(F.expr(f"least(sum(size), {capacity}) size"))
    )
    offset_in_block_expr = (
        "sum(size) OVER (PARTITION BY block ORDER BY record_no) - size AS start"
    )
    record_sizes_df, metrics = materialize(
        record_sizes_df.selectExpr("*", offset_in_block_expr), largest=F.max("size")
    )
    block_totals = sorted(record_sizes_df.groupBy("block").sum("size").collect())
    start_offset_expr = f"{long_array_literal(accumulate((total for _, total in block_totals), initial=0))}[block] + start"
    # Buckets either span at least half the capacity and yield one split, or span all of it and yield at most two.
    slack = metrics["largest"] - 1 if 2 * metrics["largest"] <= capacity else 0
    split_starts_df = record_sizes_df.groupBy(
        F.expr(split_id_expr(start_offset_expr, "size", capacity, slack))
    ).min("record_no")
    return sorted(first_record_no for _, first_record_no in split_starts_df.collect())


def join_files(
    spark: SparkSession,
    file_groups: Sequence[Sequence[str]],
    path: str,
    header_lines: int = 1,
) -> None:
    """Concatenate each group of files, in order, into one file in a new directory, keeping only the first header.

    A single task streams each group line by line, with no shuffle or sort and only one line in memory.
    """

    def read_lines(file_path: str, is_first: bool) -> DataFrame:
        text_df = spark.read.text(file_path, lineSep="\n")
        return (
            text_df
            if is_first
            else text_df.filter(
                f"_metadata.file_block_start > 0 OR {PARTITION_ROW_INDEX} >= {header_lines}"
            )
        )

    group_dfs = [
        union_all(
            read_lines(file_path, not index) for index, file_path in enumerate(group)
        ).coalesce(1)
        for group in file_groups
    ]
    # Spark would merge a union of only single-partition inputs into one task, so add an empty two-partition input.
    empty_df = spark.range(0, 1, 1, 2).filter("id < 0").selectExpr("'' AS value")
    union_all([*group_dfs, empty_df]).write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )

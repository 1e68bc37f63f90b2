"""Read and write CSV files in a format suitable for database bulk loads.

Null is written as an empty field and the empty string as ``""``. A field is quoted only if it contains
a comma, a quote or a line break. Whitespace is never trimmed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from standin.functions.csv_fields import (
    format_field,
    format_header,
    max_field_bytes,
    quote_field,
    parse_field_strict,
)
from standin.functions.sql import (
    PARTITION_ROW_INDEX,
    alias_expressions,
    quoted,
    balanced_sum,
)
from standin.session import run_concurrently
from standin.sources.csv_bytes import split_id_expr
from standin.sources.csv_scan import CsvScan
from standin.sources.files import Folder

BYTES_PER_FILE = 128 * 2**20
RECORDS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_SIZE_UNIT_BYTES = 32
_PIECE = "standin_piece"
_PIECES_FOLDER = "_pieces"


def write_csv(rows: DataFrame, path: str, max_bytes: int | None = None) -> None:
    """Write size-limited CSV files, each with a header, to a new directory. File names sort in row order.

    No file exceeds ``max_bytes`` (default ``BYTES_PER_FILE``) unless it holds a single record. Each
    task keeps a running byte count and rolls over to a new file before exceeding the limit. This takes
    one pass and no shuffle, even when row sizes vary.

    Raises:
        FileExistsError: The directory is not empty.
    """
    folder = Folder(rows.sparkSession, path)
    header = f"{format_header(rows.columns)}\n"
    if folder.names():
        raise FileExistsError(path)
    max_data_bytes = max(1, (max_bytes or BYTES_PER_FILE) - len(header.encode()))
    if _may_have_blank_lines(rows.schema):
        records_df = _format_single_column_records(rows)
        [max_record_bytes] = records_df.selectExpr(
            "nvl(max(octet_length(csv_text)), 0) + 1"
        ).first()
        write_records(
            records_df,
            format_header(rows.columns),
            path,
            max(1, max_data_bytes // max_record_bytes),
        )
        return

    _writer(
        _assign_splits(_format_fields(rows), max_data_bytes // _SIZE_UNIT_BYTES)
    ).partitionBy(_PIECE).csv(f"{path}/{_PIECES_FOLDER}")
    if not _flatten_split_files(rows.sparkSession, folder):
        folder.write_text("part-00000-00000000.csv", header)
    folder.write_text("_SUCCESS", "")


def write_chunks(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV like ``write_csv``, but with one file per partition, for input that is already suitably partitioned.

    With ``compressed``, the files are gzipped: ``read_written`` can read them, but ``read_csv`` cannot split them.
    A table with a single nullable column requires ``read_csv``, so it is never compressed.
    """
    if _may_have_blank_lines(rows.schema):
        write_records(
            _format_single_column_records(rows), format_header(rows.columns), path
        )
    else:
        _writer(_format_fields(rows)).options(
            maxRecordsPerFile=RECORDS_PER_FILE, **(_GZIP_OPTIONS if compressed else {})
        ).csv(path)


def write_records(
    records: DataFrame, header: str, path: str, records_per_file: int | None = None
) -> None:
    """Write the preformatted records in ``csv_text`` verbatim, in partition order, with the header in each file."""
    max_records = records_per_file or RECORDS_PER_FILE
    lines_df = records.select(
        F.concat(
            F.when(
                F.expr(PARTITION_ROW_INDEX) % max_records == 0, f"{header}\n"
            ).otherwise(""),
            "csv_text",
        )
    )
    lines_df.write.option("maxRecordsPerFile", max_records).text(path, lineSep="\n")


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files of any size or origin in parallel as typed rows. See ``CsvScan`` for the validation rules."""
    return CsvScan.of(spark, paths).rows(schema)


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of any size as unparsed records: ``file``, ``record_no`` (0 is the header) and ``csv_text``."""
    return CsvScan.of(spark, paths).records()


def read_written(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by this module as typed rows. Their size is bounded, so each is read once by a single task."""
    if _may_have_blank_lines(schema):
        return read_csv(spark, paths, schema)
    parse_exprs = {
        field.name: parse_field_strict(quoted(field.name), field) for field in schema
    }
    return read_fields(spark, paths, schema.names).selectExpr(
        *alias_expressions(parse_exprs)
    )


def read_fields(
    spark: SparkSession, paths: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Read files written by this module as string columns. Fails on a mismatched header or field count."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that appears in no file.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    reader = reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST")
    return reader.schema(
        StructType([StructField(name, StringType()) for name in column_names])
    ).csv(list(paths))


def _may_have_blank_lines(schema: StructType) -> bool:
    """Check for a single nullable column, whose nulls become blank lines that Spark's CSV writer and reader drop."""
    return len(schema) == 1 and schema[0].nullable


def _format_fields(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *alias_expressions(
            {
                field.name: format_field(quoted(field.name), field.dataType)
                for field in rows.schema
            }
        )
    )


def _format_single_column_records(rows: DataFrame) -> DataFrame:
    """Format a single-column DataFrame as CSV records in ``csv_text``."""
    return (
        _format_fields(rows)
        .selectExpr(quote_field(f"string({quoted(rows.columns[0])})"))
        .toDF("csv_text")
    )


def _writer(fields_df: DataFrame) -> DataFrameWriter:
    # Spark quotes a first field that starts with the comment character. Use the quote, which forces quoting anyway.
    return fields_df.write.options(
        **_CSV_OPTIONS, comment='"', nullValue="", emptyValue='""'
    )


def _assign_splits(fields_df: DataFrame, capacity_units: int) -> DataFrame:
    """Add each row's output split ID within its partition as ``_PIECE``, preserving row order.

    Sizes are in units of ``_SIZE_UNIT_BYTES``. A running total over a window would shuffle every row, so
    each row instead increments a per-partition counter once for every unit that it may occupy.
    """
    field_size_exprs = [
        max_field_bytes(quoted(field.name), field.dataType)
        for field in fields_df.schema
    ]
    row_size_expr = balanced_sum(
        [f"{len(field_size_exprs) + _SIZE_UNIT_BYTES - 1}L", *field_size_exprs]
    )
    end_offset_expr = f"aggregate(array_repeat(0, _ticks), 0L, (reached, tick) -> {PARTITION_ROW_INDEX} + 1)"
    return (
        fields_df.selectExpr(
            "*",
            f"int(least({row_size_expr} div {_SIZE_UNIT_BYTES}, {capacity_units + 1}L)) AS _ticks",
        )
        .selectExpr("*", f"{end_offset_expr} AS _end")
        .selectExpr(
            "*",
            f"{split_id_expr('_end - _ticks', '_ticks', capacity_units, capacity_units // 16)} AS {_PIECE}",
        )
        .sortWithinPartitions(_PIECE, "_end")
        .drop("_ticks", "_end")
    )


def _flatten_split_files(spark: SparkSession, folder: Folder) -> int:
    """Move files from the partition directories into ``folder``, named by task and split ID. Return the file count."""
    move_actions = []
    for partition_dir in Folder(spark, f"{folder.path}/{_PIECES_FOLDER}").names():
        if split_id := partition_dir.partition("=")[2]:
            for file_name in Folder(
                spark, f"{folder.path}/{_PIECES_FOLDER}/{partition_dir}"
            ).names():
                _, task_id, suffix = file_name.split("-", 2)
                new_name = f"part-{task_id}-{int(split_id):08d}-{suffix}"
                move_actions.append(
                    partial(
                        folder.move,
                        f"{_PIECES_FOLDER}/{partition_dir}/{file_name}",
                        new_name,
                    )
                )
    return len(run_concurrently(spark, move_actions))

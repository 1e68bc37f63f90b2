"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

A line starts a record if an even number of quotes precede it in its file. An initial scan aggregates each
input split to one row: its quote parity, and its record start counts for both possible initial states (inside
or outside a quoted field). Running totals over those rows give each split's actual state and record offset,
which later scans join to the lines. The text is never copied, and only multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standin.functions.csv_fields import split_record, parse_field_strict, unquote_field
from standin.functions.sql import (
    PARTITION_ROW_INDEX,
    alias_expressions,
    literal,
    quoted,
)
from standin.operators.joins import broadcast_if_small
from standin.session import checkpoint_with_metrics, create_local_df


@dataclass(frozen=True)
class CsvScan:
    """A set of CSV files, each with a header, whose record boundaries are resolved. Records may end in LF or CRLF.

    Attributes:
        lines: One row per line, with ``file``, ``record_no`` (0 is the header), ``value`` (without the LF) and
            ``is_whole`` (whether the line is a complete record). ``split`` and ``line`` give its order in the file.
        splits: One row per input split, with ``file`` and ``starts``, the number of records that start in it.
        has_line_breaks: Whether any record spans multiple lines.
    """

    lines: DataFrame
    splits: DataFrame
    has_line_breaks: bool

    @classmethod
    def of(cls, spark: SparkSession, paths: Sequence[str]) -> CsvScan:
        """Scan the given files or directories once to find the record boundaries.

        Raises:
            ValueError: A file ends inside a quoted field, for example because it is truncated or has a stray quote.
        """

        def count_preceding_lines(condition: str) -> str:
            # Each branch has its own counter, which increments only when that branch is evaluated.
            return (
                f"IF({condition}, {PARTITION_ROW_INDEX}, line - {PARTITION_ROW_INDEX})"
            )

        quote_parity_expr = """IF(contains(value, '"'), (octet_length(value) - octet_length(replace(value, '"'))) % 2, 0)"""
        lines_df = (
            _read_lines_with_fixed_splits(spark, paths)
            .selectExpr(
                "*",
                "xxhash64(file, split) AS split_id",
                f"{PARTITION_ROW_INDEX} AS line",
                f"{quote_parity_expr} AS flips",
            )
            .selectExpr("*", f"{count_preceding_lines('flips = 1')} % 2 AS parity")
            .selectExpr("*", f"{count_preceding_lines('parity = 0')} AS evens")
        )
        # ``own`` is the task-local quote parity of the lines that start a record in the split.
        preceding_starts_expr = "IF(own = 0, evens, line - evens)"
        running_window = "OVER (PARTITION BY file ORDER BY split)"
        first_line_aggs = (
            "min(line) AS line",
            "min(evens) AS evens",
            "min_by(parity, line) AS parity",
        )
        count_aggs = (
            "sum(flips) AS flips",
            "count_if(parity = 0) AS even",
            "sum(parity) AS odd",
        )
        splits_df, metrics = checkpoint_with_metrics(
            lines_df.groupBy("file", "split")
            .agg(*map(F.expr, first_line_aggs + count_aggs))
            .selectExpr(
                "*", f"(parity + sum(flips) {running_window} - flips) % 2 AS own"
            )
            .selectExpr(
                "*",
                "IF(own = 0, even, odd) AS starts",
                "sum(flips) OVER (PARTITION BY file) % 2 AS is_torn",
            )
            .selectExpr(
                "*",
                f"sum(starts) {running_window} - starts - {preceding_starts_expr} AS shift",
            ),
            rows=F.count("*"),
            flips=F.sum("flips"),
            torn=F.expr("min(IF(is_torn = 1, file, NULL))"),
        )
        if metrics["torn"]:
            raise ValueError(f"{metrics['torn']} ends inside a quoted field")

        split_offsets_df = splits_df.selectExpr(
            "xxhash64(file, split) AS split_id", "own", "shift"
        )
        numbered_lines_df = lines_df.join(
            broadcast_if_small(split_offsets_df, metrics["rows"]), "split_id"
        ).selectExpr(
            "file",
            "split",
            "line",
            "value",
            f"shift + {preceding_starts_expr} - int(parity != own) AS record_no",
            "parity = own AND flips = 0 AS is_whole",
        )
        return cls(
            numbered_lines_df,
            splits_df.select("file", "starts"),
            bool(metrics["flips"]),
        )

    def record_counts(self) -> dict[str, int]:
        """Return the number of data records in each non-empty file."""
        return dict(self.splits.groupBy("file").agg(F.sum("starts") - 1).collect())

    def records(self, keep_cr: bool = False) -> DataFrame:
        """Return unparsed records: ``file``, ``record_no`` (0 is the header) and ``csv_text`` without the line ending."""
        records_df = self.lines.filter("is_whole").selectExpr(
            "file", "record_no", "value AS csv_text"
        )
        if self.has_line_breaks:
            multiline_text_col = F.expr(
                "array_join(sort_array(collect_list(struct(split, line, value))).value, char(10))"
            )
            records_df = records_df.union(
                self.lines.filter("NOT is_whole")
                .groupBy("file", "record_no")
                .agg(multiline_text_col)
            )
        drop_last_byte_expr = (
            "string(substr(binary(csv_text), 1, octet_length(csv_text) - 1))"
        )
        text_without_cr = F.expr(
            f"IF(endswith(csv_text, char(13)), {drop_last_byte_expr}, csv_text)"
        )
        return (
            records_df
            if keep_cr
            else records_df.withColumn("csv_text", text_without_cr)
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Parse the data records into typed rows.

        The read fails on a mismatched header, a wrong field count, or a value that does not fit its column's type.
        """

        def raise_error_expr(message: str) -> str:
            return f"raise_error(concat({literal(f'{message} in record ')}, record_no, ' of ', file))"

        expected_header = literal(",".join(schema.names).replace('"', ""))
        header_check_expr = f"""IF(lower(replace(csv_text, '"')) = lower({expected_header}), array(), {raise_error_expr("wrong header")})"""
        # Use explode so that each record is split only once; Spark would inline a plain projection into later filters.
        raw_fields_expr = f"explode(IF(record_no > 0, array({split_record('csv_text')}), {header_check_expr})) AS raw"
        fields_df = self.records().selectExpr("file", "record_no", raw_fields_expr)
        fields_df = fields_df.filter(
            f"IF(size(raw) = {len(schema)}, true, {raise_error_expr('wrong number of fields')})"
        )
        unquote_exprs = {
            name: unquote_field(f"get(raw, {index})")
            for index, name in enumerate(schema.names)
        }
        parse_exprs = {
            field.name: parse_field_strict(quoted(field.name), field)
            for field in schema
        }
        return fields_df.selectExpr(*alias_expressions(unquote_exprs)).selectExpr(
            *alias_expressions(parse_exprs)
        )


def _read_lines_with_fixed_splits(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Read the files' lines with the same partitioning on every scan.

    Spark sizes input splits from the cores available at planning time and the config of the session that
    opened the files. Opening them in a dedicated session with a pinned config keeps the splits stable.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        if reader_session.conf.isModifiable(key) or not key.startswith("spark."):
            reader_session.conf.set(key, value)
    min_partitions_key = "spark.sql.files.minPartitionNum"
    reader_session.conf.set(
        min_partitions_key,
        spark.conf.get(min_partitions_key, None)
        or spark.sparkContext.defaultParallelism,
    )
    text_df = reader_session.read.text(list(paths), lineSep="\n")
    lines_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    # A union uses the session of its first DataFrame, so this rebinds the lines to the caller's session.
    return create_local_df(spark, [], "file string, split long, value string").union(
        lines_df
    )

"""Parallel reading and splitting of a large CSV file, and size-based rollover of output files."""

import csv as plain_csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standin import StoredTable, load_and_cut, read_csv, write_csv
from standin.session import create_local_df, get_shared_dir
from standin.sources import csv_bytes
from standin.sources.csv import read_records
from standin.sources.csv_bytes import split_file, join_files, list_part_files
from standin.sources.csv_scan import CsvScan
from tests.support import rows_of, count_shuffled_rows

SCHEMA = "id int, note string"
# Synthetic edge-case values. Some contain lines that look like records or like the header.
NOTES = [
    None,
    "",
    "plain",
    'say "hi"',
    "two\nlines",
    "\r\n7,seven\r\nid,note\r\n",
    '"\n"',
    "é😀\r",
    "\n" * 40,
]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def record(row_id, note, line_sep):
    field = (
        ""
        if note is None
        else note if note.isalnum() else '"' + note.replace('"', '""') + '"'
    )
    return f"{row_id},{field}{line_sep}".encode()


def delivered(folder, notes, line_sep="\r\n"):
    """Write an input CSV file and return its path, header and records."""
    header = f"id,note{line_sep}".encode()
    records = [record(*row, line_sep) for row in enumerate(notes)]
    (folder / "delivery.csv").write_bytes(header + b"".join(records))
    return str(folder / "delivery.csv"), header, records


def records_in(content):
    return len(list(plain_csv.reader(io.StringIO(content.decode(), newline="")))) - 1


def min_split_count(sizes, capacity):
    count, remaining = 0, 0
    for size in sizes:
        count, remaining = (
            (count, remaining - size)
            if size <= remaining
            else (count + 1, capacity - size)
        )
    return count


def bytes_under(folder):
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_single_multiline_csv_in_parallel(
    spark, tmp_path, small_splits, line_end
):
    notes = [*NOTES * 100, "long\n" * 2000, *NOTES]
    file, _, _ = delivered(tmp_path, notes, line_end)
    df = read_csv(spark, [file], StructType.fromDDL(SCHEMA))
    # Later scans must use the same input splits, even if the cluster size or configuration has changed.
    spark.conf.set("spark.sql.files.maxPartitionBytes", 999)
    assert rows_of(df) == list(enumerate(notes))
    assert df.select(F.spark_partition_id()).distinct().count() > 10


def test_read_does_not_copy_input_or_shuffle_whole_lines(spark, tmp_path):
    rng = random.Random(1)
    file, _, _ = delivered(
        tmp_path, [rng.randbytes(50).hex() for _ in range(20_000)] + ["two\nlines"]
    )
    paths_before = set(Path(get_shared_dir(spark)).glob("*/*"))
    assert (
        count_shuffled_rows(
            spark, lambda: read_csv(spark, [file], StructType.fromDDL(SCHEMA)).toArrow()
        )
        < 20
    )
    assert (
        sum(
            map(
                bytes_under, set(Path(get_shared_dir(spark)).glob("*/*")) - paths_before
            )
        )
        < 10_000
    )


@pytest.mark.parametrize(
    ("notes", "max_bytes"),
    [
        (NOTES * 60, 900),
        (
            [
                "x" * size
                for size in [3] * 150
                + [300, 440, 5, 880, 2, 2, 5000, 885, 886, 887, 450, 450, 1]
            ],
            900,
        ),
        (NOTES, 5),
        (NOTES, 10**6),
    ],
)
def test_part_files_preserve_records_and_respect_the_size_limit(
    spark, tmp_path, monkeypatch, small_splits, notes, max_bytes
):
    monkeypatch.setattr(csv_bytes, "RECORDS_PER_BLOCK", 37)
    (file, header, records), table = delivered(tmp_path, notes), StoredTable(
        spark, tmp_path / "table"
    )
    sizes = load_and_cut(
        file, StructType.fromDDL(SCHEMA), table, str(tmp_path / "pieces"), max_bytes
    )
    parts = [Path(path).read_bytes() for path in sizes]

    assert rows_of(table.read()) == list(enumerate(notes))
    assert list(sizes.values()) == list(map(len, parts)) and all(
        part.startswith(header) for part in parts
    )
    assert b"".join(part.removeprefix(header) for part in parts) == b"".join(records)
    assert sum(map(records_in, parts)) == len(records)
    assert all(
        records_in(part) == 1 or len(header) < len(part) <= max_bytes for part in parts
    )
    assert len(parts) <= 2 * min_split_count(map(len, records), max_bytes - len(header))


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('1,a\n2,"cut sh', "ends inside a quoted field"),
        ('1,a"b\n2,c\n', "ends inside"),
        ("x,a\n", "bad value in id"),
    ],
)
def test_malformed_file_loads_no_rows_and_writes_no_part_files(
    spark, tmp_path, text, message
):
    (tmp_path / "file.csv").write_text(f"id,note\n{text}")
    table = StoredTable(spark, tmp_path / "table")
    with pytest.raises(Exception, match=message):
        load_and_cut(
            str(tmp_path / "file.csv"),
            StructType.fromDDL(SCHEMA),
            table,
            str(tmp_path / "pieces"),
            99,
        )
    assert not table.paths() and not (tmp_path / "pieces").exists()


@pytest.mark.parametrize(
    ("text", "pieces"),
    [
        ("", []),
        ("a,b\n", []),
        ('"a\nb"\n1\n\n2', ['"a\nb"\n1\n', '"a\nb"\n\n', '"a\nb"\n2\n']),
    ],
)
def test_split_handles_files_without_records_and_multiline_headers(
    spark, tmp_path, text, pieces
):
    (tmp_path / "file.csv").write_text(text)
    part_paths = split_file(
        CsvScan.of(spark, [str(tmp_path / "file.csv")]), str(tmp_path / "pieces"), 7
    )
    assert [Path(path).read_text() for path in part_paths] == pieces


def test_records_are_numbered_per_file(spark, tmp_path):
    for file_no in range(30):
        (tmp_path / f"{file_no}.csv").write_text("h\n" + f'"{file_no}\n"\n' * file_no)
    actual = rows_of(
        read_records(spark, [str(tmp_path)])
        .filter("record_no > 0")
        .select("csv_text", "record_no")
    )
    assert actual == sorted(
        (f'"{file_no}\n"', index + 1)
        for file_no in range(30)
        for index in range(file_no)
    )


def test_concatenating_files_drops_only_repeated_headers(spark, tmp_path, small_splits):
    bodies = [
        b"".join(record(n, note, "\n") for note in NOTES) * size
        for n, size in enumerate([1, 40, 0, 9, 30])
    ]
    files = [tmp_path / f"{file_no}.csv" for file_no in range(len(bodies))]
    for file, body in zip(files, bodies):
        file.write_bytes(b"id,note\n" + body)
    join_files(
        spark,
        [list(map(str, group)) for group in (files[:4], files[4:])],
        str(tmp_path / "out"),
    )
    concatenated = [
        Path(path).read_bytes()
        for path in list_part_files(spark, str(tmp_path / "out"))
    ]
    assert concatenated == [
        b"id,note\n" + b"".join(group) for group in (bodies[:4], bodies[4:])
    ]


@pytest.mark.parametrize("columns", [["id", "note"], ["note"]])
def test_rollover_respects_the_size_limit_when_wide_rows_follow_narrow_rows(
    spark, tmp_path, columns
):
    notes = (
        ["x"] * (3000 if "id" in columns else 9)
        + ['"é' * 500] * 25
        + ["w" * 30_000]
        + NOTES
    )
    df = create_local_df(spark, enumerate(notes), SCHEMA).select(*columns).coalesce(2)
    assert (
        count_shuffled_rows(spark, lambda: write_csv(df, str(tmp_path / "out"), 20_000))
        <= 2
    )
    files = [
        Path(path).read_bytes()
        for path in list_part_files(spark, str(tmp_path / "out"))
    ]

    header = f"{','.join(columns)}\n".encode()
    records = (
        record(*row, "\n") if "id" in columns else record("", row[1], "\n")[1:]
        for row in enumerate(notes)
    )
    assert b"".join(file.removeprefix(header) for file in files) == b"".join(records)
    assert all(
        file.startswith(header) and (len(file) <= 20_000 or records_in(file) == 1)
        for file in files
    )
    assert "id" not in columns or len(files) <= 14


def test_writes_header_for_empty_dataframe_and_rejects_existing_output(spark, tmp_path):
    write_csv(create_local_df(spark, [], SCHEMA), str(tmp_path))
    assert [
        Path(path).read_text() for path in list_part_files(spark, str(tmp_path))
    ] == ["id,note\n"]
    with pytest.raises(FileExistsError):
        write_csv(create_local_df(spark, [], SCHEMA), str(tmp_path))

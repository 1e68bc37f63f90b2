"""Tests for the CSV output format, read/write round trips, and validation of incoming records."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from standin import Blueprint, Catalog, StoredTable, Table, ValueRules
from standin.operators import pools
from standin.operators.records import validate_chunks
from standin.session import create_local_df, materialize
from standin.sources import csv
from standin.sources.csv_bytes import list_part_files
from standin.workflows import chunks
from standin.workflows.chunks import generate_in_bulk, merge_chunks, read_merged
from standin.workflows.loading import load_records
from tests.schemas import make_catalog
from tests.support import get_physical_plan, rows_of, count_shuffled_rows

# Synthetic strings covering CSV edge cases.
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "#a",
    '"',
    '""',
    'a"b,c',
    "a\\",
    '\\"',
    "\t",
    "\r",
    "a\n\nb",
    "a\r\nb",
]
EDGE_CASE_VALUES += ["é😀", "﻿a", "\0", 'long, "very"\n' * 20_000]
CHUNK_SCHEMA = "chunk_id long, record_no int, csv_text string"


def read_part_files(directory):
    return [path.read_bytes().decode() for path in sorted(directory.rglob("part-*"))]


def test_fields_are_written_in_bulk_load_format(spark, tmp_path):
    fields = {
        "hash string": ("#a", "#a"),
        "nothing string": (None, ""),
        "empty string": ("", '""'),
        "quoted string": ('x"y,z', '"x""y,z"'),
        "spaced string": (" a\t", " a\t"),
        "yes boolean": (True, "t"),
        "raw binary": (b"\x0a\xff", r"\x0aff"),
        "no_bytes binary": (b"", r"\x"),
        "small decimal(12,10)": (Decimal("1e-10"), "0.0000000001"),
        "rate decimal(9,6)": (Decimal(0), "0.000000"),
        "whole timestamp_ntz": (datetime(2020, 1, 2, 3, 4, 5), "2020-01-02 03:04:05"),
        "half timestamp_ntz": (
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            "1969-12-31 23:59:59.500000",
        ),
        "early date": (date(1, 2, 3), "0001-02-03"),
        "wait interval day to second": (timedelta(3), "3 days"),
    }
    values, expected = zip(*fields.values())
    df = create_local_df(spark, [values], ", ".join(fields))
    csv.write_csv(df, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == [
        f"{','.join(df.columns)}\n{','.join(expected)}\n"
    ]


@pytest.mark.parametrize(
    ("declared", "values"),
    [
        ("string", EDGE_CASE_VALUES),
        (
            "double",
            [
                None,
                0.1,
                -0.0,
                5e-324,
                1.7976931348623157e308,
                float("nan"),
                float("inf"),
                float("-inf"),
            ],
        ),
        ("binary", [None, b"", bytes(range(256))]),
        ("boolean", [None, True, False]),
        ("long", [None, -(2**63), 2**63 - 1]),
        ("date", [None, date.min, date(1582, 10, 10), date.max]),
        (
            "timestamp_ntz",
            [None, datetime.min, datetime(2023, 3, 12, 2, 30, 0, 10), datetime.max],
        ),
        (
            "timestamp",
            [
                None,
                *(
                    datetime(2023, 11, 5, hour, 0, 0, 1, timezone.utc)
                    for hour in (4, 5)
                ),
            ],
        ),
        (
            "interval day to second",
            [None, timedelta(0), timedelta(3, 5, 7), -timedelta(1, 1)],
        ),
    ],
)
def test_round_trip_preserves_values(spark, tmp_path, declared, values):
    df = create_local_df(
        spark,
        zip(values, range(len(values)), values),
        f"a {declared}, n int, z {declared}",
    )
    csv.write_csv(df.repartition(3), str(tmp_path / "out"))
    for read in (csv.read_csv, csv.read_written):
        restored_df = read(spark, [str(tmp_path / "out")], df.schema)
        assert restored_df.dtypes == df.dtypes
        assert repr(rows_of(restored_df.select("n", "a", "z"))) == repr(
            rows_of(df.select("n", "a", "z"))
        )


@pytest.mark.parametrize(
    "text", ["a,b\n1,oops\n", "a,b\n1,2,3\n", "a,b\n1\n", "b,a\n1,2\n"]
)
def test_reading_malformed_file_raises(spark, tmp_path, text):
    (tmp_path / "file.csv").write_text(text)
    schema = create_local_df(spark, [], "a int, b int").schema
    with pytest.raises(Exception, match="bad value|MALFORMED|FAILED_READ_FILE"):
        csv.read_written(spark, [str(tmp_path)], schema).collect()
    with pytest.raises(
        Exception, match="bad value|wrong number of fields in record 1|wrong header"
    ):
        csv.read_csv(spark, [str(tmp_path)], schema).collect()


def test_single_column_round_trip_preserves_nulls(spark, tmp_path):
    df = create_local_df(spark, zip([*EDGE_CASE_VALUES, None, None]), "`a,b` string")
    csv.write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out")[0].startswith('"a,b"\n\n""\n \n')
    assert rows_of(csv.read_csv(spark, [str(tmp_path / "out")], df.schema)) == rows_of(
        df
    )


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path):
    records = [
        "h1,h2",
        *(
            f'{n},"two\nlines ""{n}""\r\n\n{"x" * n}"' if n % 3 else f"{n},plain"
            for n in range(60)
        ),
    ]
    (tmp_path / "file.csv").write_bytes(
        "".join(f"{record}\n" for record in records).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 97)
    try:
        assert rows_of(csv.read_records(spark, [str(tmp_path)]).drop("file")) == list(
            enumerate(records)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_merged_files_have_one_header_each_and_preserve_record_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv, "RECORDS_PER_FILE", 7)
    records = [
        (chunk, n, f'{chunk},"{n}\n"')
        for chunk, size in ((-5, 3), (2, 40), (10, 5))
        for n in range(1, size)
    ]
    records.append((11, 1, "unvalidated\r"))
    extra_records = [(-5, 0, "a,b"), (2, 0, "a,b"), (2, 77, ""), *records[5:9]]
    merge_chunks(
        create_local_df(spark, extra_records + records[::-1], CHUNK_SCHEMA).repartition(
            4
        ),
        str(tmp_path / "out"),
        files=3,
    )
    files = read_part_files(tmp_path / "out")
    assert len(files) > 3 and all(text.startswith("a,b\n") for text in files)
    assert "".join(text.removeprefix("a,b\n") for text in files) == "".join(
        f"{text}\n" for _, _, text in records
    )
    merged = rows_of(read_merged(spark, list_part_files(spark, str(tmp_path / "out"))))
    assert [row[:2] for row in merged] == [
        (n, text) for n, (_, _, text) in enumerate(records, 1)
    ]
    assert all(
        text in files[file_no] and size == len(files[file_no])
        for _, text, file_no, size in merged
    )


@pytest.mark.parametrize("broadcast_bytes", [0, pools.BROADCAST_BYTES])
def test_bulk_files_are_sorted_by_key_and_provide_key_pool(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(pools, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(chunks, "FILES_PER_JOB", 3)
    blueprint = Blueprint(
        make_catalog(account={}, entry={"up": "account"}),
        {"entry": 500},
        ValueRules(plain=True),
    )
    parent_pools = {"entry_up": pools.KeyPool.of(spark.range(40))}
    table = generate_in_bulk(
        spark, blueprint, "entry", str(tmp_path), parent_pools, chunk_rows=45, files=5
    )
    for directory, file_count in (("chunks", 15), ("merged", 5)):
        files = [text.splitlines() for text in read_part_files(tmp_path / directory)]
        assert max(len(lines[1:]) for lines in files) <= 1.03 * 500 / file_count
        assert [lines[0] for lines in files] == ["id,up"] * file_count
        assert [
            int(line.split(",")[0]) for lines in files for line in lines[1:]
        ] == list(range(1, 501))
    assert table.key_pool().size == 500


def capture_write_plans(monkeypatch, name):
    """Patch the named CSV writer and return a list that records the physical plan of each DataFrame it writes."""
    plans, original_write = [], getattr(csv, name)
    monkeypatch.setattr(
        csv,
        name,
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_write(df, *args),
    )
    return plans


def test_merge_chunks_shuffles_once_and_sizes_files_by_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv, "BYTES_PER_FILE", 1000)
    plans = capture_write_plans(monkeypatch, "write_records")
    merge_chunks(
        create_local_df(spark, [(1, n, "x" * 99) for n in range(1000)], CHUNK_SCHEMA),
        str(tmp_path / "out"),
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert max(map(len, read_part_files(tmp_path / "out"))) < 1500


def test_bulk_generation_and_key_pool_do_not_shuffle(spark, tmp_path):
    def generate_and_check_key_pool():
        blueprint = Blueprint(make_catalog(entry={"up": "entry?"}), {"entry": 50})
        pool = generate_in_bulk(
            spark, blueprint, "entry", str(tmp_path), chunk_rows=5
        ).key_pool()
        assert rows_of(pool.keys) == [(ordinal, ordinal + 1) for ordinal in range(50)]

    assert count_shuffled_rows(spark, generate_and_check_key_pool) == 0


@pytest.mark.parametrize(
    ("declared", "rows"),
    [("uuid", 300), ("varchar(6)", 300), ("varchar(20)", 300), ("int8", 0)],
)
def test_bulk_files_are_sorted_for_any_key_type(spark, tmp_path, declared, rows):
    blueprint = Blueprint(
        Catalog([Table.declare("entry", {"key": declared, "n": "int4"}, ["key"])]),
        {"entry": rows},
    )
    table = generate_in_bulk(
        spark, blueprint, "entry", str(tmp_path), chunk_rows=40, files=3
    )
    keys = [
        line.split(",")[0]
        for text in read_part_files(tmp_path / "merged")
        for line in text.splitlines()[1:]
    ]
    assert keys == sorted(set(keys)) and len(keys) == rows
    assert rows_of(table.key_pool().keys) == list(enumerate(keys))


def test_wide_materialized_rows_are_split_into_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "BYTES_PER_FILE", 10_000)
    df, _ = materialize(
        spark.range(0, 50, 1, 1).selectExpr("id", "repeat('x', 1000) AS note")
    )
    csv.write_csv(df, str(tmp_path / "out"))
    sizes = list(map(len, read_part_files(tmp_path / "out")))
    assert max(sizes) <= 10_000 < sum(sizes) / 5 and len(sizes) <= 9


ENTRY_TABLE = Table.declare(
    "entry",
    {
        "id": "int8",
        "sum": "numeric(4,2)",
        "at": "timestamp",
        "note": "varchar(3)",
        "mark": "bytea",
    },
    ["id"],
)
# Synthetic records, most intentionally invalid, mapped to the expected (reason, column_name).
EXPECTED_ERRORS = {
    '1,-99.99,2024-02-29 23:59:59,"a,\n",\\x0aFF': (None, None),
    '"2",,,"""""""",\\x': (None, None),
    '-9223372036854775808,0,,"",': (None, None),
    "3,,,😀😀😀,": (None, None),
    "01,,,,": ("duplicate_key", "id"),
    "": ("field_count", None),
    "4,,,,,": ("field_count", None),
    f'4,,,"{"x," * 50_000}"': ("field_count", None),
    ",oops,,,": ("null_value", "id"),
    '"",,,,': ("bad_value", "id"),
    "9223372036854775808,,,,": ("bad_value", "id"),
    " 4,,,,": ("bad_value", "id"),
    '"4\n",,,,': ("bad_value", "id"),
    "+4,,,,": ("bad_value", "id"),
    "4,100,,,": ("bad_value", "sum"),
    "4,1.001,,,": ("bad_value", "sum"),
    "4,1.,,,": ("bad_value", "sum"),
    "4,,2023-02-29 00:00:00,,": ("bad_value", "at"),
    "4,,2023-01-01 24:00:00,,": ("bad_value", "at"),
    "4,,2023-01-01 00:00:00.5,,": ("bad_value", "at"),
    "4,,,NULL,": ("bad_value", "note"),
    "4,,,,\\x0": ("bad_value", "mark"),
    "4,,,,": (None, None),
}


def delivery(spark):
    records = [
        (1, n, text) for n, text in enumerate(["id,sum,at,note,mark", *EXPECTED_ERRORS])
    ]
    return create_local_df(spark, records + records[:9], CHUNK_SCHEMA).repartition(3)


def test_validation_reports_first_error_per_record(spark):
    validated_df = validate_chunks(
        delivery(spark), ENTRY_TABLE, whole_seconds=True
    ).select("record_no", "reason", "column_name")
    assert [row[1:] for row in rows_of(validated_df)] == list(EXPECTED_ERRORS.values())


def test_duplicate_key_check_does_not_reparse_or_reshuffle_records(spark):
    plan = get_physical_plan(validate_chunks(delivery(spark), ENTRY_TABLE))
    assert (
        plan.count("FileScan") == 1
        and "Generate" not in plan
        and "hashpartitioning" not in plan
    )


def test_repeated_load_inserts_only_new_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    quarantine = StoredTable(spark, tmp_path / "quarantine")

    def load(*ids):
        records = [(1, record_no, f"{key},,,,") for record_no, key in enumerate(ids, 1)]
        return load_records(
            create_local_df(spark, records, CHUNK_SCHEMA),
            ENTRY_TABLE,
            table,
            quarantine,
        )

    assert [load(1, 2), load(1, 2), load(2, 3, 3)] == [2, 0, 1]
    assert rows_of(table.read().select("id")) == [(1,), (2,), (3,)]
    assert rows_of(quarantine.read().select("reason")) == [("duplicate_key",)] * 4


def test_every_record_is_either_loaded_or_quarantined(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    assert (
        load_records(
            delivery(spark), ENTRY_TABLE, table, quarantine, whole_seconds=True
        )
        == 5
    )
    assert quarantine.read().count() == len(EXPECTED_ERRORS) - 5
    assert rows_of(table.read())[:3] == [
        (-(2**63), Decimal(0), None, "", None),
        (1, Decimal("-99.99"), datetime(2024, 2, 29, 23, 59, 59), "a,\n", b"\x0a\xff"),
        (2, None, None, '"""', b""),
    ]

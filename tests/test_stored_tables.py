"""Tests for stored tables, loads, updates and saved profiles, including failure handling."""

import pytest
from pyspark.errors import PySparkException

from standin import (
    CsvTable,
    FolderDatabase,
    ForeignKey,
    SavedProfile,
    StoredTable,
    learn_database,
    learn_profile,
)
from standin.operators import generate
from standin.session import create_local_df
from standin.workflows.loading import load_tables
from standin.workflows.updates import add_category_counts, backfill_foreign_key, upsert
from tests.support import SpyTable, rows_of, count_scanned_rows, count_shuffled_rows


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).filter(
        "assert_true(id != 50, 'planted failure') IS NULL"
    )


@pytest.mark.parametrize("kind", [StoredTable, CsvTable])
def test_table_writes_are_atomic(spark, tmp_path, kind):
    table = kind(spark, tmp_path, "id long")
    assert table.read().count() == 0
    assert [
        table.append(spark.range(3)),
        table.append(spark.range(0)),
        table.append(spark.range(2)),
    ] == [3, 0, 2]
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="planted failure"):
            write(make_failing_df(spark))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.filter("id > 0").selectExpr("id * 10 AS id")) == 3
    assert rows_of(kind(spark, tmp_path).read()) == [(10,), (10,), (20,)]
    assert snapshot_df.count() == 5
    assert sorted(table.paths() + table.unused_paths()) == sorted(
        map(str, tmp_path.glob("load-*"))
    )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="other columns"):
        table.append(spark.range(1).toDF("key"))


def test_load_stops_at_first_failure(spark, tmp_path):
    target = FolderDatabase(spark, tmp_path)
    results = load_tables(
        {"a": spark.range(5), "b": make_failing_df(spark), "c": spark.range(5)}, target
    )
    assert [(result.status, result.rows) for result in results.values()] == [
        ("loaded", 5),
        ("failed", 0),
        ("skipped", 0),
    ]
    assert [target.table(name, "id long").read().count() for name in "abc"] == [5, 0, 0]


def test_primary_key_is_enforced_against_existing_rows(spark, tmp_path):
    target = FolderDatabase(spark, tmp_path)

    def load_range(start, stop, **options):
        return load_tables(
            {"t": spark.range(start, stop)},
            target,
            primary_keys={"t": ["id"]},
            **options,
        )["t"].status

    assert [
        load_range(0, 3),
        load_range(2, 4),
        load_range(3, 5),
        load_range(0, 3, replace=True),
    ] == ["loaded", "failed", "loaded", "loaded"]


@pytest.mark.parametrize("ids", [[1, 2, 1], [1, None]], ids=["repeated", "null"])
def test_primary_key_violation_skips_remaining_tables(spark, tmp_path, ids):
    target = FolderDatabase(spark, tmp_path)
    invalid_df = create_local_df(spark, zip(ids), "id long")
    sources = {
        "empty": spark.range(0),
        "unchecked": invalid_df,
        "broken": invalid_df,
        "later": spark.range(5),
    }
    results = load_tables(
        sources,
        target,
        primary_keys={"empty": ["id"], "unchecked": [], "broken": ["id"]},
    )
    assert [result.status for result in results.values()] == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
    ]
    assert [target.table(name, "id long").read().count() for name in sources] == [
        0,
        len(ids),
        0,
        0,
    ]
    assert not (tmp_path / "later").exists()


def test_initial_load_scans_written_keys_once(spark, tmp_path):
    target = FolderDatabase(spark, tmp_path)
    sources = {"t": spark.range(1000)}
    assert (
        count_scanned_rows(
            spark, lambda: load_tables(sources, target, primary_keys={"t": ["id"]})
        )
        == 2000
    )
    assert target.table("t").read().count() == 1000


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        [(1, 1, "old"), (1, 1, "old"), (2, 1, "only")],
        [(1, 3, None)],
        [(1, 2, "late"), (3, 1, "new")],
    ]
    batch_dfs = [
        create_local_df(spark, rows, "id int, version int, note string")
        for rows in batches
    ]
    for name, order in {"forward": [0, 1, 2, 0], "backward": [2, 1, 0]}.items():
        table = StoredTable(spark, tmp_path / name)
        for index in order:
            upsert(table, batch_dfs[index], ["id"], ["version"])
        assert rows_of(table.read()) == [(1, 3, None), (2, 1, "only"), (3, 1, "new")]


def test_upsert_rewrites_only_loads_with_updated_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)

    def upsert_range(start, stop, version):
        upsert(
            table,
            spark.range(start, stop).selectExpr(f"{version} AS version", "id"),
            ["id"],
            ["version"],
        )
        return table.paths()

    upsert_range(0, 3, version=1)
    old_path, recent_path = upsert_range(3, 6, version=1)
    assert upsert_range(0, 6, version=1) == [old_path, recent_path]
    paths = upsert_range(5, 7, version=2)
    assert old_path in paths and recent_path not in paths
    assert rows_of(table.read()) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 5),
        (2, 6),
    ]


def test_late_key_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(generate, "MOST_CELLS_PER_TASK", 200)
    table = SpyTable(spark, tmp_path)
    for start in (0, 400, 800):
        upsert(
            table,
            spark.range(start, start + 400).selectExpr("id", "1 AS version"),
            ["id"],
            ["version"],
        )
    original_paths = set(table.paths())
    assert len(original_paths) == 12 and not table.opened
    upsert(
        table,
        create_local_df(spark, [(5, 2), (1200, 1)], "id long, version int"),
        ["id"],
        ["version"],
    )
    assert (
        len(table.opened) == 1 and original_paths - set(table.paths()) == table.opened
    )
    assert rows_of(table.read()) == [(key, 1 + (key == 5)) for key in range(1201)]
    assert len(max((tmp_path / "_contents").glob("*.json")).read_text()) < 1200


@pytest.mark.usefixtures("without_automatic_broadcasts")
def test_sparse_updates_shuffle_only_versions_of_existing_rows(spark, tmp_path):
    table = SpyTable(spark, tmp_path)
    num_rows = 200_000

    def upsert_range(start, stop, step, version):
        df = spark.range(start, stop, step).selectExpr(
            f"{version} AS version", "id", "string(id) AS note"
        )
        upsert(table, df, ["id"], ["version"])

    upsert_range(0, num_rows, 1, version=1)
    assert (
        count_shuffled_rows(
            spark, lambda: upsert_range(0, num_rows + 1, 1000, version=2)
        )
        < 1.1 * num_rows
    )
    table.opened = frozenset()
    upsert_range(1, 2, 1, version=3)
    assert len(table.opened) == 1
    versions = {1: 3} | dict.fromkeys(range(0, num_rows + 1, 1000), 2)
    expected = [
        {"version": versions.get(key, 1), "id": key, "note": str(key)}
        for key in range(num_rows + 1)
    ]
    assert table.read().toArrow().sort_by("id").to_pylist() == expected


def test_foreign_key_backfill_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    foreign_key = ForeignKey("fk", "staff", ["boss"], "staff", ["id"])
    table.append(
        create_local_df(spark, [(5, None), (7, 404), (9, None)], "id long, boss int")
    )
    backfill_foreign_key(table, foreign_key, table.read(), ["id"])
    backfilled_rows = rows_of(table.read())
    paths = table.paths()
    assert backfilled_rows[1] == (7, 404) and {
        backfilled_rows[0][1],
        backfilled_rows[2][1],
    } <= {5, 7, 9}
    assert table.read().dtypes == [("id", "bigint"), ("boss", "int")]
    backfill_foreign_key(table, foreign_key, table.read(), ["id"])
    assert table.paths() == paths


def test_category_counts_ignore_replayed_batch(spark, tmp_path):
    counts_table = StoredTable(spark, tmp_path)
    for batch_id, values in [
        ("first", ["a", "", None]),
        ("second", ["a"]),
        ("first", ["a", "", None]),
    ]:
        add_category_counts(
            counts_table, create_local_df(spark, zip(values), "code string"), batch_id
        )
    assert rows_of(counts_table.read()) == [("code", "", 1), ("code", "a", 2)]


def test_profiling_skips_unreadable_tables_and_never_saves_excluded_columns(
    spark, tmp_path
):
    # The person's name and the corrupt file are synthetic test data.
    people_df = create_local_df(
        spark, [("Quill Farrowmere", "é\n", 0.1)], "name string, code string, x double"
    )
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part.parquet").write_text("not Parquet")

    def read_table(name):
        return (
            people_df
            if name == "people"
            else spark.read.schema("id long").parquet(str(tmp_path / name))
        )

    saved_profile = SavedProfile(spark, tmp_path / "profile")
    result = learn_database(
        read_table,
        ["missing", "damaged", "people"],
        saved_profile,
        exclude={"people": ["name"]},
    )
    assert set(result.skipped) == set(saved_profile.skipped()) == {"missing", "damaged"}
    assert not any(
        b"Farrowmere" in path.read_bytes()
        for path in (tmp_path / "profile").rglob("*.json")
    )
    with pytest.raises(ValueError, match="no such column"):
        learn_database(
            read_table, ["people"], saved_profile, exclude={"people": ["surname"]}
        )
    with pytest.raises(RuntimeError, match="left as it is"):
        learn_database(read_table, ["missing"], saved_profile)
    with pytest.raises(PySparkException, match="planted failure"):
        learn_database(
            {"people": people_df, "other": make_failing_df(spark)}.get,
            ["people", "other"],
            saved_profile,
        )
    assert saved_profile.load() == learn_profile({"people": people_df.drop("name")})

"""Tests for incremental loads of small batches into large tables: row rejection and shuffle volume."""

from datetime import date
from decimal import Decimal

import pytest

from standin import (
    Catalog,
    FolderDatabase,
    ForeignKey,
    StoredPool,
    StoredTable,
    Table,
    load_delivery,
    load_tables,
)
from standin.operators import admission, joins, membership
from standin.operators.admission import OUTCOME_COL, classify_incoming_rows
from standin.operators.membership import flag_existing_keys, prefilter_by_keys
from standin.session import create_local_df
from standin.workflows.loading import load_records
from tests.schemas import make_catalog
from tests.support import sort_rows, get_physical_plan, rows_of, count_shuffled_rows

LEDGER_CATALOG = Catalog(
    [
        Table.declare("account", {"code": "varchar(3)", "limit": "int2"}, ["code"]),
        Table.declare(
            "entry",
            {"id": "int8", "account": "varchar(3)", "version": "int4"},
            ["id"],
            ["version"],
        ),
        Table.declare("note", {"entry": "int8", "a.b": "numeric(3,1)"}),
    ],
    [
        ForeignKey("entry_fk1", "entry", ["account"], "account", ["code"]),
        ForeignKey("note_fk1", "note", ["entry"], "entry", ["id"]),
    ],
)
SCHEMAS = {
    "account": "code string, limit int",
    "entry": "id long, account string, version int",
}
SCHEMAS |= {"note": "entry long, `a.b` decimal(9,1)"}
# Synthetic rows with intentional constraint violations. The last field of each delivered row is its expected outcome.
STORED_ROWS = {
    "account": [("old", 1), ("old", 2), (None, 99_999)],
    "entry": [(1, "gone", None)],
    "note": [],
}
DELIVERED_ROWS = {
    "note": [(5, Decimal("99.9"), "loaded")] * 2
    + [(5, Decimal(-100), "bad_value"), (3, None, "orphan")],
    "entry": [
        (1, "???", None, "stored_key"),
        (None, "old", 1, "bad_value"),
        (2, "???", None, "bad_value"),
        (3, "OLD", 1, "orphan"),
        (4, "big", 1, "orphan"),
        (5, "???", 1, "orphan"),
        (5, "new", 2, "loaded"),
        (5, "new", 2, "repeated_key"),
        (5, "old", 3, "repeated_key"),
        (6, None, 1, "loaded"),
        (7, "", 1, "loaded"),
    ],
    "account": [
        ("old", 3, "stored_key"),
        ("long", 1, "bad_value"),
        ("big", 32_768, "bad_value"),
        ("new", None, "loaded"),
        ("", -32_768, "loaded"),
    ],
}
PRECEDENCE = {"entry": ["version"]}


def make_dataframes(spark, tables, slice_end=None):
    return {
        name: create_local_df(
            spark, (row[:slice_end] for row in rows), SCHEMAS[name]
        ).repartition(3)
        for name, rows in tables.items()
    }


def test_rows_are_loaded_or_quarantined_intact_and_reload_adds_no_duplicate_keys(
    spark, tmp_path
):
    target = FolderDatabase(spark, tmp_path / "target")
    quarantine = FolderDatabase(spark, tmp_path / "quarantine")
    load_tables(make_dataframes(spark, STORED_ROWS), target)
    batch = make_dataframes(spark, DELIVERED_ROWS, -1)
    counts = load_delivery(
        batch, target, LEDGER_CATALOG, quarantine, "monday", PRECEDENCE
    )
    assert list(counts.items()) == [("account", 2), ("entry", 3), ("note", 2)]
    assert (
        load_delivery(batch, target, LEDGER_CATALOG, quarantine, "monday", PRECEDENCE)
        == {}
    )
    for name, rows in DELIVERED_ROWS.items():
        loaded = [row[:-1] for row in rows if row[-1] == "loaded"]
        assert rows_of(target.table(name).read()) == sort_rows(
            STORED_ROWS[name] + loaded
        )
        assert rows_of(quarantine.table(name).read()) == sort_rows(
            row for row in rows if row[-1] != "loaded"
        )
    del batch["note"]
    assert load_delivery(batch, target, LEDGER_CATALOG, quarantine, "tuesday") == {
        "account": 0,
        "entry": 0,
    }


def test_outcomes_are_unchanged_without_prefilters_and_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(membership, "MOST_BLOCKS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    classified = classify_incoming_rows(
        make_dataframes(spark, DELIVERED_ROWS, -1),
        make_dataframes(spark, STORED_ROWS),
        LEDGER_CATALOG,
        PRECEDENCE,
    )
    assert {name: rows_of(df) for name, df in classified.items()} == {
        n: sort_rows(r) for n, r in DELIVERED_ROWS.items()
    }


def test_rows_with_circular_references_are_loaded_or_rejected_together(spark):
    catalog = make_catalog(
        person={"boss": "person?", "home": "town?"}, town={"mayor": "person"}
    )
    valid_rows = [(1, 1, None), (2, 3, 50), (3, 2, None), (4, 100, None)]
    orphan_rows = [(5, 404, None), (6, 5, None), (7, None, 60), (8, 7, None)]
    batch = {"person": valid_rows + orphan_rows, "town": [(50, 2), (60, 6)]}
    existing = {
        "person": create_local_df(spark, [(100, None, None)], catalog["person"].schema)
    }
    classified = classify_incoming_rows(
        {n: create_local_df(spark, r, catalog[n].schema) for n, r in batch.items()},
        existing,
        catalog,
    )
    outcomes = {
        name: [row[1] for row in rows_of(df.select("id", OUTCOME_COL))]
        for name, df in classified.items()
    }
    assert outcomes == {
        "person": ["loaded"] * 4 + ["orphan"] * 4,
        "town": ["loaded", "orphan"],
    }


def test_orphan_status_propagates_through_long_chain_in_few_iterations(
    spark, monkeypatch
):
    calls, mark_orphans = [], admission._mark_orphans
    monkeypatch.setattr(
        admission, "_mark_orphans", lambda *args: calls.append(1) or mark_orphans(*args)
    )
    chain = [(person_id, person_id - 1) for person_id in range(1, 400)]
    valid_root = (300, None)
    catalog = make_catalog(person={"boss": "person?"})
    batch = {
        "person": create_local_df(
            spark, [*chain, *chain[:200], valid_root], "id long, boss int"
        )
    }
    outcomes = {
        row[:2]: row[2]
        for row in rows_of(classify_incoming_rows(batch, {}, catalog)["person"])
    }
    assert outcomes == {
        row: "orphan" if row[0] <= 300 else "loaded" for row in chain
    } | {valid_root: "loaded"}
    assert len(calls) <= 4


@pytest.mark.parametrize(
    ("delivered_type", "stored_type", "present", "absent"),
    [
        ("int", "long", [-1, 7], 3),
        ("long", "decimal(20,2)", [5], 4),
        ("string", "string", ["", "a", "😀"], "A"),
        ("date", "date", [date(1582, 10, 10)], date.max),
        ("double", "double", [0.0, float("inf")], 0.5),
        ("binary", "binary", [b"", b"\xff"], b"\x00"),
    ],
)
def test_existing_keys_are_flagged_for_any_key_type(
    spark, delivered_type, stored_type, present, absent
):
    incoming_df = create_local_df(
        spark, zip([*present, absent, None]), f"key {delivered_type}"
    )
    existing_df = create_local_df(
        spark, zip([*present, *present, None]), incoming_df.schema
    ).selectExpr(f"CAST(key AS {stored_type})")
    flagged_df = flag_existing_keys(incoming_df, {"is_stored": (["key"], existing_df)})
    assert rows_of(flagged_df) == sort_rows(
        [*((key, True) for key in present), (absent, False), (None, False)]
    )


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory):
    """Return a Parquet-backed DataFrame of one million even IDs."""
    path = str(tmp_path_factory.mktemp("large") / "rows")
    spark.range(0, 2_000_000, 2).write.parquet(path)
    return spark.read.parquet(path)


def test_prefilter_has_few_false_positives_until_saturated(
    spark, monkeypatch, large_table
):
    keys_df = spark.range(0, 2_000_000, 1001)
    filtered_df = prefilter_by_keys(large_table, keys_df)
    assert "GreaterThanOrEqual(id,0)" in get_physical_plan(filtered_df)
    assert (
        set(rows_of(filtered_df)) >= set(zip(range(0, 2_000_000, 2002)))
        and filtered_df.count() < 1010
    )
    monkeypatch.setattr(membership, "MOST_BLOCKS", 20)
    assert set(rows_of(prefilter_by_keys(large_table, keys_df))) > set(
        zip(range(0, 2_000_000, 2002))
    )


def test_shuffle_volume_scales_with_batch_size_not_table_size(
    spark, tmp_path, large_table, without_automatic_broadcasts
):
    catalog = make_catalog(entry={}, line={"up": "entry"})
    target = FolderDatabase(spark, tmp_path)
    quarantine = FolderDatabase(spark, tmp_path / "quarantine")
    pool = StoredPool(spark, tmp_path / "pool")
    target.table("entry").append(large_table)
    assert count_shuffled_rows(spark, lambda: pool.register(large_table)) >= 1_000_000

    def make_sparse_ids(start):
        return spark.range(start, 2_000_000, 20_001)

    records_df = make_sparse_ids(0).selectExpr(
        "1L AS chunk_id", "int(id + 1) AS record_no", "string(id) AS csv_text"
    )
    batch = {
        "entry": make_sparse_ids(2),
        "line": make_sparse_ids(4).selectExpr("id", "id AS up"),
    }
    loads = [
        lambda: load_records(
            records_df,
            catalog["entry"],
            target.table("entry"),
            StoredTable(spark, tmp_path / "bad"),
        ),
        lambda: load_tables(
            {"entry": make_sparse_ids(6)}, target, primary_keys={"entry": ["id"]}
        ),
        lambda: load_delivery(batch, target, catalog, quarantine, "delivery"),
        lambda: pool.register(make_sparse_ids(8)),
    ]
    assert max(count_shuffled_rows(spark, load) for load in loads) < 2000
    assert (target.table("entry").row_count(), target.table("line").row_count()) == (
        1_000_100,
        50,
    )
    assert pool.size == 1_000_050

"""Appending to populated databases: new parents, dirty existing rows, and primary keys made only of foreign keys."""

from collections import Counter
from dataclasses import replace
from itertools import product

import pytest

from standin import (
    Blueprint,
    Catalog,
    FolderDatabase,
    ForeignKey,
    Growth,
    StoredTable,
    Table,
    ValueRules,
    count_free_keys,
    generate_table,
    load_tables,
    append_generated_rows,
)
from standin.operators import generate, pools
from standin.session import create_local_df
from standin.sources.jdbc import create_embedded_database
from tests.schemas import make_catalog
from tests.support import (
    AS_OF,
    assert_independent,
    assert_count_near,
    assert_proportions,
    collect_columns,
    get_physical_plan,
    rows_of,
    count_shuffled_rows,
)

RULES = ValueRules(as_of=AS_OF)
SHOP_CATALOG = Catalog(
    [
        Table.declare(
            "customer", {"code": "varchar(12)", "friend": "varchar(12)"}, ["code"]
        ),
        Table.declare(
            "sale",
            {"id": "int8", "buyer": "varchar(12)", "payer": "varchar(12)"},
            ["id"],
        ),
        Table.declare("line", {"sale": "int8", "m": "int4"}, ["sale", "m"]),
        Table.declare("refund", {"sale": "int8", "m": "int4", "note": "text"}),
    ],
    [
        ForeignKey("customer_fk1", "customer", ["friend"], "customer", ["code"]),
        ForeignKey("sale_fk1", "sale", ["buyer"], "customer", ["code"]),
        ForeignKey("sale_fk2", "sale", ["payer"], "customer", ["code"]),
        ForeignKey("line_fk1", "line", ["sale"], "sale", ["id"]),
        ForeignKey("refund_fk1", "refund", ["sale", "m"], "line", ["sale", "m"]),
    ],
)
# Deliberately dirty synthetic rows: null, empty, duplicate and orphaned keys.
DIRTY_SHOP_ROWS = {
    "customer": [
        ("a", "gone"),
        ("A", None),
        ("a", None),
        ("", None),
        (None, "a"),
        ("CUST00000002", None),
    ],
    "sale": [
        (-5, "a", None),
        (2**40, "gone", ""),
        (2**40, "a", "a"),
        (None, None, None),
    ],
    "line": [(-5, 1), (-5, 1), (-5, None), (77, 3)],
    "refund": [],
}
LINK_CATALOG = Catalog(
    [
        Table.declare("wallet", {"id": "int8"}, ["id"]),
        Table.declare("perk", {"code": "text"}, ["code"]),
        Table.declare("details", {"wallet": "int8"}, ["wallet"]),
        Table.declare("extra", {"wallet": "int8"}, ["wallet"]),
        Table.declare(
            "wallet_perk", {"wallet": "int8", "perk": "text"}, ["wallet", "perk"]
        ),
    ],
    [
        ForeignKey("details_fk1", "details", ["wallet"], "wallet", ["id"]),
        ForeignKey("extra_fk1", "extra", ["wallet"], "details", ["wallet"]),
        ForeignKey("wallet_perk_fk1", "wallet_perk", ["wallet"], "wallet", ["id"]),
        ForeignKey("wallet_perk_fk2", "wallet_perk", ["perk"], "perk", ["code"]),
    ],
)
WALLETS = [number * number for number in range(3000)]
PERKS = ["a", "A", "b ", "é"]
LINK_ROWS = {
    "wallet": [*zip(WALLETS), (None,), (4,)],
    "perk": [*zip(PERKS), ("",)],
    "details": [*zip(WALLETS[:1000]), (4,), (3,), (None,)],
    "extra": [],
    "wallet_perk": [
        *product(WALLETS[:2500], ["a"]),
        *product([9], PERKS),
        (4, "b"),
        (4, ""),
        (4, None),
        (3, "A"),
    ],
}


def make_dataframes(spark, catalog, tables, num_partitions=2):
    dfs = {
        name: create_local_df(spark, rows, catalog[name].schema)
        for name, rows in tables.items()
    }
    return {name: df.repartition(num_partitions) for name, df in dfs.items()}


def seed_database(spark, path, catalog, tables, table_cls=StoredTable):
    load_tables(make_dataframes(spark, catalog, tables), FolderDatabase(spark, path))
    return FolderDatabase(spark, path, table_cls)


def added(target, name, original_rows):
    """Return the rows appended to a table, asserting that all of its original rows are still present."""
    current_rows = Counter(rows_of(target.table(name).read()))
    assert current_rows >= Counter(original_rows[name])
    return list((current_rows - Counter(original_rows[name])).elements())


def test_append_samples_existing_and_new_parents_uniformly_and_preserves_dirty_rows(
    spark, tmp_path
):
    target = seed_database(spark, tmp_path, SHOP_CATALOG, DIRTY_SHOP_ROWS)
    row_counts = {"refund": 9000, "line": 8, "sale": 3000, "customer": 2}
    assert (
        list(append_generated_rows(target, SHOP_CATALOG, row_counts, RULES).items())
        == list(row_counts.items())[::-1]
    )
    customers, sales, lines, refunds = (
        added(target, name, DIRTY_SHOP_ROWS) for name in DIRTY_SHOP_ROWS
    )

    assert customers == [("CUST00000003", None), ("CUST00000004", None)]
    ids, buyers, payers = zip(*sales)
    assert ids == tuple(range(2**40 + 1, 2**40 + 3001))
    assert_proportions(
        buyers, ["a", "A", "CUST00000002", "CUST00000003", "CUST00000004"]
    )
    assert_independent(buyers, payers)
    assert len(set(lines)) == 8 and {sale for sale, _ in lines} <= {-5, 2**40, *ids}
    assert_proportions([refund[:2] for refund in refunds], [(-5, 1), (77, 3), *lines])


@pytest.mark.parametrize(
    ("catalog", "tables", "more"),
    [
        (SHOP_CATALOG, DIRTY_SHOP_ROWS, {"sale": 50, "line": 70, "refund": 400}),
        (LINK_CATALOG, LINK_ROWS, {"wallet": 9, "wallet_perk": 500}),
    ],
)
def test_new_rows_are_independent_of_partitioning_and_broadcasting(
    spark, monkeypatch, catalog, tables, more
):
    def generate_last_table(num_partitions):
        growth = Growth(
            make_dataframes(spark, catalog, tables, num_partitions),
            catalog,
            more,
            RULES,
        )
        return rows_of(growth.new_rows(growth.tables[-1]))

    expected = generate_last_table(1)
    monkeypatch.setattr(pools, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(generate, "FEWEST_CELLS_PER_TASK", 20)
    assert generate_last_table(7) == expected


def test_child_tables_share_a_materialized_key_pool_without_sorting(spark):
    catalog = make_catalog(parent={}, first={"up": "parent"}, second={"up": "parent"})
    existing_dfs = make_dataframes(
        spark, catalog, {"parent": zip(range(50)), "first": [], "second": []}
    )
    growth = Growth(existing_dfs, catalog, dict.fromkeys(catalog, 10), RULES)
    first_df = growth.new_rows("first")
    second_df = growth.new_rows("second")
    assert first_df.inputFiles() == second_df.inputFiles() != []
    assert "Sort" not in get_physical_plan(
        first_df
    ) and "hashpartitioning" not in get_physical_plan(first_df)


def test_persisted_key_pools_update_incrementally_and_drop_replaced_loads(
    spark, tmp_path
):
    catalog = make_catalog(parent={}, child={"up": "parent"})
    target = FolderDatabase(spark, tmp_path / "target")

    def run_append(name, **row_counts):
        append_generated_rows(
            target, catalog, row_counts, RULES, name, pools=str(tmp_path / "pools")
        )
        return set(
            collect_columns(
                target.table("child").read(target.table("child").paths(name))
            )["up"]
        )

    assert run_append("from nothing", parent=1, child=9) == {1}
    target.table("parent").append(spark.range(20_000))
    assert (
        count_shuffled_rows(spark, lambda: run_append("first", parent=200, child=10))
        > 20_000
    )
    assert count_shuffled_rows(spark, lambda: run_append("second", child=10)) < 1000
    assert max(run_append("third", child=5000)) >= 20_000
    target.table("parent").replace(spark.range(-2, 0))
    assert run_append("replaced", child=50) == {-2, -1}


def test_rejects_parent_without_a_complete_key_unless_it_also_gets_new_rows(
    spark, tmp_path
):
    tables = {"customer": [(None, None), ("", None)], "sale": [(1, "", "")], "line": []}
    target = seed_database(spark, tmp_path, SHOP_CATALOG, tables)
    with pytest.raises(ValueError, match="sale_fk1: customer has no complete key"):
        append_generated_rows(target, SHOP_CATALOG, {"sale": 1, "line": 1}, RULES)
    assert [added(target, name, tables) for name in tables] == [[], [], []]
    assert append_generated_rows(target, SHOP_CATALOG, {"sale": 0}, RULES) == {}
    append_generated_rows(target, SHOP_CATALOG, {"sale": 2, "customer": 1}, RULES)
    [(code, _)] = added(target, "customer", tables)
    assert added(target, "sale", tables) == [(2, code, code), (3, code, code)]


def test_retrying_a_named_run_resumes_without_duplicates(spark, tmp_path):
    class FailingTable(StoredTable):
        def stage(self, df):
            if self.path.endswith("/sale"):
                raise OSError("planted failure")
            return super().stage(df)

    row_counts = {"customer": 2, "sale": 3, "line": 4}
    with pytest.raises(RuntimeError, match="loading sale failed"):
        append_generated_rows(
            seed_database(spark, tmp_path, SHOP_CATALOG, DIRTY_SHOP_ROWS, FailingTable),
            SHOP_CATALOG,
            row_counts,
            RULES,
            "nightly",
        )
    target = FolderDatabase(spark, tmp_path)
    assert append_generated_rows(
        target, SHOP_CATALOG, row_counts, RULES, "nightly"
    ) == {"sale": 3, "line": 4}
    assert {
        name: len(added(target, name, DIRTY_SHOP_ROWS)) for name in row_counts
    } == row_counts


def test_populates_empty_tables_with_a_non_nullable_foreign_key_cycle(spark, tmp_path):
    catalog = make_catalog(a={"up": "b"}, b={"up": "a"})
    target = FolderDatabase(spark, tmp_path)
    append_generated_rows(target, catalog, {"a": 40, "b": 3}, RULES)
    assert set(collect_columns(target.table("a").read())["up"]) == {1, 2, 3}


def test_appended_rows_satisfy_sql_database_constraints(spark):
    database = create_embedded_database(spark)
    database.execute(
        'CREATE TABLE "parent" ("id" BIGINT PRIMARY KEY)',
        'CREATE TABLE "child" ("id" BIGINT PRIMARY KEY, "up" BIGINT NOT NULL REFERENCES "parent")',
        'INSERT INTO "parent" VALUES 7',
    )
    append_generated_rows(
        database, database.catalog(), {"child": 60, "parent": 2}, RULES
    )
    assert set(collect_columns(database.scan("child"))["up"]) == {7, 8, 9}


@pytest.mark.parametrize(
    ("declared", "stored", "expected"),
    [
        ("int8", [-9, -4], [-3, -2, -1]),
        ("int1", [127, 5, 6], [4, 7, 8]),
        ("varchar(1)", list("1345789"), ["2", "6"]),
        ("bool", [False], [True]),
    ],
)
def test_sequential_keys_continue_from_the_maximum_or_fill_gaps(
    spark, declared, stored, expected
):
    catalog = Catalog([Table.declare("entry", {"key": declared}, ["key"])])
    growth = Growth(
        make_dataframes(spark, catalog, {"entry": zip(stored)}),
        catalog,
        {"entry": len(expected)},
        RULES,
    )
    assert rows_of(growth.new_rows("entry")) == list(zip(expected))


def test_new_uuids_do_not_collide_with_existing_rows(spark):
    catalog = Catalog([Table.declare("entry", {"key": "uuid"}, ["key"])])
    existing_df = generate_table(
        spark, Blueprint(catalog, {"entry": 300}, RULES), "entry", start=100
    )
    new_rows = rows_of(
        Growth({"entry": existing_df}, catalog, {"entry": 20}, RULES).new_rows("entry")
    )
    assert len(set(new_rows + rows_of(existing_df))) == 220


def unused_keys(table):
    possible_keys = zip(WALLETS) if table == "details" else product(WALLETS, PERKS)
    return set(possible_keys) - set(LINK_ROWS[table])


@pytest.mark.parametrize("table", ["details", "wallet_perk"])
def test_link_tables_sample_free_keys_uniformly_until_exhausted(spark, tmp_path, table):
    target = seed_database(spark, tmp_path, LINK_CATALOG, LINK_ROWS)
    free_keys = unused_keys(table)
    assert count_free_keys(target.read(LINK_CATALOG), LINK_CATALOG, table) == len(
        free_keys
    )
    sample_size = len(free_keys) // 3
    append_generated_rows(target, LINK_CATALOG, {table: sample_size}, RULES)
    new_keys = added(target, table, LINK_ROWS)
    assert len(set(new_keys) & free_keys) == len(new_keys) == sample_size
    rank = {wallet: index for index, wallet in enumerate(WALLETS)}
    for bucket_fn in (
        lambda key: rank[key[0]] // 300,
        lambda key: (rank[key[0]] % 5, key[1:]),
    ):
        assert_proportions(
            list(map(bucket_fn, new_keys)), list(map(bucket_fn, free_keys))
        )
    adjacent_keys = {(rank[key[0]] + 1, key[1:]) for key in new_keys} & {
        (rank[key[0]], key[1:]) for key in new_keys
    }
    assert_count_near(len(adjacent_keys), sample_size / 3)

    with pytest.raises(
        ValueError, match=f"it has {len(free_keys) - sample_size} free keys"
    ):
        append_generated_rows(
            target, LINK_CATALOG, {table: len(free_keys) - sample_size + 1}, RULES
        )
    append_generated_rows(
        target, LINK_CATALOG, {table: len(free_keys) - sample_size}, RULES
    )
    assert Counter(added(target, table, LINK_ROWS)) == Counter(free_keys)


def test_chained_one_to_one_tables_use_keys_generated_in_the_same_run(spark):
    existing_dfs = make_dataframes(
        spark,
        LINK_CATALOG,
        {name: zip([1, 2]) for name in ("wallet", "details", "extra")},
    )
    growth = Growth(existing_dfs, LINK_CATALOG, dict.fromkeys(existing_dfs, 3), RULES)
    assert rows_of(growth.new_rows("extra")) == [(3,), (4,), (5,)]


def test_junction_key_space_over_64_bits_is_sampled_without_enumeration(spark):
    columns = list("abcde")
    foreign_keys = [
        ForeignKey(name, "link", [name], "thing", ["id"]) for name in columns
    ]
    link = Table.declare("link", dict.fromkeys(columns, "int8"), columns)
    catalog = Catalog([make_catalog(thing={})["thing"], link], foreign_keys)
    existing_dfs = {
        "thing": spark.range(10_000),
        **make_dataframes(spark, catalog, {"link": [(1, 2, 3, 4, 5)]}),
    }
    links = rows_of(
        Growth(existing_dfs, catalog, {"link": 2000}, RULES).new_rows("link")
    )
    assert len(set(links)) == 2000
    assert_proportions(
        [tuple(part // 5000 for part in link) for link in links],
        list(product([0, 1], repeat=5)),
    )


def test_composite_keys_allow_more_rows_than_the_sequence_column_range(spark):
    line = Table.declare("line", {"wallet": "int8", "no": "int1"}, ["wallet", "no"])
    catalog = Catalog(
        [LINK_CATALOG["wallet"], line],
        [ForeignKey("line_fk1", "line", ["wallet"], "wallet", ["id"])],
    )
    existing_dfs = make_dataframes(
        spark, catalog, {"wallet": zip([5, 9]), "line": [(5, 127), (9, 1)]}
    )
    lines_df = Growth(
        existing_dfs, catalog, {"line": 252}, replace(RULES, combined_keys=["line"])
    ).new_rows("line")
    assert set(rows_of(lines_df)) == set(product([5, 9], range(1, 128))) - {
        (5, 127),
        (9, 1),
    }


def test_rejects_undeclared_tables_and_negative_counts(spark, tmp_path):
    for row_counts, message in (
        ({"nothing": 1}, "undeclared"),
        ({"wallet": -1}, "negative"),
    ):
        with pytest.raises(ValueError, match=message):
            append_generated_rows(
                FolderDatabase(spark, tmp_path), LINK_CATALOG, row_counts
            )
    with pytest.raises(ValueError, match="foreign keys alone"):
        count_free_keys({}, LINK_CATALOG, "wallet")

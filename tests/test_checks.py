"""Test key checks, column checks, comparisons and preflight validation on rows with known violations."""

from collections import Counter
from decimal import Decimal

import pytest

from standin import Catalog, Dictionary, ForeignKey, Ratio, Settings, Table, preflight
from standin.operators.column_checks import check_columns, check_fields, count_unlisted
from standin.operators.key_checks import (
    audit_keys,
    check_foreign_keys,
    check_primary_keys,
    compute_key_stats,
)
from standin.session import create_local_df
from tests.schemas import make_catalog
from tests.support import rows_of, count_shuffled_rows

CATALOG = make_catalog(
    parent={},
    child={"a": "parent", "b": "parent?"},
    unstored={"a": "parent", "b": "nowhere"},
)


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, 1, 2),
        (1, 1, 2),
        (1, 9, 1),
        (2, 9, 9),
        (3, 1, 8),
        (4, None, None),
        (None, 2, 2),
        (None, 2, 2),
    ]
    return {
        "parent": create_local_df(spark, [(1,), (2,), (2,)], "id int"),
        "child": create_local_df(spark, child_rows, "id long, a long, b short"),
    }


def test_check_primary_keys_counts_nulls_and_duplicates(tables):
    primary_keys = {"child": ["id"], "parent": [], "unstored": ["id"]}
    assert rows_of(check_primary_keys(tables, primary_keys)) == [
        ("child", True, 8, 2, 1, 2),
        ("parent", False, 3, None, None, None),
        ("unstored", True, 0, 0, 0, 0),
    ]


def test_check_foreign_keys_counts_orphans(tables):
    assert [
        (row[0], *row[3:]) for row in rows_of(check_foreign_keys(tables, CATALOG))
    ] == [
        ("child_a", True, 7, 2, 1),
        ("child_b", True, 7, 2, 2),
        ("unstored_a", True, 0, 0, 0),
        ("unstored_b", False, 0, None, None),
    ]


def test_row_with_multiple_key_violations_is_counted_once(tables):
    assert rows_of(audit_keys(tables, CATALOG)) == [
        ("child", 8, 4, 3, 5),
        ("parent", 3, 2, 0, 2),
    ]


def test_composite_keys_match_on_all_columns_across_data_types(spark):
    parent_df = create_local_df(
        spark,
        [(Decimal("1.0"), "a"), (Decimal("2.5"), "b")],
        "x decimal(3,1), y string",
    )
    child_df = create_local_df(
        spark,
        [("a", 1), ("b", 1), ("b", 2), ("A", 1), ("a ", 1), (None, 7)],
        "y string, x long",
    )
    foreign_key = ForeignKey("fk", "child", ["x", "y"], "parent", ["x", "y"])
    stats = compute_key_stats(
        {"parent": parent_df, "child": child_df}, {}, [foreign_key]
    ).first()
    assert (stats.row_count, stats.null_rows, stats.orphan_rows) == (6, 1, 4)


def test_parent_is_shuffled_once_for_primary_key_and_two_foreign_keys(spark):
    catalog = make_catalog(parent={}, child={"a": "parent", "b": "parent"})
    table_dfs = {
        "parent": spark.range(10_000),
        "child": spark.range(0, 10, 1, 1).selectExpr("id", "id AS a", "id AS b"),
    }
    assert (
        count_shuffled_rows(spark, lambda: preflight(catalog, Settings(), table_dfs))
        < 10_200
    )


def test_foreign_keys_with_same_parent_are_counted_separately(spark):
    rows_by_table = {
        "parent": [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, ""),
            (None, "a"),
            (3, None),
            (None, None),
        ],
        "first": [(1, "a"), (1, "a"), (9, "a"), (9, "a"), (None, "a")],
        "second": [(2, ""), (2, None), (3, "c"), (9, "a"), (None, None), (None, None)],
        "empty": [],
        "third": [(1, "b"), (0, ""), (0, ""), (3, None)],
    }
    table_dfs = {
        table: create_local_df(spark, rows, "x int, y string")
        for table, rows in rows_by_table.items()
    }
    primary_keys = {
        "parent": ["x", "y"],
        "first": ["x"],
        "second": [],
        "empty": ["y"],
        "unstored": ["x"],
    }
    foreign_keys = [
        ForeignKey(f"{parent}_{columns}", table, list(columns), parent, list(columns))
        for table in [*rows_by_table, "unstored"]
        for parent, columns in [
            ("parent", "xy"),
            ("parent", "yx"),
            ("first", "x"),
            ("empty", "y"),
            ("unstored", "x"),
        ]
    ]

    def extract_keys(table, columns):
        return [
            tuple(row["xy".index(name)] for name in columns)
            for row in rows_by_table.get(table, [])
        ]

    def compute_expected_stats(table, columns, parent):
        keys = extract_keys(table, columns)
        parent_keys = extract_keys(parent, columns)
        key_counts = Counter(key for key in keys if None not in key)
        duplicate_counts = [count - 1 for count in key_counts.values() if count > 1]
        orphan_counts = [
            count for key, count in key_counts.items() if key not in parent_keys
        ]
        return (
            len(keys),
            len(keys) - key_counts.total(),
            len(key_counts),
            len(duplicate_counts),
            sum(duplicate_counts),
            sum(orphan_counts),
            len(orphan_counts),
        )

    expected = [
        (table, "", *compute_expected_stats(table, columns, table))
        for table, columns in primary_keys.items()
    ]
    expected += [
        (
            key.table,
            key.name,
            *compute_expected_stats(key.table, key.columns, key.parent),
        )
        for key in foreign_keys
    ]
    assert rows_of(compute_key_stats(table_dfs, primary_keys, foreign_keys)) == sorted(
        expected
    )


def test_preflight_detects_simple_and_composite_key_violations(spark):
    catalog = Catalog(
        [
            Table.declare("line", {"id": "int8", "no": "int4"}, ["id", "no"]),
            Table.declare("note", {"id": "int8", "no": "int4"}, ["id"]),
        ],
        [ForeignKey("about", "note", ["id", "no"], "line", ["id", "no"])],
    )
    table_dfs = {
        "line": create_local_df(
            spark, [(1, 1), (1, 1), (1, 2), (2, None), (None, 1)], "id long, no int"
        ),
        "note": create_local_df(
            spark, [(1, 1), (1, 3), (1, 3), (2, None), (None, 9)], "id long, no int"
        ),
    }
    assert sorted(preflight(catalog, Settings({"line": 1}), table_dfs).findings) == [
        ("duplicate_key", "line", "", "FAIL", 1),
        ("duplicate_key", "note", "", "FAIL", 2),
        ("null_key", "line", "", "FAIL", 2),
        ("null_key", "note", "", "FAIL", 1),
        ("orphan", "note", "about", "FAIL", 2),
    ]


def test_preflight_fails_on_errors_but_not_on_warnings(tables):
    report = preflight(
        CATALOG, Settings({"branch": 1}, {"child": Ratio("branch")}), tables
    )
    assert not report.passed
    assert sorted(report.findings) == [
        ("duplicate_key", "child", "", "FAIL", 2),
        ("duplicate_key", "parent", "", "FAIL", 1),
        ("null_key", "child", "", "FAIL", 2),
        ("orphan", "child", "child_a", "FAIL", 2),
        ("orphan", "child", "child_b", "FAIL", 2),
        ("root_without_anchor", "parent", "", "WARN", None),
        ("unknown_anchor", "branch", "", "FAIL", None),
        ("unknown_parent", "unstored", "unstored_b", "FAIL", None),
        ("unknown_ratio", "child", "", "FAIL", None),
    ]
    assert preflight(make_catalog(staff={"boss": "staff?"}), Settings(), {}).passed


def test_check_columns_counts_null_length_and_range_violations(spark):
    table = Table.declare(
        "t",
        {"code": "varchar(2)", "n": "int2", "sum": "numeric(4,2)"},
        not_null=["code"],
    )
    rows = [
        ("😀😀", -32768, Decimal("99.99")),
        ("ab ", 32768, Decimal(-100)),
        ("", -32769, None),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "code string, n int, sum decimal(18,2)")
    assert rows_of(check_columns({"t": df}, Catalog([table]))) == [
        ("t", "code", 1, 1, 0),
        ("t", "n", 0, 0, 2),
        ("t", "sum", 0, 0, 1),
    ]


def test_check_fields_counts_csv_type_and_allowed_value_violations(spark):
    table = Table.declare("t", {"flag": "char(1)", "n": "int2", "day": "date"})
    dictionary_config = {
        "domain_profile": "d",
        "domains": {"d": {"column_patterns": {"flag": ["Y", "N"]}}},
    }
    rows = [("1", "Y", "2024-02-29"), ("40000", "y", "2023-02-29"), ("1.0", None, None)]
    raw_df = create_local_df(spark, rows, "n string, flag string, day string")
    actual = rows_of(
        check_fields(raw_df, table, Dictionary.from_document(dictionary_config))
    )
    assert actual == [("day", 3, 3, 1, 1), ("flag", 2, 3, 1, 1), ("n", 1, 3, 0, 2)]


def test_disallowed_values_are_counted_per_table(spark):
    catalog = Catalog(
        Table.declare(name, {"kind": "varchar(2)", "n": "int4"})
        for name in ("listed", "free")
    )
    domain_config = {
        "table_prefix_overrides": {"listed": {"kind": ["a", "too long"], "n": [1, 2]}}
    }
    df = create_local_df(
        spark,
        [("a", 1), ("A", 3), ("too long", None), (None, 2)],
        catalog["free"].schema,
    )
    dictionary = Dictionary.from_document(
        {"domain_profile": "own", "domains": {"own": domain_config}}
    )
    assert rows_of(count_unlisted(dict.fromkeys(catalog, df), catalog, dictionary)) == [
        ("free", 0),
        ("listed", 3),
    ]

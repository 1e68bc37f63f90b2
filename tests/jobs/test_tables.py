"""Tests for the single-table jobs."""

import re
from datetime import datetime, timedelta

from standin.jobs import tables
from tests.support import (
    AS_OF,
    MIN_DATE,
    SENTENCE_PATTERN,
    assert_independent,
    assert_count_near,
    assert_proportions,
    assert_uniform,
    collect_columns,
    rows_of,
    check_and_drop_nulls,
)


def test_each_column_uses_first_matching_rule(spark, data_dir, size_of):
    actual = collect_columns(tables.generate_table(spark, data_dir))
    assert sorted(actual["customer_id"]) == list(range(1, size_of("bank_account") + 1))
    assert set(actual["rel_customer"]) == {None}
    assert_proportions(
        actual["co_code"], [f"COMP0000000{number}" for number in range(1, 6)]
    )
    assert all(
        name.isalpha()
        for name in actual["short_name"] + check_and_drop_nulls(actual["town"])
    )
    assert_proportions(check_and_drop_nulls(actual["gender"]), "FMX")
    assert_proportions(
        check_and_drop_nulls(actual["customer_status"]),
        ["ENROLLED", "DORMANT", "BARRED", "LEFT"],
    )
    assert_uniform(
        check_and_drop_nulls(actual["date_of_birth"]),
        AS_OF - timedelta(29200),
        AS_OF - timedelta(6570),
    )
    assert all(
        re.fullmatch("[A-Z]{6}", code)
        for code in check_and_drop_nulls(actual["sector_code"])
    )
    assert_uniform(check_and_drop_nulls(actual["risk_score"]), 0, 9_999_999, decimals=2)
    assert all(
        re.fullmatch(SENTENCE_PATTERN, note)
        for note in check_and_drop_nulls(actual["notes"])
    )
    assert_independent(actual["gender"], actual["is_resident"])


def test_generate_like_matches_source_schema_and_row_count(spark, data_dir, size_of):
    df = tables.generate_like(spark, data_dir)
    assert df.dtypes == spark.read.parquet(f"{data_dir}/orders.parquet").dtypes
    actual = collect_columns(df)
    assert sorted(actual["o_orderkey"]) == list(range(1, size_of("orders") + 1))
    assert_uniform(actual["o_custkey"], 1, size_of("customer"))
    assert_uniform(
        check_and_drop_nulls(actual["o_totalprice"]), 100, 5_000_000, decimals=2
    )
    assert_uniform(
        check_and_drop_nulls(actual["o_orderdate"]),
        datetime(2010, 1, 1),
        datetime(2024, 1, 1),
    )
    assert all(
        re.fullmatch(SENTENCE_PATTERN, status)
        for status in check_and_drop_nulls(actual["o_orderstatus"])
    )


def test_union_of_slices_equals_full_table(spark, data_dir, size_of):
    actual = collect_columns(tables.generate_slice(spark, data_dir))
    num_rows = size_of("bank_atm_transaction")
    expected = [
        (key, k)
        for k in range(7)
        for key in range(k * num_rows // 7 + 1, (k + 1) * num_rows // 7 + 1)
    ]
    assert sorted(zip(actual["entry_id"], actual["slice_no"])) == expected
    assert set(actual["equals_whole"]) == {True}
    assert_uniform(actual["account_id"], 1, size_of("bank_account"))
    assert len(set(actual["amount"])) > 0.99 * num_rows


def test_wide_table_has_no_constraint_violations(spark, data_dir, sql, size_of):
    query = "SELECT column_name, ordinal_position, is_nullable FROM catalog_columns WHERE table_name LIKE 'wide_%'"
    num_rows = size_of("bank_customer")
    column_stats = rows_of(tables.generate_wide_table(spark, data_dir))
    for (name, position, nullable), (*actual, null_count, violations) in zip(
        sorted(sql(query)), column_stats, strict=True
    ):
        assert (*actual, violations) == (name, position, num_rows, 0)
        assert bool(null_count) == nullable
        assert_count_near(null_count, num_rows * 0.05 * nullable)


def test_bulk_rules_ignore_column_names(spark, data_dir, sql, size_of):
    actual = collect_columns(tables.bulk_generate_table(spark, data_dir))
    assert sorted(actual["entry_id"]) == list(
        range(1, size_of("bank_atm_transaction") + 1)
    )
    assert_proportions(
        actual["account_id"],
        [key for (key,) in sql("SELECT account_id FROM bank_account")],
    )
    assert_uniform(actual["amount"], 0, 999_999, decimals=2)
    assert_uniform(actual["booking_date"], MIN_DATE, AS_OF)
    assert_uniform(
        check_and_drop_nulls(actual["booked_at"]),
        datetime(2010, 1, 1),
        datetime(2024, 1, 1),
    )
    assert_proportions(check_and_drop_nulls(actual["is_reversal"]), [True, False])
    assert all(
        re.fullmatch("[A-Z]{10}", text)
        for text in check_and_drop_nulls(actual["narrative"])
    )
    assert all(
        re.fullmatch(b"[A-Za-z]{6}", mark)
        for mark in check_and_drop_nulls(actual["auth_mark"])
    )


def test_appended_rows_continue_stored_key_sequence(spark, data_dir, sql):
    stored = sql(
        "SELECT account_id, false, customer_id, currency, working_balance FROM bank_account ORDER BY 1"
    )
    rows = rows_of(tables.top_up_table(spark, data_dir))
    assert rows[: len(stored)] == stored
    ids, is_new, customer_ids, currencies, balances = zip(*rows[len(stored) :])
    assert ids == tuple(
        stored[-1][0] + 1 + offset for offset in range(-(-len(stored) // 10))
    ) and all(is_new)
    assert_proportions(
        customer_ids, [key for (key,) in sql("SELECT customer_id FROM bank_customer")]
    )
    assert_proportions(
        currencies, [key for (key,) in sql("SELECT currency_code FROM bank_currency")]
    )
    assert_uniform(check_and_drop_nulls(balances), 100, 5_000_000, decimals=2)


def test_inject_nulls_affects_only_nullable_non_key_columns(spark, data_dir, sql):
    df = tables.inject_nulls(spark, data_dir)
    stored = sql(f"SELECT {', '.join(df.columns)} FROM bank_account ORDER BY 1")
    masked = rows_of(df)
    assert [row[:4] for row in masked] == [row[:4] for row in stored]
    for col_idx in range(4, 8):
        assert all(
            new[col_idx] in (None, old[col_idx]) for old, new in zip(stored, masked)
        )
        check_and_drop_nulls(
            [
                new[col_idx]
                for old, new in zip(stored, masked)
                if old[col_idx] is not None
            ]
        )

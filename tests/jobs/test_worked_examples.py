"""Run jobs on a small fictional bank dataset and compare with hand-computed results."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from standin.jobs import checks, profiles
from tests.support import assert_same_rows, rows_of

# "common" appears twice, followed by 51 unique titles. The last two fall outside the top 50 values kept in a profile.
TITLES = ["common", "common", "", *(f"t{i:02}" for i in range(50))]
JANUARY = datetime(2024, 1, 31, 23, 59)
MARCH = datetime(2024, 3, 1)

STORED_TABLES = {
    "bank_company": {"code": ["A", "a", "A", "", None]},
    "bank_currency": {
        "code": pa.array([], pa.string()),
        "company": pa.array([], pa.string()),
    },
    "bank_customer": {
        "id": [1, 2, 3, 4],
        "company": ["A"] * 4,
        "status": ["OPEN", "OPEN", "open ", None],
    },
    "bank_account": {"id": list(range(53)), "customer": [1] * 53, "title": TITLES},
    "bank_account_details": {"account": [1, 1, 1, None], "line": [1, 1, 2, 3]},
    "bank_arrangement": {"id": ["x", "y"], "status": ["", ""]},
    "bank_atm_transaction": {
        "id": [1, 1, 2, 3],
        "loaded_at": [JANUARY, JANUARY, JANUARY, MARCH],
        "transaction_type": ["cash", "cash", "", "fee"],
        "currency": [None, None, None, "EUR"],
        "reversal_flag": ["N", "N", None, None],
    },
}
PRIMARY_KEYS = {"bank_account_details": ["account", "line"]}
FOREIGN_KEYS = [
    ("bank_currency", "company", "bank_company", "code"),
    ("bank_customer", "company", "bank_company", "code"),
    ("bank_account", "customer", "bank_customer", "id"),
    ("bank_note", "account", "bank_account", "id"),
]
VALUE_LISTS = [
    ("suffix", "", "STATUS", ["OPEN", "CLOSED", "CLOSED"]),
    ("table", "bank_arr", "status", ["", "LIVE"]),
    ("exact", "", "reversal_flag", None),
    ("substring", "", "flag", ["Y"]),
    ("exact", "", "company", ["Z"]),
]


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    def rows_to_columns(names, rows):
        return dict(zip(names.split(), zip(*rows)))

    catalog_rows = []
    for table, columns in (
        STORED_TABLES | {"bank_note": {"id": [0], "account": [0]}}
    ).items():
        primary_key = PRIMARY_KEYS.get(table, list(columns)[:1])
        for position, field in enumerate(pa.table(columns).schema, 1):
            sql_type = {"string": "text", "int64": "int8"}.get(
                str(field.type), "timestamp"
            )
            pk_position = (
                primary_key.index(field.name) + 1 if field.name in primary_key else 0
            )
            catalog_rows.append(
                (
                    "bank",
                    table,
                    field.name,
                    position,
                    sql_type,
                    not pk_position,
                    pk_position,
                )
            )
    metadata = {
        "catalog_columns": rows_to_columns(
            "table_schema table_name column_name ordinal_position declared_type is_nullable pk_position",
            catalog_rows,
        ),
        "catalog_foreign_keys": rows_to_columns(
            "table_schema constraint_name key_position table_name column_name ref_table ref_column",
            [("bank", f"fk_{fk[0]}", 1, *fk) for fk in FOREIGN_KEYS],
        ),
        "domain_lists": rows_to_columns(
            "rule_no domain_name tier table_prefix name_pattern choices",
            [
                (rule_no, "retail_bank", *entry)
                for rule_no, entry in enumerate(VALUE_LISTS)
            ],
        ),
    }
    bank_dir = tmp_path_factory.mktemp("bank")
    for table, columns in (STORED_TABLES | metadata).items():
        int32_columns = {
            name: pa.array(values, pa.int32())
            for name, values in columns.items()
            if name.endswith("position")
        }
        pq.write_table(pa.table(columns | int32_columns), bank_dir / f"{table}.parquet")
    return str(bank_dir)


def test_table_counts_distinguish_empty_from_missing_tables(spark, bank):
    assert rows_of(profiles.table_counts(spark, bank)) == [
        ("bank_account", True, 53),
        ("bank_account_details", True, 4),
        ("bank_arrangement", True, 2),
        ("bank_atm_transaction", True, 4),
        ("bank_company", True, 5),
        ("bank_currency", True, 0),
        ("bank_customer", True, 4),
        ("bank_note", False, 0),
    ]


def test_fanout_is_floored_with_minimum_of_one_and_null_for_empty_tables(spark, bank):
    assert rows_of(profiles.fanout_ratios(spark, bank)) == [
        ("bank_account", "bank_customer", 53, 4, 13),
        ("bank_currency", "bank_company", 0, 5, None),
        ("bank_customer", "bank_company", 4, 5, 1),
        ("bank_note", "bank_account", 0, 53, None),
    ]


def test_key_pools_skip_nulls_and_empty_strings_and_are_case_sensitive(spark, bank):
    assert rows_of(profiles.key_pool_counts(spark, bank)) == [
        ("bank_account", "id", 53, 53),
        ("bank_account_details", "account", 3, 1),
        ("bank_account_details", "line", 4, 3),
        ("bank_arrangement", "id", 2, 2),
        ("bank_atm_transaction", "id", 4, 3),
        ("bank_company", "code", 3, 2),
        ("bank_currency", "code", 0, 0),
        ("bank_customer", "id", 4, 4),
    ]


def test_leak_audit_keeps_top_50_values_and_breaks_ties_by_value(spark, bank):
    title_leaks = [("bank_account", "title", str(3 + i), f"t{i:02}") for i in range(48)]
    other_leaks = [
        ("bank_account", "title", "2", ""),
        ("bank_customer", "status", "3", "open "),
    ]
    assert_same_rows(
        rows_of(checks.audit_real_value_leaks(spark, bank)), title_leaks + other_leaks
    )


def test_dictionary_check_reports_both_stored_and_listed_values(spark, bank):
    assert rows_of(checks.check_dictionary_values(spark, bank)) == [
        ("bank_arrangement", "status", "", True, 2),
        ("bank_arrangement", "status", "LIVE", True, 0),
        ("bank_customer", "status", "CLOSED", True, 0),
        ("bank_customer", "status", "OPEN", True, 2),
        ("bank_customer", "status", "open ", False, 1),
    ]


def test_incremental_profile_weights_are_cumulative_across_batches(spark, bank):
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert rows_of(profiles.update_profile_incrementally(spark, bank)) == [
        (january, "reversal_flag", "N", 2, 1.0),
        (january, "transaction_type", "", 1, 0.333333),
        (january, "transaction_type", "cash", 2, 0.666667),
        (march, "currency", "EUR", 1, 1.0),
        (march, "reversal_flag", "N", 2, 1.0),
        (march, "transaction_type", "", 1, 0.25),
        (march, "transaction_type", "cash", 2, 0.5),
        (march, "transaction_type", "fee", 1, 0.25),
    ]

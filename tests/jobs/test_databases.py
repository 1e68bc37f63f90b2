"""Tests for the database-level jobs, using extracts with 1,000 customers (four scale units of 300)."""

import gzip
import hashlib
from datetime import date

import pytest

from standin import generate_tables
from standin.jobs.bank import JobInputs
from standin.operators.column_checks import check_columns
from tests.support import rows_of

UNITS = 4
DEFAULT_SIZES = {
    "bank_company": 100,
    "bank_sector": 100,
    "bank_audit_log": 300,
    "bank_currency": 300,
    "bank_customer": 300,
    "bank_account": 900,
    "bank_account_details": 2700,
    "bank_atm_transaction": 2700,
    "bank_stmt_entry": 2700,
    "bank_arrangement": 900,
    "bank_arrangement_activity": 2700,
    "bank_arrangement_details": 900,
}


def rows_by_table(df):
    return {table: tuple(rest) for table, *rest in rows_of(df)}


@pytest.mark.parametrize("schema", ["bank", "payments"])
def test_generated_values_satisfy_column_constraints(spark, data_dir, schema):
    inputs = JobInputs.read(spark, data_dir, schema)
    violations = rows_of(
        check_columns(generate_tables(spark, inputs.blueprint(2000)), inputs.catalog)
    )
    assert len(violations) == sum(
        len(table.columns) for table in inputs.catalog.values()
    )
    assert {row[2:] for row in violations} == {(0, 0, 0)}


def assert_stored_compactly(output_dir, table, key, expected_rows):
    files = list(output_dir.glob(f"files/{table}/load-*/part-*"))
    contents = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert all(text.startswith(f"{key},") for text in contents)
    assert sum(text.count("\n") - 1 for text in contents) == expected_rows
    assert sum(file.stat().st_size for file in files) < 0.6 * sum(map(len, contents))
    assert {
        file.suffixes[-2] for file in output_dir.glob("target/*/load-*/part-*")
    } == {".zstd"}

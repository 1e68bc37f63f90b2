"""Jobs that generate or extend a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.jobs.bank import SETTINGS, JobInputs, ceil_div
from standin.model.catalog import Catalog, ForeignKey, Table
from standin.operators import generate
from standin.operators.column_checks import check_fields
from standin.operators.comparison import row_digest
from standin.operators.pools import KeyPool
from standin.plans.blueprint import Blueprint
from standin.session import run_concurrently, new_scratch_path, union_all
from standin.sources.csv import read_fields, write_chunks
from standin.sources.extracts import Extracts
from standin.sources.tables import StoredTable
from standin.workflows.chunks import generate_in_bulk
from standin.workflows.updates import top_up

NUM_SLICES = 7


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one customer per source account, filling each column by key role, dictionary list, name or type."""
    inputs = JobInputs.read(spark, data_dir, "bank", "bank_account")
    blueprint = inputs.blueprint(
        {**SETTINGS.anchors, "bank_customer": inputs.rows["bank_account"]}
    )
    return generate.generate_table(spark, blueprint, "bank_customer")


def generate_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic ``orders`` table from the source schema and row count, without using source values."""
    extracts = Extracts(spark, data_dir)
    orders_df, customer_df = extracts.tables("orders", "customer").values()
    catalog = Catalog(
        [
            Table.like("orders", orders_df.schema, ["o_orderkey"]),
            Table.like("customer", customer_df.schema, ["c_custkey"]),
        ],
        [ForeignKey("orders_fk1", "orders", ["o_custkey"], "customer", ["c_custkey"])],
    )
    return generate.generate_table(
        spark, Blueprint(catalog, extracts.counts(*catalog), SETTINGS.rules), "orders"
    )


def generate_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the statement entries in seven independent slices and compare them with a full-table generation."""
    inputs = JobInputs.read(
        spark, data_dir, "bank", "bank_account", "bank_atm_transaction"
    )
    num_rows = inputs.rows["bank_atm_transaction"]
    blueprint = inputs.blueprint(
        {"bank_account": inputs.rows["bank_account"], "bank_stmt_entry": num_rows}
    )
    output_columns = ["account_id", "amount", "booking_date"]

    def build_slice(slice_no: int) -> DataFrame:
        start, stop = (
            boundary * num_rows // NUM_SLICES for boundary in (slice_no, slice_no + 1)
        )
        slice_df = generate.generate_table(
            spark, blueprint, "bank_stmt_entry", start=start, stop=stop
        )
        return slice_df.selectExpr(
            "entry_id",
            f"{slice_no} AS slice_no",
            *output_columns,
            *row_digest(slice_df, "sliced"),
        )

    slices_df = union_all(map(build_slice, range(NUM_SLICES)))
    full_df = generate.generate_table(spark, blueprint, "bank_stmt_entry")
    return slices_df.join(
        full_df.selectExpr("entry_id", *row_digest(full_df, "whole")),
        "entry_id",
        "left",
    ).selectExpr(
        "entry_id",
        "slice_no",
        *output_columns,
        "sliced_0 <=> whole_0 AND sliced_1 <=> whole_1 AS equals_whole",
    )


def generate_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of 300 mixed-type columns as CSV, then count null and invalid values per column in the files."""
    inputs = JobInputs.read(spark, data_dir, "lab", "bank_customer", keys=False)
    blueprint = inputs.blueprint(inputs.rows["bank_customer"])
    path = new_scratch_path(spark, "wide")
    write_chunks(generate.generate_table(spark, blueprint, "wide_order_entry"), path)
    fields = read_fields(spark, [path], spark.read.csv(path, header=True).columns)
    return check_fields(
        fields, inputs.catalog["wide_order_entry"], blueprint.rules.dictionary
    )


def bulk_generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate statement entries for existing accounts in chunks, using the plain rules, and read the merged files.

    The output keys are collected into a key pool for child tables. The job fails unless the pool
    contains every key exactly once.
    """
    read_tasks = [
        lambda: JobInputs.read(spark, data_dir, "bank", "bank_atm_transaction"),
        lambda: KeyPool.of(
            Extracts(spark, data_dir).table("bank_account").select("account_id")
        ),
    ]
    inputs, account_pool = run_concurrently(spark, read_tasks)
    blueprint = inputs.blueprint(
        {"bank_stmt_entry": inputs.rows["bank_atm_transaction"]}, plain=True
    )
    pools = {
        key.name: account_pool for key in inputs.catalog.keys_of("bank_stmt_entry")
    }
    entries = generate_in_bulk(
        spark, blueprint, "bank_stmt_entry", new_scratch_path(spark, "bulk"), pools
    )
    if (expected_keys := blueprint.rows("bank_stmt_entry")) and (
        actual_keys := entries.key_pool().size
    ) != expected_keys:
        raise RuntimeError(
            f"the merged files offer {actual_keys} keys instead of {expected_keys}"
        )
    return entries.rows


def top_up_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 10% more rows to a copy of the accounts, with new primary keys and existing customers and currencies."""
    inputs = JobInputs.read(spark, data_dir, "bank")
    source_tables = Extracts(spark, data_dir).tables(
        "bank_account", "bank_customer", "bank_currency"
    )
    target = StoredTable(spark, new_scratch_path(spark, "accounts"))
    num_new_rows = ceil_div(target.append(source_tables["bank_account"]), 10)
    top_up(
        target,
        inputs.catalog,
        "bank_account",
        num_new_rows,
        source_tables,
        inputs.settings.rules,
    )
    is_new = (
        F.col("account_id")
        > source_tables["bank_account"].selectExpr("max(account_id)").first()[0]
    )
    return target.read().select(
        "account_id",
        is_new.alias("is_new"),
        "customer_id",
        "currency",
        "working_balance",
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set 5% of the values in nullable account columns to null, leaving key and NOT NULL columns unchanged."""
    extracts = Extracts(spark, data_dir)
    catalog = extracts.catalog("bank")
    nullable_columns = [
        column.name
        for column in catalog.value_columns("bank_account")
        if column.nullable
    ]
    accounts_df = generate.inject_nulls(
        extracts.table("bank_account"),
        nullable_columns,
        catalog["bank_account"].primary_key,
    )
    unchanged_columns = ["account_id", "customer_id", "currency", "opening_date"]
    return accounts_df.select(
        *unchanged_columns,
        "account_status",
        "working_balance",
        "maturity_date",
        "is_joint",
    )

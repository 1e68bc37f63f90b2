"""Jobs that replay a stored table through a streaming query, restart it once, and return the final result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.jobs.bank import SETTINGS
from standin.jobs.profiles import NUMERIC_STAT_COLUMNS, round_columns
from standin.jobs.synthesis import TRANSACTION_ACCOUNT_FK, TRANSACTIONS_TABLE
from standin.model.catalog import Table
from standin.session import new_scratch_path
from standin.sources.extracts import Extracts
from standin.sources.tables import FolderDatabase
from standin.streaming.loading import append_children, load_chunks
from standin.streaming.monitoring import (
    category_shares,
    keep_summary,
    tally_violations,
    watch_drift,
)
from standin.streaming.replay import replay

BASELINE_END = "2023-11-01"
STATEMENT_ENTRY_TABLE = Table.declare(
    "bank_stmt_entry",
    {
        "entry_id": "int8",
        "account_id": "int8",
        "amount": "numeric(12,2)",
        "booking_date": "date",
        "booked_at": "timestamp",
        "is_reversal": "bool",
        "narrative": "varchar(60)",
        "auth_mark": "bytea",
    },
    not_null=["entry_id", "account_id", "amount", "booking_date"],
)
CARD_TRANSACTION_TABLE = Table.declare(
    "card_transaction",
    {
        "account_id": "int8",
        "txn_no": "int4",
        "txn_uid": "uuid",
        "txn_amount": "numeric(9,2)",
        "date_time": "timestamp",
    },
    primary_key=["account_id", "txn_no"],
    not_null=["txn_uid", "txn_amount", "date_time"],
)
TRANSACTIONS_PER_ACCOUNT = 20


def _create_output_database(spark: SparkSession) -> FolderDatabase:
    return FolderDatabase(spark, new_scratch_path(spark, "stream"))


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the numeric profile of the card transactions as they arrive."""
    columns = ["txn_amount", "fx_rate", "curr_no"]
    output_db = _create_output_database(spark)
    transactions_df = (
        Extracts(spark, data_dir)
        .table(TRANSACTIONS_TABLE)
        .select("loaded_at", *columns)
    )
    profile_table = output_db.table("profile")
    profiler = partial(
        keep_summary, name=TRANSACTIONS_TABLE, saved=profile_table, kinds=["numeric"]
    )
    replay(transactions_df, ["loaded_at"], profiler, output_db.path)
    return profile_table.read().selectExpr(
        "column_name",
        "row_count",
        "null_count",
        *round_columns(6, *NUMERIC_STAT_COLUMNS),
    )


def stream_load_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming statement chunks, each record exactly once, and report loaded and rejected totals per chunk."""
    output_db = _create_output_database(spark)
    target_table = output_db.table(STATEMENT_ENTRY_TABLE.name)
    quarantine_table = output_db.table("quarantine")
    loader = partial(
        load_chunks,
        declared=STATEMENT_ENTRY_TABLE,
        table=target_table,
        quarantine=quarantine_table,
        whole_seconds=True,
    )
    replay(
        Extracts(spark, data_dir).table("stmt_entry_chunks"),
        ["chunk_id", "written_at"],
        loader,
        output_db.path,
    )

    loaded_df = target_table.read().selectExpr("chunk_id", "true AS loaded", "amount")
    rejected_df = quarantine_table.read().selectExpr(
        "chunk_id", "false AS loaded", "CAST(0 AS DECIMAL(12, 2)) AS amount"
    )
    agg_exprs = (
        "count_if(loaded) AS loaded_rows",
        "count_if(NOT loaded) AS rejected_rows",
        "sum(amount) AS amount_sum",
    )
    return (
        loaded_df.unionByName(rejected_df)
        .groupBy("chunk_id")
        .agg(*map(F.expr, agg_exprs))
    )


def stream_generate_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 20 card transactions for each incoming account."""
    path = new_scratch_path(spark, "stream")
    generator = partial(
        append_children,
        child=CARD_TRANSACTION_TABLE,
        parent_key=["account_id"],
        counter="txn_no",
        per_parent=TRANSACTIONS_PER_ACCOUNT,
        rules=SETTINGS.rules,
        path=f"{path}/children",
    )
    replay(
        Extracts(spark, data_dir).table("bank_account").select("account_id"),
        ["account_id"],
        generator,
        path,
    )
    return spark.read.schema(CARD_TRANSACTION_TABLE.schema).parquet(f"{path}/children")


def stream_check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming card transactions against the stored accounts and count violations per ingestion date."""
    transactions_df, accounts_df = (
        Extracts(spark, data_dir).tables(TRANSACTIONS_TABLE, "bank_account").values()
    )
    output_db = _create_output_database(spark)
    required_columns = ["account_id", "date_time"]
    violation_counts_table = output_db.table("tally")
    validator = partial(
        tally_violations,
        arrived="loaded_at",
        key=["txn_id"],
        not_null=required_columns,
        link=TRANSACTION_ACCOUNT_FK,
        parent=accounts_df,
        seen=output_db.table("seen_keys"),
        tally=violation_counts_table,
    )
    replay(
        transactions_df.select("txn_id", "loaded_at", *required_columns),
        ["loaded_at"],
        validator,
        output_db.path,
    )
    return violation_counts_table.read()


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily drift from October's transaction type distribution, which indicates stale profiles."""
    transactions_df = (
        Extracts(spark, data_dir)
        .table(TRANSACTIONS_TABLE)
        .select("loaded_at", "date_time", "transaction_type")
    )
    output_db = _create_output_database(spark)
    baseline_table = output_db.table("baseline")
    report_table = output_db.table("drift")
    baseline_table.replace(
        category_shares(
            transactions_df.filter(F.col("date_time") < BASELINE_END),
            "transaction_type",
        )
    )
    table_kwargs = {
        "baseline": baseline_table.read(),
        "counts": output_db.table("counts"),
        "report": report_table,
    }
    drift_monitor = partial(
        watch_drift, time="date_time", column="transaction_type", **table_kwargs
    )
    replay(transactions_df, ["loaded_at"], drift_monitor, output_db.path)
    return report_table.read()

"""Jobs that profile source tables and generate synthetic rows with similar distributions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.jobs.bank import SETTINGS
from standin.model.catalog import Catalog, ForeignKey, Table
from standin.model.profile import Profile
from standin.operators.cells import Tables, get_session
from standin.operators.fidelity import column_distances
from standin.operators.generate import (
    draw_learned,
    generate_like,
    generate_table,
    generate_tables,
)
from standin.operators.profiling import learn_profile
from standin.plans.blueprint import Blueprint
from standin.plans.rules import ValueRules
from standin.plans.scenario import Scenario
from standin.plans.settings import Settings
from standin.session import run_concurrently, create_local_df, new_scratch_path
from standin.sources.extracts import Extracts
from standin.sources.tables import StoredTable
from standin.workflows.learning import SavedProfile, learn_database
from standin.workflows.runs import Workspace, generate_database

TRANSACTIONS_TABLE = "bank_atm_transaction"
ACCOUNT_CUSTOMER_FK = ForeignKey(
    "bank_account_fk1",
    "bank_account",
    ["customer_id"],
    "bank_customer",
    ["customer_id"],
)
TRANSACTION_ACCOUNT_FK = ForeignKey(
    "bank_atm_transaction_fk1",
    TRANSACTIONS_TABLE,
    ["account_id"],
    "bank_account",
    ["account_id"],
)
CASH_RUSH_SCENARIO = Scenario.from_document(
    "cash_rush",
    {
        "volume_skews": {TRANSACTIONS_TABLE: 1.5},
        "column_overrides": {
            TRANSACTIONS_TABLE: {"transaction_type": ["deposit", "withdrawal"]}
        },
        "date_context": {"date_range_years": 0},
    },
)


def _build_value_rules(profile: Profile) -> ValueRules:
    return SETTINGS.with_rules(profile=profile).rules


def _learn_table_profile(table: str, df: DataFrame) -> tuple[Profile, int]:
    """Return a table's profile and row count."""
    profile = learn_profile({table: df}, quartiles=False)
    return profile, next((column.row_count for column in profile.values()), 0)


def _save_and_reload_profile(
    tables: Tables, exclude: Mapping[str, Collection[str]]
) -> Profile:
    """Profile the tables, save the profile, and return it as loaded from storage."""
    spark = get_session(tables)
    saved_profile = SavedProfile(spark, new_scratch_path(spark, "profile"))
    if skipped := learn_database(
        tables.get, tables, saved_profile, exclude=exclude, quartiles=False
    ).skipped:
        raise RuntimeError(
            f"cannot synthesize tables that could not be learned: {skipped}"
        )
    return saved_profile.load()


def _resample_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    source_df = Extracts(spark, data_dir).table(table).select(*columns)
    profile, row_count = _learn_table_profile(table, source_df)
    return draw_learned(
        spark, profile, table, source_df.schema, row_count, SETTINGS.rules.seed
    )


def sample_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample transaction types, currencies and reversal flags according to their source frequencies."""
    return _resample_columns(
        spark,
        data_dir,
        TRANSACTIONS_TABLE,
        "transaction_type",
        "currency",
        "reversal_flag",
    )


def sample_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample merchants and narratives from the 50 most frequent source values."""
    return _resample_columns(
        spark, data_dir, TRANSACTIONS_TABLE, "merchant_id", "narrative"
    )


def sample_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rates, balances and versions from normal distributions fitted to the source and bounded by its range."""
    return _resample_columns(
        spark, data_dir, "bank_account", "interest_rate", "working_balance", "curr_no"
    )


def sample_booleans_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample booleans at the source ratio of true values, and dates and timestamps within the source date range."""
    return _resample_columns(
        spark, data_dir, TRANSACTIONS_TABLE, "card_present", "value_date", "date_time"
    )


def synthesize_from_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic accounts from their saved profile. Account titles are sensitive, so they are not profiled."""
    extracts = Extracts(spark, data_dir)
    accounts_df = extracts.table("bank_account")
    profile = _save_and_reload_profile(
        {"bank_account": accounts_df}, {"bank_account": ["account_title"]}
    )
    table_definitions = [
        Table.declare("bank_customer", {"customer_id": "int8"}, ["customer_id"]),
        Table.like(
            "bank_account",
            accounts_df.schema,
            ["account_id"],
            types={"account_title": "varchar(70)"},
        ),
    ]
    catalog = Catalog(table_definitions, [ACCOUNT_CUSTOMER_FK])
    return generate_table(
        spark,
        Blueprint(catalog, extracts.counts(*catalog), _build_value_rules(profile)),
        "bank_account",
    )


def synthesize_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and join synthetic customers, accounts and transactions that match the source fan-out and distributions."""
    extracts = Extracts(spark, data_dir)
    source_tables = extracts.tables("bank_customer", "bank_account", TRANSACTIONS_TABLE)
    table_definitions = (
        Table.like(table, df.schema, df.columns[:1])
        for table, df in source_tables.items()
    )
    catalog = Catalog(table_definitions, [ACCOUNT_CUSTOMER_FK, TRANSACTION_ACCOUNT_FK])
    profile = _save_and_reload_profile(
        source_tables, {table: catalog.key_columns(table) for table in catalog}
    )
    workspace = Workspace(spark, new_scratch_path(spark, "twin"), StoredTable)
    generate_database(
        workspace,
        catalog,
        Settings(rules=_build_value_rules(profile)),
        live_rows=extracts.counts(*catalog),
    )

    customers_df, accounts_df, transactions_df = workspace.files.read(
        source_tables
    ).values()
    return transactions_df.join(
        accounts_df.join(customers_df, "customer_id"), "account_id"
    ).select(
        "txn_id",
        "transaction_type",
        "txn_amount",
        "account_id",
        "account_status",
        "customer_id",
        "customer_status",
    )


def synthesize_with_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate transactions from the source distributions, with scenario overrides for volume, types and dates."""
    columns = [
        "txn_id",
        "transaction_type",
        "value_date",
        "currency",
        "txn_amount",
        "card_present",
    ]
    source_df = Extracts(spark, data_dir).table(TRANSACTIONS_TABLE).select(*columns)
    profile, row_count = _learn_table_profile(
        TRANSACTIONS_TABLE, source_df.drop("txn_id")
    )
    settings = Settings(
        {TRANSACTIONS_TABLE: row_count},
        rules=_build_value_rules(profile),
        scenarios={CASH_RUSH_SCENARIO.name: CASH_RUSH_SCENARIO},
    )
    catalog = Catalog([Table.like(TRANSACTIONS_TABLE, source_df.schema, ["txn_id"])])
    return generate_table(
        spark, settings.blueprint(catalog, CASH_RUSH_SCENARIO.name), TRANSACTIONS_TABLE
    )


def synthetic_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per market segment for synthetic customers and orders. The totals confirm referential integrity."""
    extracts = Extracts(spark, data_dir)
    read_tasks = [
        lambda: _learn_table_profile(
            "customer", extracts.table("customer").select("c_mktsegment")
        ),
        lambda: extracts.count("orders"),
    ]
    (profile, customer_count), order_count = run_concurrently(spark, read_tasks)
    order_column_types = {
        "o_orderkey": "int8",
        "o_custkey": "int8",
        "o_totalprice": "numeric(18,2)",
    }
    catalog = Catalog(
        [
            Table.declare(
                "customer",
                {"c_custkey": "int8", "c_mktsegment": "text"},
                ["c_custkey"],
                ["c_mktsegment"],
            ),
            Table.declare(
                "orders",
                order_column_types,
                ["o_orderkey"],
                not_null=order_column_types,
            ),
        ],
        [ForeignKey("orders_fk1", "orders", ["o_custkey"], "customer", ["c_custkey"])],
    )
    blueprint = Blueprint(
        catalog,
        {"customer": customer_count, "orders": order_count},
        _build_value_rules(profile),
    )
    customers_df, orders_df = generate_tables(spark, blueprint).values()

    customer_totals_df = orders_df.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.expr("count(*) AS orders"), F.expr("sum(o_totalprice) AS spent")
    )
    agg_exprs = (
        "count(*) AS customer_count",
        "sum(orders) AS order_count",
        "sum(spent) AS revenue",
    )
    segment_totals_df = (
        customers_df.join(customer_totals_df, "c_custkey", "left")
        .groupBy("c_mktsegment")
        .agg(*map(F.expr, agg_exprs))
    )
    segment_rows = (
        (segment,) for column in profile.values() for segment in column.top_values or ()
    )
    report_df = (
        create_local_df(spark, segment_rows, "c_mktsegment string")
        .join(segment_totals_df, "c_mktsegment", "left")
        .fillna(0)
    )
    return report_df.withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))


def synthetic_fidelity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic card transactions and report each column's distance from the source distribution."""
    columns = [
        "transaction_type",
        "currency",
        "merchant_id",
        "card_present",
        "txn_amount",
        "fx_rate",
        "value_date",
    ]
    source_df = Extracts(spark, data_dir).table(TRANSACTIONS_TABLE).select(*columns)
    profile, row_count = _learn_table_profile(TRANSACTIONS_TABLE, source_df)
    synthetic_table = StoredTable(spark, new_scratch_path(spark, "synthetic"))
    synthetic_table.append(
        generate_like(
            source_df,
            TRANSACTIONS_TABLE,
            rows=row_count,
            rules=_build_value_rules(profile),
        )
    )
    return column_distances(source_df, synthetic_table.read())

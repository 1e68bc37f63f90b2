"""Data quality jobs that validate stored rows against the catalog, the data dictionary and prior extracts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from standin.jobs.bank import DOMAIN, STORED_TABLES
from standin.model.catalog import Catalog, ForeignKey
from standin.operators import column_checks, key_checks, profiling
from standin.operators.frequencies import find_leaked_values
from standin.operators.links import cascade_rejections, assign_load_waves
from standin.operators.summaries import row_counts
from standin.plans.settings import Settings
from standin.session import run_concurrently, create_local_df, new_scratch_path
from standin.sources.extracts import Extracts
from standin.workflows.preflight import preflight
from standin.workflows.runs import Workspace

ROW_ID_COLUMNS = {
    "bank_company": "co_code",
    "bank_currency": "currency_code",
    "bank_customer": "customer_id",
    "bank_account": "account_id",
    "bank_atm_transaction": "txn_id",
}
ENFORCED_FOREIGN_KEYS = (
    ("bank_customer", "co_code", "bank_company"),
    ("bank_customer", "rel_customer", "bank_customer"),
    ("bank_account", "customer_id", "bank_customer"),
    ("bank_account", "currency", "bank_currency"),
    ("bank_atm_transaction", "account_id", "bank_account"),
    ("bank_atm_transaction", "currency", "bank_currency"),
)
BRANCH_ROLLOUT_SETTINGS = Settings(anchors={"bank_company": 5, "bank_branch": 40})
"""Settings that reference a branch table, which the catalog does not declare yet."""


def preflight_database(
    spark: SparkSession, data_dir: str, settings: Settings = BRANCH_ROLLOUT_SETTINGS
) -> DataFrame:
    """Report all preflight warnings and failures for the catalog, the sizing settings and the stored keys."""
    extracts = Extracts(spark, data_dir)
    return preflight(
        extracts.catalog("bank"), settings, extracts.tables(*STORED_TABLES)
    ).frame(spark)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, null and duplicate primary keys in the bank tables and ``lineitem``."""
    extracts = Extracts(spark, data_dir)
    primary_keys = {
        table.name: table.primary_key
        for table in extracts.catalog("bank", foreign_keys=False).values()
    }
    primary_keys["lineitem"] = ("l_orderkey", "l_linenumber")
    return key_checks.check_primary_keys(
        extracts.tables(*extracts.stored(primary_keys)), primary_keys
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, proposed: Iterable[ForeignKey] = ()
) -> DataFrame:
    """Report unknown parents and orphan rows for all declared and ``proposed`` foreign keys."""
    extracts = Extracts(spark, data_dir)
    declared_catalog = extracts.catalog("bank")
    catalog = Catalog(
        declared_catalog.values(), [*declared_catalog.foreign_keys, *proposed]
    )
    return key_checks.check_foreign_keys(
        extracts.tables(*extracts.stored(catalog)), catalog
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would fail a load by violating NOT NULL, string length or numeric range constraints."""
    extracts = Extracts(spark, data_dir)
    return column_checks.check_columns(
        extracts.tables(*STORED_TABLES), extracts.catalog("bank", foreign_keys=False)
    )


def check_dictionary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bank's data dictionary with the stored values in both directions."""
    extracts = Extracts(spark, data_dir)
    tables = extracts.tables(*STORED_TABLES)
    return column_checks.check_dictionary(
        tables, extracts.catalog("bank"), extracts.dictionary(DOMAIN)
    )


def detect_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the catalog against its last snapshot, save a new snapshot, and report each change with its row count."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, new_scratch_path(spark, "snapshots"))
    prior_catalog, current_catalog = run_concurrently(
        spark, (partial(extracts.catalog, schema) for schema in ("bank_prior", "bank"))
    )
    workspace.note_catalog(prior_catalog)
    schema = "table_name string, change_kind string, old_count int, new_count int"
    changes_df = create_local_df(spark, workspace.note_catalog(current_catalog), schema)
    counts_df = row_counts(
        extracts.tables(*STORED_TABLES), absent=[*prior_catalog, *current_catalog]
    )
    return changes_df.join(counts_df, "table_name").withColumnRenamed(
        "row_count", "live_rows"
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prior and current account profiles to detect whether a learned profile is stale."""
    extracts = Extracts(spark, data_dir)

    def profile_extract(extract_name: str) -> DataFrame:
        profile = profiling.learn_profile(
            {"bank_account": extracts.table(extract_name)}, quartiles=False
        )
        return profiling.profile_to_df(spark, profile)

    prior_df, current_df = run_concurrently(
        spark,
        (partial(profile_extract, name) for name in ("prior_account", "bank_account")),
    )
    return profiling.profile_drift(prior_df, current_df).drop("table_name")


def audit_real_value_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values unique to one customer, account or arrangement that would leak into synthetic data."""
    tables = Extracts(spark, data_dir).tables(
        "bank_customer", "bank_account", "bank_arrangement"
    )
    return find_leaked_values(
        tables, {table: df.columns[0] for table, df in tables.items()}
    )


def cascade_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, accounts and transactions that a target enforcing foreign keys would reject."""
    foreign_keys = [
        ForeignKey(
            f"{table}.{column}", table, [column], parent, [ROW_ID_COLUMNS[parent]]
        )
        for table, column, parent in ENFORCED_FOREIGN_KEYS
    ]
    return cascade_rejections(
        Extracts(spark, data_dir).tables(*ROW_ID_COLUMNS), ROW_ID_COLUMNS, foreign_keys
    )


def order_self_referencing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to load waves, referenced customers first, and flag references that must be deferred."""
    return assign_load_waves(
        Extracts(spark, data_dir).table("bank_customer"), "customer_id", "rel_customer"
    )

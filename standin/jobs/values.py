"""Jobs that generate non-key column values from a dictionary, the column name or the column type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standin.functions.sql import literal
from standin.jobs.bank import DOMAIN, SETTINGS, JobInputs
from standin.model.catalog import Catalog
from standin.model.dictionary import Dictionary
from standin.operators.column_checks import count_choices
from standin.operators.generate import generate_table
from standin.plans.autoconfig import built_in_dictionary
from standin.plans.blueprint import Blueprint
from standin.session import create_local_df, union_all
from standin.sources.extracts import Extracts


def _generate_without_dictionary(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Generate a table of the lab schema without a dictionary, with one row per source card transaction."""
    inputs = JobInputs.read(
        spark, data_dir, "lab", "bank_atm_transaction", lists=False, keys=False
    )
    return generate_table(
        spark, inputs.blueprint(inputs.rows["bank_atm_transaction"]), table
    )


def generate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate birth dates, future dates and generic dates, inferring the kind from the column name."""
    return _generate_without_dictionary(spark, data_dir, "date_rules")


def generate_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate timestamps, times of day and whole-day intervals."""
    return _generate_without_dictionary(spark, data_dir, "time_rules")


def generate_amounts_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate monetary amounts and interest rates that fit their declared precision."""
    return _generate_without_dictionary(spark, data_dir, "money_rules")


def generate_counts_terms_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate quantities, loan terms, yes/no flags, multi-value positions and record versions."""
    return _generate_without_dictionary(spark, data_dir, "count_rules")


def generate_typed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate integers, decimals, floats and booleans based only on their declared types."""
    return _generate_without_dictionary(spark, data_dir, "number_rules")


def generate_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate codes, words and sentences that suit each column's declared length."""
    return _generate_without_dictionary(spark, data_dir, "text_rules")


def generate_technical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate well-formed UUIDs, JSON documents, binary values and network addresses."""
    return _generate_without_dictionary(spark, data_dir, "technical_rules")


def switch_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the same table for two business domains and for a domain missing from the dictionary."""
    inputs = JobInputs.read(spark, data_dir, "lab", "bank_account", keys=False)

    def generate_orders(domain: str) -> DataFrame:
        dictionary = inputs.settings.rules.dictionary.using(domain)
        blueprint = inputs.blueprint(inputs.rows["bank_account"], dictionary=dictionary)
        return generate_table(spark, blueprint, "supply_order").selectExpr(
            f"{literal(domain)} AS domain_name", "*"
        )

    return union_all(map(generate_orders, (DOMAIN, "farm_supply", "no_such_domain")))


def _count_sampled_choices(
    spark: SparkSession, catalog: Catalog, dictionary: Dictionary, num_rows: int
) -> DataFrame:
    """Generate ``num_rows`` non-null values for each dictionary-backed column and count each choice."""
    rules = SETTINGS.with_rules(dictionary=dictionary, null_probability=0).rules
    blueprint = Blueprint(catalog, dict.fromkeys(catalog, num_rows), rules)
    columns_by_table = {
        table: [
            column.name
            for column in catalog.value_columns(table)
            if dictionary.choices(table, column)
        ]
        for table in catalog
    }
    tables = {
        table: generate_table(spark, blueprint, table, columns=names)
        for table, names in columns_by_table.items()
        if names
    }
    matches = (
        (table, name, dictionary.entry(table, name))
        for table, names in columns_by_table.items()
        for name in names
    )
    entries_df = create_local_df(
        spark,
        ((table, name, entry.tier, entry.rule_no) for table, name, entry in matches),
        "table_name string, column_name string, tier string, rule_no bigint",
    )
    counts_df = count_choices(tables, catalog, dictionary).join(
        entries_df, ["table_name", "column_name"]
    )
    return counts_df.select(
        "table_name", "column_name", "choice", "tier", "rule_no", "drawn"
    )


def generate_dictionary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every column covered by the bank's dictionary and report which entry produced each value."""
    inputs = JobInputs.read(spark, data_dir, "bank", "bank_customer")
    catalogs = {"bank": inputs.catalog, "lab": Extracts(spark, data_dir).catalog("lab")}
    dictionary = inputs.settings.rules.dictionary
    num_rows = inputs.rows["bank_customer"]
    return union_all(
        _count_sampled_choices(spark, catalog, dictionary, num_rows).selectExpr(
            f"{literal(schema)} AS table_schema", "*"
        )
        for schema, catalog in catalogs.items()
    )


def generate_banking_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the built-in banking dictionary's values for the payments schema, for teams without a dictionary."""
    inputs = JobInputs.read(spark, data_dir, "payments", "bank_customer", lists=False)
    return _count_sampled_choices(
        spark,
        inputs.catalog,
        built_in_dictionary("core_banking"),
        inputs.rows["bank_customer"],
    )

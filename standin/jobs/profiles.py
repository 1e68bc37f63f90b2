"""Jobs that profile source tables. Reports round half away from zero; saved profiles keep full precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standin.functions.sql import literal
from standin.jobs.bank import SETTINGS, STORED_TABLES
from standin.model.profile import MAX_CATEGORIES
from standin.operators import frequencies, summaries
from standin.operators.cells import ColumnSelection, is_string
from standin.operators.merging import with_weights
from standin.operators.quartiles import find_quartiles
from standin.operators.sampling import DEFAULT_SAMPLE_SIZE, draw_sample
from standin.session import create_local_df, new_scratch_path, union_all
from standin.sources.deliveries import partition_by_month
from standin.sources.extracts import Extracts
from standin.sources.tables import StoredTable
from standin.workflows.learning import SavedProfile, learn_database
from standin.workflows.updates import add_category_counts

PROFILE_KEY_COLUMNS = ("table_name", "column_name")
NUMERIC_STAT_COLUMNS = ("min_value", "max_value", "mean_value", "stddev_value")
MAIN_TABLES = (
    "bank_customer",
    "bank_account",
    "bank_arrangement",
    "bank_atm_transaction",
)


def round_columns(decimals: int, *columns: str) -> list[str]:
    """Return SQL expressions that round each column and preserve its name."""
    return [f"round({column}, {decimals}) AS {column}" for column in columns]


def profile_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored tables, save the profile, and build a report from the saved copy."""
    saved_profile = SavedProfile(spark, new_scratch_path(spark, "profile"))
    learn_database(Extracts(spark, data_dir).table, STORED_TABLES, saved_profile)
    return saved_profile.frame().selectExpr(
        *PROFILE_KEY_COLUMNS,
        "kind",
        *round_columns(4, "null_rate"),
        *round_columns(6, *NUMERIC_STAT_COLUMNS, "p25", "p75"),
        *round_columns(4, "true_ratio"),
        "min_date",
        "max_date",
        "cardinality",
        "top_values[0] AS top_value",
        *round_columns(1, "avg_length"),
    )


def profile_database_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the profile from a sample of about 5,000 rows per table to reduce cost."""
    saved_profile = SavedProfile(spark, new_scratch_path(spark, "profile"))
    result = learn_database(
        Extracts(spark, data_dir).table,
        STORED_TABLES,
        saved_profile,
        sample_size=DEFAULT_SAMPLE_SIZE,
    )
    sample_stats_df = create_local_df(
        spark,
        (
            (table, sample.total_rows, sample.percent)
            for table, sample in result.samples.items()
        ),
        "table_name string, total_rows bigint, sample_percent double",
    )
    stat_columns = ["null_rate", "min_value", "max_value", "p25", "p75", "true_ratio"]
    profile_df = saved_profile.frame().join(sample_stats_df, "table_name")
    return profile_df.selectExpr(
        *PROFILE_KEY_COLUMNS,
        "total_rows",
        "sample_percent",
        "row_count AS sampled_rows",
        *stat_columns,
    )


def sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of about 5,000 card transactions."""
    columns = [
        "txn_id",
        "curr_no",
        "loaded_at",
        "account_id",
        "transaction_type",
        "txn_amount",
    ]
    transactions_df = (
        Extracts(spark, data_dir).table("bank_atm_transaction").select(*columns)
    )
    return draw_sample(transactions_df, seed=SETTINGS.rules.seed).rows


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every declared table, reporting zero for tables that are not stored."""
    extracts = Extracts(spark, data_dir)
    catalog = extracts.catalog("bank", foreign_keys=False)
    row_counts = extracts.counts(*extracts.stored(catalog))
    rows = ((table, table in row_counts, row_counts.get(table, 0)) for table in catalog)
    return create_local_df(
        spark, rows, "table_name string, is_stored boolean, row_count bigint"
    )


def fanout_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of child rows per parent row in the source database."""
    extracts = Extracts(spark, data_dir)
    return summaries.fanout(extracts.tables(*STORED_TABLES), extracts.catalog("bank"))


def key_pool_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each primary key column that child tables can reference."""
    extracts = Extracts(spark, data_dir)
    catalog = extracts.catalog("bank", foreign_keys=False)
    tables = extracts.tables(*STORED_TABLES)
    key_columns = ColumnSelection(
        tables,
        tuple(
            (table, column) for table in tables for column in catalog[table].primary_key
        ),
    )
    return frequencies.distinct_counts(key_columns).withColumnRenamed(
        "value_count", "pool_size"
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column and flag columns that are entirely null."""
    null_counts_df = summaries.null_counts(
        Extracts(spark, data_dir).tables(*STORED_TABLES, "prior_account")
    )
    null_rate_expr = "round(null_count / row_count, 4) AS null_rate"
    return null_counts_df.selectExpr(
        "*", null_rate_expr, "null_count = row_count AS null_only"
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and population standard deviation of every numeric column."""
    tables = Extracts(spark, data_dir).tables(
        "bank_customer", "bank_account", "bank_atm_transaction", "lineitem"
    )
    return summaries.summarize_precisely(tables, ["numeric"]).selectExpr(
        *PROFILE_KEY_COLUMNS, "value_count", *round_columns(6, *NUMERIC_STAT_COLUMNS)
    )


def profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of every numeric column."""
    tables = Extracts(spark, data_dir).tables(
        "bank_customer", "bank_account", "bank_atm_transaction"
    )
    return find_quartiles(tables).selectExpr(
        *PROFILE_KEY_COLUMNS, "value_count", *round_columns(6, "p25", "p75")
    )


def profile_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of true values in each boolean column."""
    return summaries.summarize(
        Extracts(spark, data_dir).tables(*MAIN_TABLES), ["boolean"]
    ).selectExpr(
        *PROFILE_KEY_COLUMNS,
        "value_count",
        "true_count",
        "round(try_divide(true_count, value_count), 4) AS true_ratio",
    )


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max date of every date and timestamp column."""
    tables = Extracts(spark, data_dir).tables(*MAIN_TABLES, "orders", "events")
    return summaries.summarize(tables, ["date"]).select(
        *PROFILE_KEY_COLUMNS, "value_count", "min_date", "max_date"
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category frequencies and weights for every string column with at most 50 distinct values."""
    categories_df = frequencies.find_categories(
        Extracts(spark, data_dir).tables(*STORED_TABLES)
    )
    weight_expr = "round(frequency / value_count, 6) AS weight"
    return categories_df.selectExpr(
        *PROFILE_KEY_COLUMNS,
        "value_rank",
        "value AS category",
        "frequency",
        weight_expr,
        "cardinality",
    )


def profile_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality, top 50 values, and mean and declared length of high-cardinality string columns."""
    extracts = Extracts(spark, data_dir)
    catalog = extracts.catalog("bank", foreign_keys=False)
    string_columns = ColumnSelection.of(extracts.tables(*STORED_TABLES), is_string)
    max_lengths_df = create_local_df(
        spark,
        (
            (table, column, catalog[table].column(column).type.length)
            for table, column in string_columns.columns
        ),
        "table_name string, column_name string, max_length int",
    )
    high_cardinality_df = frequencies.top_values(string_columns).filter(
        f"cardinality > {MAX_CATEGORIES}"
    )
    return high_cardinality_df.join(
        max_lengths_df, list(PROFILE_KEY_COLUMNS)
    ).selectExpr(
        *PROFILE_KEY_COLUMNS,
        "value_rank",
        "value AS top_value",
        "frequency",
        "cardinality",
        *round_columns(1, "avg_length"),
        "max_length",
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the largest tables with a relative rank error of at most 0.001."""
    return find_quartiles(
        Extracts(spark, data_dir).tables("bank_atm_transaction", "lineitem"),
        rank_error=0.001,
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's distinct count. Classification as categorical or high-cardinality is exact."""
    return frequencies.estimate_cardinality(
        Extracts(spark, data_dir).tables(*MAIN_TABLES)
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most frequent merchants and narratives in the card transactions."""
    text_df = (
        Extracts(spark, data_dir)
        .table("bank_atm_transaction")
        .select("merchant_id", "narrative")
    )
    top_values_df = frequencies.estimate_top_values({"bank_atm_transaction": text_df})
    return top_values_df.selectExpr(
        "column_name", "value_rank", "value AS top_value", "frequency AS approx_count"
    )


def update_profile_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each monthly batch into the saved category counts and report the weights after each merge."""
    columns = ["transaction_type", "currency", "reversal_flag"]
    path = new_scratch_path(spark, "categories")
    transactions_df = (
        Extracts(spark, data_dir)
        .table("bank_atm_transaction")
        .select("loaded_at", *columns)
    )
    counts_table = StoredTable(spark, f"{path}/counts")
    snapshots = [
        create_local_df(
            spark,
            [],
            "delivery_month date, column_name string, category string, frequency bigint",
        )
    ]
    for month, batch_df in partition_by_month(
        transactions_df, "loaded_at", f"{path}/deliveries"
    ).items():
        add_category_counts(counts_table, batch_df.select(*columns), month.isoformat())
        snapshots.append(
            counts_table.read().selectExpr(f"{literal(month)} AS delivery_month", "*")
        )
    weighted_df = with_weights(union_all(snapshots), "delivery_month", "column_name")
    return weighted_df.selectExpr(*snapshots[0].columns, *round_columns(6, "weight"))

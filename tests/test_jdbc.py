"""JDBC sources and targets, tested against a Derby database embedded in the test JVM."""

from collections import Counter

import pytest

from standin import ForeignKey, generate_table, load_tables
from standin.session import short_error_message, create_local_df
from standin.sources.jdbc import SqlTable, create_embedded_database
from standin.workflows.learning import SavedProfile, learn_database
from tests.support import assert_count_near, rows_of

SHOP_DDL = [
    "CREATE TABLE customer (code VARCHAR(12) PRIMARY KEY, referrer VARCHAR(12) REFERENCES customer, birth_date DATE)",
    "CREATE TABLE basket (customer VARCHAR(12) NOT NULL REFERENCES customer, n INT NOT NULL, paid BOOLEAN, "
    "opened TIMESTAMP, cutoff TIME, note CLOB, mark BLOB, PRIMARY KEY (n, customer))",
    "CREATE TABLE item (id BIGINT PRIMARY KEY, customer VARCHAR(12), n INT, price DECIMAL(7,2) NOT NULL, "
    "weight DOUBLE, width SMALLINT, flag CHAR(1), CONSTRAINT in_basket FOREIGN KEY (n, customer) REFERENCES basket)",
]


@pytest.fixture
def database(spark):
    return create_embedded_database(spark)


def test_discovers_catalog(database):
    database.execute(*SHOP_DDL, "CREATE VIEW ignored AS SELECT * FROM customer")
    catalog = database.catalog()
    basket_key = ("N", "CUSTOMER")
    assert list(catalog) == ["BASKET", "CUSTOMER", "ITEM"]
    assert catalog["BASKET"].primary_key == basket_key
    price = catalog["ITEM"].column("PRICE")
    assert (price.type.name, price.nullable) == ("decimal(7,2)", False)
    assert catalog.keys_of("ITEM") == [
        ForeignKey("IN_BASKET", "ITEM", basket_key, "BASKET", basket_key)
    ]


@pytest.mark.parametrize(
    ("bad_row", "complaint"),
    [
        ((1, "ab"), "duplicate key"),
        ((99, "too long"), "truncation"),
        ((99, None), "NULL"),
    ],
)
def test_failed_load_leaves_no_rows_or_staging_table(
    spark, database, bad_row, complaint
):
    database.execute("CREATE TABLE t (id INT PRIMARY KEY, code VARCHAR(2) NOT NULL)")
    df = create_local_df(
        spark, [*((n, "ab") for n in range(50)), bad_row], "ID int, CODE string"
    ).repartition(4)
    results = load_tables({"T": df, "LATER": spark.range(3)}, database)
    assert [result.status for result in results.values()] == ["failed", "skipped"]
    assert complaint in short_error_message(results["T"].error)
    assert (database.count("T"), list(database.catalog())) == (0, ["T"])


def test_task_that_commits_twice_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = SqlTable._write

    def write_with_retried_task(table, df, name):
        monkeypatch.undo()
        original_write(table, df.union(df.filter("id < 5")), name)

    monkeypatch.setattr(SqlTable, "_write", write_with_retried_task)
    load_tables({"t": spark.range(20)}, database)
    assert (database.count("t"), list(database.catalog())) == (20, ["t"])


def test_parallel_scan_returns_every_row_once_in_balanced_partitions(spark, database):
    ids = [None, -(2**63), 2**63 - 1, 5, *range(100)]
    df = create_local_df(
        spark, zip(ids, ["", None, " é ", "x" * 40_000] * 26), "id long, note string"
    )
    load_tables({"odd name": df}, database)
    scanned_df = database.scan("odd name")
    assert rows_of(scanned_df) == rows_of(df)
    assert (
        max(Counter(rows_of(scanned_df.selectExpr("spark_partition_id()"))).values())
        < len(ids) / 4
    )


@pytest.mark.parametrize("key", ["PRIMARY KEY", ""])
def test_scan_partitions_by_string_column_when_integer_columns_are_skewed(
    spark, database, key
):
    database.execute(f"CREATE TABLE t (version INT, code VARCHAR(12) {key})")
    df = create_local_df(
        spark, [(1, f"o'{n}") for n in range(200)], "VERSION int, CODE string"
    )
    load_tables({"T": df}, database)
    scanned_df = database.scan("T")
    assert rows_of(scanned_df) == rows_of(df)
    assert (
        max(Counter(rows_of(scanned_df.selectExpr("spark_partition_id()"))).values())
        < 30
    )


@pytest.mark.parametrize(
    "fault", ["assert_true(id < 3, 'planted failure') IS NULL", "true"]
)
def test_overwrite_that_fails_midway_preserves_all_existing_rows(
    spark, database, fault
):
    database.execute(
        *(f"CREATE TABLE {name} (id BIGINT CHECK (id < 4))" for name in "abc")
    )
    load_tables(dict.fromkeys("ABC", spark.range(2).toDF("ID")), database)
    new_dfs = {
        "A": spark.range(3),
        "B": spark.range(5).filter(fault),
        "C": spark.range(3),
    }
    results = load_tables(
        {name: df.toDF("ID") for name, df in new_dfs.items()}, database, replace=True
    )
    assert results["B"].status == "failed" and all(
        result.status != "loaded" for result in results.values()
    )
    assert {name: database.count(name) for name in database.catalog()} == dict.fromkeys(
        "ABC", 2
    )


def test_profiling_pushes_down_count_and_sample_and_uses_declared_lengths(
    spark, database, tmp_path
):
    database.execute("CREATE TABLE t (id BIGINT, code VARCHAR(7))")
    load_tables(
        {"T": spark.range(2000).selectExpr("id AS ID", "'ab' AS CODE")}, database
    )
    store = SavedProfile(spark, tmp_path)
    pushdown = {"count": database.count, "sample_at_source": database.sample}
    learn_database(
        pytest.fail,
        ["T", "MISSING"],
        store,
        sample_size=200,
        catalog=database.catalog(),
        **pushdown,
    )
    profile = store.load()
    assert_count_near(profile["T", "ID"].row_count, 200)
    assert (
        profile["T", "CODE"].null_rate,
        profile["T", "CODE"].max_length,
        *store.skipped(),
    ) == (0, 7, "MISSING")


def test_sample_reads_in_parallel_and_requires_a_supported_dialect(
    spark, database, tmp_path, monkeypatch
):
    load_tables({"t": spark.range(4000)}, database)
    sample_df = database.sample("t", 25)
    assert sample_df.rdd.getNumPartitions() > 4
    assert_count_near(sample_df.count(), 1000)
    monkeypatch.setattr("standin.sources.jdbc.RANDOM_NUMBERS", {})
    store = SavedProfile(spark, tmp_path)
    with pytest.raises(ValueError, match="cannot sample within a derby database"):
        learn_database(
            database.scan,
            ["t"],
            store,
            sample_size=200,
            sample_at_source=database.sample,
        )

"""Test helpers and assertions for rows and value distributions."""

import math
import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb

from standin import Blueprint, Catalog, StoredTable, Table, ValueRules, generate_table

AS_OF = date(2024, 1, 1)
MIN_DATE = date(2010, 1, 1)
UUID4_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
SENTENCE_PATTERN = r"[A-Z][a-z]*( [a-z]+){2,7}\."


class SpyTable(StoredTable):
    """A stored table that records which of its paths were read."""

    opened = frozenset()

    def read(self, paths=None):
        self.opened |= set(self.paths() if paths is None else paths)
        return super().read(paths)


def open_extracts(directory):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def rows_of(df):
    """Collect the DataFrame as a list of tuples, sorted so that Spark's row order does not matter."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_columns(df):
    """Collect the DataFrame as a dict mapping each column name to its values."""
    return df.toArrow().to_pydict()


def sort_rows(rows):
    def sort_key(row):
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [(isinstance(value, float)) for value in row], non_float_keys, repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing floats to differ by 1e-6."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=1.01e-6) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b and type(a) is type(b)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df, connection, query):
    result = connection.execute(query)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(rows_of(df), result.fetchall())


def assert_count_near(count, expected):
    """Assert that a count of independent draws is within about six standard deviations of its expected value."""
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 6, (count, expected)


def assert_proportions(values, weights):
    """Assert that only values in ``weights`` occur, in proportion to their weights; a non-dict means equal weights."""
    weights = weights if isinstance(weights, dict) else Counter(weights)
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) <= set(weights)
    sample_size = counts.total()
    for value, weight in weights.items():
        assert_count_near(counts[value], sample_size * weight / total_weight)


def check_and_drop_nulls(values, null_rate=0.05):
    """Assert that the null count is consistent with ``null_rate`` and return the non-null values."""
    non_null_values = [value for value in values if value is not None]
    assert_count_near(len(values) - len(non_null_values), len(values) * null_rate)
    return non_null_values


def to_number(value):
    """Convert a datetime to seconds, a date to its ordinal, or a numeric value to a float."""
    if isinstance(value, datetime):
        return (value - datetime.min).total_seconds()
    return value.toordinal() if isinstance(value, date) else float(value)


def assert_uniform(values, low, high, decimals=0):
    """Assert that values have at most ``decimals`` decimal places and are uniform over ten bins of ``[low, high]``."""
    scaled_low, scaled_high = (
        round(to_number(bound) * 10**decimals) for bound in (low, high)
    )
    raw_offsets = [to_number(value) * 10**decimals - scaled_low for value in values]
    offsets = [round(offset) for offset in raw_offsets]
    range_size = scaled_high - scaled_low + 1
    assert all(
        abs(offset - raw_offset) < 1e-3 and 0 <= offset < range_size
        for offset, raw_offset in zip(offsets, raw_offsets)
    )
    bin_edges = [-(-range_size * n // 10) for n in range(11)]
    assert_proportions(
        [offset * 10 // range_size for offset in offsets],
        {n: bin_edges[n + 1] - bin_edges[n] for n in range(10)},
    )
    if len(offsets) > 30 * range_size:
        assert (min(offsets), max(offsets)) == (0, range_size - 1)


def assert_independent(first, second):
    """Assert that the joint frequencies of two samples match the product of their marginal frequencies."""
    joint_counts = Counter(zip(first, second))
    second_counts = Counter(second)
    for a, count_a in Counter(first).items():
        for b, count_b in second_counts.items():
            assert_count_near(joint_counts[a, b], count_a * count_b / len(first))


def generate_columns(
    spark, column_types, num_rows=4000, name="sample", primary_key=(), **rules
):
    """Generate a table whose columns are all NOT NULL and return its values by column name."""
    catalog = Catalog(
        [Table.declare(name, column_types, primary_key, not_null=column_types)]
    )
    blueprint = Blueprint(
        catalog, {name: num_rows}, ValueRules(**{"as_of": AS_OF, **rules})
    )
    return collect_columns(generate_table(spark, blueprint, name))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark, action):
    """Run ``action`` and return the total number of input records read by its jobs."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]

"""Tests for profiles, quartiles, sketches and distances against plain Python reference results."""

import random
import statistics
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from standin import learn_profile
from standin.operators import fidelity, frequencies, quartiles, sampling
from standin.operators.cells import ColumnSelection, is_string
from standin.operators.fidelity import column_distances
from standin.operators.profiling import profile_drift, profile_to_df
from standin.operators.sampling import draw_sample, sample_percent
from standin.operators.summaries import (
    null_counts,
    row_counts,
    summarize,
    summarize_precisely,
)
from standin.session import create_local_df
from tests.support import (
    assert_count_near,
    assert_same_rows,
    assert_proportions,
    collect_columns,
    get_physical_plan,
    rows_of,
)

NAN, INFINITY = float("nan"), float("inf")


def column(spark, values, declared):
    return create_local_df(spark, zip(values), f"`a.b` {declared}").repartition(3)


def learn_column_profile(spark, values, declared):
    return learn_profile({"t": column(spark, values, declared)})["t", "a.b"]


def test_profiles_numeric_column(spark):
    profile = learn_column_profile(
        spark,
        [*map(float, range(1, 9)), None, None, None, NAN, INFINITY, -INFINITY, NAN],
        "double",
    )
    assert (profile.kind, profile.null_rate, profile.min_value, profile.max_value) == (
        "numeric",
        0.2,
        1,
        8,
    )
    assert (
        profile.mean_value,
        round(profile.stddev_value, 6),
        profile.p25,
        profile.p75,
    ) == (4.5, 2.291288, 3, 7)


def test_profiles_null_nan_and_empty_columns(spark):
    assert learn_column_profile(spark, [None], "int").kind == "null_only"
    nan_profile = learn_column_profile(spark, [NAN], "float")
    assert (
        nan_profile.kind,
        nan_profile.null_rate,
        nan_profile.mean_value,
        nan_profile.p25,
    ) == ("numeric", 0, None, None)
    assert learn_profile({"t": column(spark, [], "string")}) == {}


def test_profiles_boolean_timestamp_and_binary_columns(spark):
    assert (
        learn_column_profile(spark, [True, True, False, None], "boolean").true_ratio
        == 2 / 3
    )
    profile = learn_column_profile(
        spark,
        [datetime(1900, 1, 1), datetime(2099, 12, 31, 23, 59, 59, 999999)],
        "timestamp_ntz",
    )
    assert (profile.kind, profile.min_date, profile.max_date) == (
        "date",
        date(1900, 1, 1),
        date(2099, 12, 31),
    )
    assert learn_column_profile(
        spark, [b"\x0a\xff", b"", b"\x0a\xff"], "binary"
    ).top_values == ["0aff", ""]


def test_categories_match_exactly_and_break_ties_by_code_point(spark):
    profile = learn_column_profile(
        spark, ["a", "a", "a ", "A", "", "😀", "～", "é", None], "string"
    )
    assert profile.top_values == ["a", "", "A", "a ", "é", "～", "😀"]
    assert profile.weights == [0.25] + [0.125] * 6


@pytest.mark.parametrize(
    ("distinct", "kind"), [(50, "categorical"), (51, "high_cardinality")]
)
def test_categorical_threshold_is_fifty_distinct_values(spark, distinct, kind):
    values = ["", *map(str, range(distinct - 1))] * 2
    profile = learn_column_profile(spark, values, "string")
    assert (profile.kind, profile.cardinality, len(profile.top_values)) == (
        kind,
        distinct,
        50,
    )
    estimate_df = frequencies.estimate_cardinality(
        {"t": column(spark, values, "string")}
    )
    assert rows_of(estimate_df) == [("t", "a.b", kind, 2 * distinct, distinct)]


def test_stddev_is_numerically_stable_for_large_values(spark):
    values = [2**52 + offset for offset in random.Random(1).choices(range(9), k=5000)]
    summary = summarize_precisely({"t": column(spark, values, "long")}).first()
    assert summary.stddev_value == pytest.approx(statistics.pstdev(values), rel=1e-9)
    assert summary.mean_value == statistics.mean(values)


def test_decimal_mean_avoids_catastrophic_cancellation(spark):
    amounts = [Decimal(10**15), *[Decimal("0.01")] * 98, Decimal(-(10**15))]
    summary = summarize({"t": column(spark, amounts, "decimal(18,2)")}).first()
    assert summary.mean_value == pytest.approx(0.0098, rel=1e-12)


def test_batched_summary_of_wide_table_matches_unbatched_summary(spark):
    templates = [
        "id * {}",
        "id % 3 = {} % 3",
        "date_add(DATE'2020-01-01', int(id) * {})",
        "nullif(string(id), '{}')",
    ]
    tables = {
        "t": spark.range(40).selectExpr(
            *(f"{templates[n % 4].format(n)} AS c{n}" for n in range(25))
        )
    }
    assert_same_rows(rows_of(summarize_precisely(tables)), rows_of(summarize(tables)))


def test_counts_handle_empty_and_missing_tables(spark):
    tables = {
        "empty": column(spark, [], "int"),
        "full": column(spark, [1, None], "int"),
    }
    assert rows_of(row_counts(tables, absent=["gone"])) == [
        ("empty", 0),
        ("full", 2),
        ("gone", 0),
    ]
    assert rows_of(null_counts(tables)) == [("full", "a.b", 2, 1)]
    assert summarize(tables, ["boolean"]).count() == 0


@pytest.mark.parametrize("bins", [4, quartiles.BINS])
def test_quartiles_match_sort_based_reference(spark, monkeypatch, bins):
    monkeypatch.setattr(quartiles, "BINS", bins)
    rng = random.Random(3)
    samples = {
        f"first_{count}": [float(value) for value in range(count)]
        for count in range(1, 10)
    } | {
        "crowded": [1e15 + rng.randrange(3000) for _ in range(1001)],
        "signed": [rng.gauss(0, 1) for _ in range(402)] + [0.0, -0.0],
        "extreme": [-1.7e308, -5e-324, 5e-324, 1e-323, 1e-300, 1.7e308, 1.79e308],
        "tied": [1.0] * 90 + [rng.random() * 2 for _ in range(30)],
    }
    tables = {
        name: column(spark, [*values, None, NAN], "double")
        for name, values in samples.items()
    }
    expected = [
        (
            name,
            "a.b",
            len(values),
            sorted(values)[len(values) // 4],
            sorted(values)[3 * len(values) // 4],
        )
        for name, values in sorted(samples.items())
    ]
    assert rows_of(quartiles.find_quartiles(tables)) == expected


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    num_rows = 600_000
    skewed_expr = "string(IF(id % 2 = 0, id, -floor(sqrt(id % 7919)))) AS skewed"
    df = spark.range(0, num_rows, 1, 6).selectExpr("string(id) AS flat", skewed_expr)
    exact_counts = {
        name: Counter(values) for name, values in collect_columns(df).items()
    }
    estimates = rows_of(frequencies.estimate_cardinality({"t": df}))
    assert all(
        abs(row[4] - len(exact_counts[row[1]])) < 0.05 * len(exact_counts[row[1]])
        for row in estimates
    )
    estimates_with_duplicates = rows_of(
        frequencies.estimate_cardinality({"t": df.union(df).repartition(5)})
    )
    assert [row[4] for row in estimates_with_duplicates] == [
        row[4] for row in estimates
    ]
    top_value_rows = rows_of(frequencies.estimate_top_values({"t": df}))
    for name, counts in exact_counts.items():
        top_counts = {
            value: count
            for _, column_name, _, value, count in top_value_rows
            if column_name == name
        }
        assert len(top_counts) == 50 and all(
            abs(count - counts[value]) <= num_rows / 10_000
            for value, count in top_counts.items()
        )
        assert (
            min(counts[value] for value in top_counts)
            >= counts.most_common(50)[-1][1] - num_rows / 5000
        )


def test_top_values_are_limited_before_shuffle(spark):
    plan = get_physical_plan(
        frequencies.top_values(
            ColumnSelection.of(
                {"t": spark.range(9).selectExpr("string(id) AS a")}, is_string
            )
        )
    )
    assert "50, Partial" in plan


@pytest.mark.parametrize(
    ("rows", "percent"),
    [(0, 100), (10_000, 100), (10_001, 50), (160_000, 3.13), (10**9, 0.1)],
)
def test_sample_percent(rows, percent):
    assert sample_percent(rows) == percent


def test_sample_is_independent_of_partitioning(spark):
    sample = rows_of(draw_sample(spark.range(0, 50_000, 1, 1)).rows)
    assert_count_near(len(sample), 5000)
    assert rows_of(draw_sample(spark.range(50_000).repartition(7)).rows) == sample


def test_large_duplicate_group_is_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 300)
    df = spark.range(50_000).selectExpr("IF(id < 20000, NULL, id) AS id")
    sample_counts = Counter(collect_columns(draw_sample(df).rows)["id"])
    assert sample_counts.pop(None) == 2000 and set(sample_counts.values()) == {1}
    assert_count_near(len(sample_counts), 3000)


@pytest.mark.parametrize("copies", [2, 4, 5, 300, 1900, 2200, 20_000])
def test_duplicate_group_does_not_affect_sampling_of_other_rows(spark, copies):
    def count_sampled_ids(df):
        return Counter(collect_columns(draw_sample(df, total_rows=20_000).rows)["id"])

    distinct_df = spark.range(20_000)
    counts_with_duplicates = count_sampled_ids(
        distinct_df.union(spark.range(copies).selectExpr("NULL")).repartition(
            copies % 7 + 1
        )
    )
    assert abs(counts_with_duplicates.pop(None, 0) - copies / 4) < 1
    assert counts_with_duplicates == count_sampled_ids(distinct_df)


def test_small_duplicate_groups_preserve_per_row_sampling_probability(spark):
    df = (
        spark.range(14_000)
        .selectExpr("id", "explode(sequence(0, id % 7))")
        .select("id")
    )
    assert_proportions(
        [value % 7 for value in collect_columns(draw_sample(df).rows)["id"]],
        {n: n + 1 for n in range(7)},
    )


def test_drift_between_two_profiles(spark):
    def make_profile_df(extra_columns, *rows):
        df = create_local_df(
            spark, rows, f"code string, ok boolean, n int, day date, {extra_columns}"
        )
        return profile_to_df(spark, learn_profile({"t": df}))

    old_df = make_profile_df(
        "flag string, x int",
        ("a", True, 1, date(2020, 1, 1), "Y", 0),
        ("b", True, 3, None, "N", 0),
    )
    new_df = make_profile_df(
        "flag boolean, y int",
        ("a", True, 5, date(2020, 1, 9), True, 0),
        ("c", False, 5, None, None, 0),
    )
    drift_df = profile_drift(old_df, new_df).select(
        "column_name", "change_kind", "old_mean", "last_day_shift", "distance"
    )
    assert_same_rows(
        rows_of(drift_df),
        [
            ("code", "same_kind", None, None, 0.5),
            ("ok", "same_kind", None, None, 0.5),
            ("n", "same_kind", 2.0, None, None),
            ("day", "same_kind", None, 8, None),
            ("flag", "kind_changed", None, None, None),
            ("x", "dropped", None, None, None),
            ("y", "added", None, None, None),
        ],
    )


def test_distances_match_ks_and_total_variation_definitions(spark, monkeypatch):
    monkeypatch.setattr(fidelity, "VALUES_PER_STRETCH", 100)
    rng = random.Random(4)
    real_rows = [
        (round(rng.gauss(0, 9)) / 2, rng.choice("aabc"), None) for _ in range(300)
    ]
    synthetic_rows = [
        (round(rng.gauss(2, 5)) / 2, rng.choice("abd"), date(2024, 1, 1))
        for _ in range(200)
    ]

    def proportion_diff(predicate):
        return abs(
            sum(map(predicate, real_rows)) / 300
            - sum(map(predicate, synthetic_rows)) / 200
        )

    ks_statistic = max(
        proportion_diff(lambda row, limit=limit: row[0] <= limit)
        for limit, _, _ in real_rows + synthetic_rows
    )
    total_variation = (
        sum(proportion_diff(lambda row, code=code: row[1] == code) for code in "abcd")
        / 2
    )
    schema = "x double, code string, day date"
    edge_case_rows = [(NAN, None, None)] * 50 + [(None, None, None)] * 50
    distances_df = column_distances(
        create_local_df(spark, real_rows + edge_case_rows, schema),
        create_local_df(spark, synthetic_rows, schema),
    )
    expected = [
        ("x", 0.125, 0.0, ks_statistic),
        ("code", 0.25, 0.0, total_variation),
        ("day", 1.0, 0.0, None),
    ]
    assert_same_rows(rows_of(distances_df), expected)

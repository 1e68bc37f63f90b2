"""Test random draws against a pure Python reference implementation and their expected distributions."""

import hashlib
import struct
from statistics import NormalDist

import pytest
import xxhash

from standin.functions.draws import RandomStream
from standin.functions.sql import alias_expressions, literal
from tests.support import (
    assert_count_near,
    assert_proportions,
    collect_columns,
    rows_of,
)


def reference_bits(scope, row_id):
    salt = hashlib.sha256(scope.encode()).digest()[:8][::-1]
    return xxhash.xxh64_intdigest(
        struct.pack("<q", row_id), xxhash.xxh64_intdigest(salt, 42)
    )


def test_draws_match_python_reference(spark):
    rows = rows_of(
        spark.range(-5, 200).selectExpr(
            "id", RandomStream("7:t:c", "id").between(-3, 10**12)
        )
    )
    assert rows == [
        (row_id, reference_bits("7:t:c", row_id) // 2 % (10**12 + 4) - 3)
        for row_id in range(-5, 200)
    ]


def test_streams_and_adjacent_rows_are_independent(spark):
    row_count = 4_000_000
    rng = RandomStream("42:t", "id")
    digit_exprs = [
        rng.stream("a").below(10),
        rng.stream("b").below(10),
        RandomStream("42:t:a", "id + 1").below(10),
        "id % 10",
    ]
    counts_df = (
        spark.range(row_count)
        .selectExpr(*alias_expressions(dict(zip("abcd", digit_exprs))))
        .groupBy(*"abcd")
        .count()
    )
    observed_counts = collect_columns(counts_df)["count"]
    assert len(observed_counts) == 10**4
    chi_square = sum((count - 400) ** 2 / 400 for count in observed_counts)
    assert abs(chi_square - 9999) < 5 * (2 * 9999) ** 0.5


@pytest.mark.parametrize("probability", [0, 1e-4, 0.5, 1 - 1e-16, 1])
def test_chance_matches_probability(spark, probability):
    hits = (
        spark.range(200_000).filter(RandomStream("p", "id").chance(probability)).count()
    )
    assert_count_near(hits, 200_000 * probability)
    assert_count_near(200_000 - hits, 200_000 * (1 - probability))


@pytest.mark.parametrize(
    "weights", [[5], [1, 1, 1], [900, 90, 9, 1, 0], [0.1] * 49 + [30]]
)
def test_weighted_choice(spark, weights):
    choice_expr = RandomStream("w", "id").weighted(
        [str(index) for index in range(len(weights))], weights
    )
    counts = dict(
        spark.range(500_000)
        .selectExpr(f"{choice_expr} AS pick")
        .groupBy("pick")
        .count()
        .collect()
    )
    assert_proportions(
        counts, {index: weight for index, weight in enumerate(weights) if weight}
    )


def test_bounded_normal_matches_inverse_cdf(spark):
    distribution = NormalDist(10, 3)
    rng = RandomStream("n", "id")
    sample_expr = rng.bounded_normal(distribution, 8, 40)
    rows = (
        spark.range(20_000)
        .selectExpr("*", *alias_expressions(rng.shared))
        .selectExpr(rng.real(), sample_expr)
        .collect()
    )
    lower_cdf = distribution.cdf(8)
    assert all(
        abs(sample - distribution.inv_cdf(lower_cdf + uniform * (1 - lower_cdf))) < 1e-6
        for uniform, sample in rows
    )


def test_string_literals_preserve_special_characters(spark):
    texts = [
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\r\nbreak",
        "é😀",
        '"',
        "\0",
        "-- /* */",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize("count", [1, 2, 3, 10, 17, 1000])
def test_keyed_permutation_is_bijective_with_uniform_offsets(spark, count):
    key_count = 20_000 // count
    positions_df = spark.range(key_count * count).selectExpr(
        f"id div {count} AS key", f"id % {count} AS place"
    )
    permuted_rows = rows_of(
        positions_df.selectExpr("*", RandomStream("d", "key").permuted("place", count))
    )
    assert sorted((key, target) for key, _, target in permuted_rows) == [
        row[:2] for row in permuted_rows
    ]
    assert_proportions(
        [(target - position) % count for _, position, target in permuted_rows],
        range(count),
    )

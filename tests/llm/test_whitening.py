"""Test polarization-identity covariances and whitening against direct matrix products, using synthetic vectors."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from standin.llm import jobs, whitening
from standin.llm.whitening import (
    ExactMean,
    fit_whitening,
    covariance_from_squared_sums,
    squared_sums,
    whiten,
)
from standin.session import create_local_df
from tests.llm.corpus import read_parquet_rows
from tests.support import collect_columns, get_physical_plan

INVALID_VECTORS = [None, [1.0, None], [math.nan], [0.0, math.inf], [-math.inf], [1e30]]


def frame(spark, vectors, partitions=3):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    ).repartition(partitions)
    return df.withColumns(
        dict.fromkeys(["x", "BOTH", "deviation", "a.b"], F.lit("mine"))
    )


def quantize(vectors):
    dimensions = max(map(len, vectors))
    return [
        tuple(
            math.floor(256 * value)
            for value in [*vector, *[0] * (dimensions - len(vector))]
        )
        for vector in vectors
    ]


def reference_covariance(points):
    count, columns = len(points), list(zip(*points))
    centered = np.array(
        [[count * value - sum(column) for value in column] for column in columns],
        object,
    )
    return np.array(
        [
            [float(Fraction(total, count**3)) for total in row]
            for row in centered @ centered.T
        ]
    )


def reference_whitening(vectors, num_components):
    """Return the distinct vector count, per-vector deviations, whitened vectors and explained variance ratios."""
    points = quantize(vectors)
    distinct_points = sorted(set(points))
    eigenvalues, eigenvectors = np.linalg.eigh(reference_covariance(distinct_points))
    centered = len(distinct_points) * np.array(points, object) - np.array(
        distinct_points, object
    ).sum(axis=0)
    top_indices = np.argsort(-eigenvalues)[:num_components]
    whitened = (
        (centered / len(distinct_points)).astype(float)
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )
    return (
        len(distinct_points),
        (centered**2).sum(axis=1).tolist(),
        whitened,
        eigenvalues[top_indices] / eigenvalues.sum(),
    )


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )


def correlated_vectors(count, dimensions, shift=0.0):
    rng = np.random.default_rng(count)
    return (
        rng.normal(size=(count, dimensions)) @ rng.normal(size=(dimensions, dimensions))
        + shift
    ).tolist()


@given(st.sampled_from([9, 2**27, 2**31, 2**63 - 1]), st.data())
def test_polarization_identity_gives_bit_exact_covariance(max_magnitude, data):
    points = data.draw(
        st.lists(
            st.tuples(*[st.integers(-max_magnitude, max_magnitude)] * 3),
            min_size=1,
            max_size=12,
        )
    )
    mean = ExactMean.of(np.array(points, object).sum(axis=0), len(points))
    [offsets] = mean.offsets(
        pa.array([np.array(point, np.int64).tobytes() for point in points])
    )
    assert np.array_equal(
        covariance_from_squared_sums(squared_sums(offsets).astype(object), mean),
        reference_covariance(points),
    )
    centered = len(points) * np.array(points, object) - np.array(points, object).sum(
        axis=0
    )
    assert mean.deviations(offsets).tolist() == (centered**2).sum(axis=1).tolist()


@pytest.mark.parametrize("shift", [0.0, -1e12])
def test_whitening_matches_reference_on_edge_cases(spark, shift):
    valid_vectors = correlated_vectors(2500, 6, shift)
    valid_vectors += [valid_vectors[0]] * 1200 + [
        [value + 1e-9 for value in valid_vectors[1]]
    ]
    valid_vectors += (
        [] if shift else [[], [0.0], [0.5, -0.5], [0.5, -0.5, 0, 0, 0, -0.0]]
    )
    df = frame(spark, valid_vectors + INVALID_VECTORS, partitions=2)
    model = fit_whitening(df)
    actual = collect_columns(whiten(df, model).orderBy("vec_id"))

    count, deviations, whitened, explained = reference_whitening(valid_vectors, 6)
    assert (model.centre.count, actual["deviation"], actual["embedding"]) == (
        count,
        deviations,
        valid_vectors,
    )
    assert_equal_up_to_signs(np.array(actual["whitened"]), whitened)
    np.testing.assert_allclose(model.explained, explained)
    assert model.identity_error < 1e-10
    assert {value for name in ("x", "BOTH", "a.b") for value in actual[name]} == {
        "mine"
    }


def test_fit_is_bit_identical_across_partition_counts(spark):
    model_a, model_b = (
        fit_whitening(
            frame(spark, correlated_vectors(300, 5), partitions), components=3
        )
        for partitions in (1, 7)
    )
    assert np.array_equal(model_a.components, model_b.components) and np.array_equal(
        model_a.variances, model_b.variances
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[], []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[step, 2.0 * step, 7.0] for step in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = frame(spark, vectors).withColumn("vec_id", F.lit(None).cast("long"))
    model = fit_whitening(df, components=4)
    lengths = list(map(len, collect_columns(whiten(df, model))["whitened"]))
    assert lengths == [components] * (0 if vectors is INVALID_VECTORS else len(vectors))
    assert len(model.explained) == components and model.identity_error < 1e-12


def test_deviation_exceeding_38_digits_is_null(spark):
    df = frame(spark, [[3e16], [-3e16], [0.0]])
    assert collect_columns(whiten(df, fit_whitening(df)).orderBy("vec_id"))[
        "deviation"
    ] == [None, None, 0]


def test_rejects_too_many_dimensions(spark, monkeypatch):
    model = fit_whitening(frame(spark, correlated_vectors(5, 2)))
    with pytest.raises(Exception, match="more than the 2 dimensions"):
        whiten(frame(spark, correlated_vectors(5, 3)), model).collect()
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="cannot whiten 3"):
        fit_whitening(frame(spark, correlated_vectors(5, 3)))


def test_whitening_job_returns_four_components_per_embedding(spark, data_dir):
    ids, vectors = zip(
        *sorted(read_parquet_rows(data_dir, "embeddings", ("vec_id", "embedding")))
    )
    count, deviations, whitened, explained = reference_whitening(vectors, 4)
    result_df = jobs.whitened_embeddings(spark, data_dir)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    actual = {
        name: np.reshape(values, (-1, 4))
        for name, values in collect_columns(result_df.orderBy(1, 2)).items()
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    assert (actual["n"] == count).all() and (actual["deviation"].T == deviations).all()
    assert_equal_up_to_signs(actual["whitened"], whitened)
    np.testing.assert_allclose(actual["explained"][0], explained)
    assert 0 < actual["identity_error"].max() < 1e-12

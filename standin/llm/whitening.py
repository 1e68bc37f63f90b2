"""PCA whitening of embeddings, with the covariance computed using the polarisation identity.

Tasks accumulate only sums of squares, for each centred dimension and for the sum of each pair of dimensions.
These give the variances, and ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2`` gives the covariances. In floating
point this subtraction would suffer catastrophic cancellation, so values are quantised to integers and summed exactly.
The covariance is therefore bit-identical for any partitioning. Only the sums, whose count depends solely on
the number of dimensions, are collected to the driver, where ``eigh`` decomposes the matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.sql import quoted
from standin.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    counts_to_offsets,
    concat_ranges,
    sum_runs,
)
from standin.llm.execution import (
    Columns,
    unique_column_name,
    map_batches,
    prepare_workers,
)
from standin.session import materialize

MAX_DIMENSIONS = 4096
VECTORS_PER_BLOCK = 1024

_DIGIT_BITS = 32
_FRACTION_BITS = 64
_DEVIATION_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``count`` integer vectors, stored as ``floor + remainder / count`` using Python integers."""

    count: int
    floor: np.ndarray
    remainder: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, count: int) -> ExactMean:
        """Compute the mean from per-dimension sums. The mean of no vectors is zero."""
        return cls(count, sums // max(count, 1), sums % max(count, 1))

    def offsets(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of vectors from ``quantize_embeddings`` with ``floor`` subtracted.

        A block uses int64 if no sum of products over it can overflow, and Python integers otherwise.
        """
        for start in range(0, len(vectors), VECTORS_PER_BLOCK):
            data, bounds = flatten_strings(vectors.slice(start, VECTORS_PER_BLOCK))
            values = data.view(np.int64)
            lengths = np.diff(bounds) // 8
            if lengths.max() > len(self.floor):
                raise ValueError(
                    f"a vector has more than the {len(self.floor)} dimensions that were fitted"
                )
            matrix = np.zeros((len(lengths), len(self.floor)), np.int64)
            matrix[np.arange(len(self.floor)) < lengths[:, None]] = values
            max_magnitude = int(np.abs(values).max(initial=0)) + np.abs(self.floor).max(
                initial=0
            )
            dtype = (
                np.int64
                if max_magnitude
                * max(4 * max_magnitude, self.count)
                * max(matrix.shape)
                < 2**63
                else object
            )
            yield matrix.astype(dtype, copy=False) - self.floor.astype(dtype)

    def deviations(self, offsets: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance from the mean, scaled by ``count ** 2`` to make it an integer."""
        squared_norms = (offsets * offsets).sum(axis=1).astype(object)
        dot_products = (offsets @ self.remainder.astype(offsets.dtype)).astype(object)
        return (
            self.count**2 * squared_norms
            - 2 * self.count * dot_products
            + (self.remainder**2).sum()
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        scale: Quantisation factor: a value ``c`` becomes ``floor(scale * c)``. Other fields use quantised units.
        centre: Mean of the distinct vectors.
        components: Unit eigenvectors of the covariance, one per row, each with its largest-magnitude element positive.
        variances: Eigenvalues of the components, in descending order.
        total_variance: Trace of the covariance matrix.
        identity_error: Maximum absolute difference between the measured whitened covariance and the identity matrix.
    """

    scale: int
    centre: ExactMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def project(self, offsets: np.ndarray) -> np.ndarray:
        """Whiten a block of vectors from ``ExactMean.offsets``."""
        centred = offsets.astype(float) - self.centre.remainder.astype(float) / max(
            self.centre.count, 1
        )
        return centred @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    scale: int = 256,
) -> WhiteningModel:
    """Fit a whitening model on deduplicated quantised vectors, so that duplicates cannot bias the result.

    Null vectors are excluded, as are vectors with an element that is null, non-finite, or overflows int64
    when quantised. Shorter vectors, including empty ones, are zero-padded to the maximum length. Other
    columns are ignored. Zero-variance directions cannot be whitened and produce no component, so
    ``n`` vectors yield at most ``n - 1`` components and an empty table yields none. For repeated
    eigenvalues, the components are an arbitrary orthonormal basis of the eigenspace.

    Args:
        components: Maximum number of components to keep. Defaults to all.

    Raises:
        ValueError: A vector has more than ``MAX_DIMENSIONS`` elements. This limit bounds the matrix on the driver.
    """

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_valid, vectors = quantize_embeddings(batch[0], scale)
            yield {
                "x": vectors.filter(is_valid),
                "length": batch[0].value_lengths().filter(is_valid),
            }

    quantized_df = map_batches(
        rows.select(quoted(column)), quantize_batches, "x binary, length int"
    )
    distinct_df = quantized_df.groupBy("x").agg(F.max("length").alias("length"))
    vectors_df, metrics = materialize(
        distinct_df, rows=F.count("*"), longest=F.max("length")
    )
    dimensions = metrics["longest"] or 0
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"cannot whiten {dimensions} dimensions; the limit is {MAX_DIMENSIONS}"
        )

    zero_mean = ExactMean.of(np.zeros(dimensions, object), 0)
    mean = ExactMean.of(
        _exact_sums(vectors_df, zero_mean, lambda block: block.sum(axis=0), dimensions),
        metrics["rows"],
    )
    sums_of_squares = _exact_sums(
        vectors_df, mean, squared_sums, dimensions * (dimensions + 1) // 2
    )
    covariance = covariance_from_squared_sums(sums_of_squares, mean)
    model = WhiteningModel(
        scale,
        mean,
        *_principal_components(covariance, components),
        float(np.trace(covariance)),
    )
    return replace(model, identity_error=_identity_error(vectors_df, model))


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` and ``deviation`` (see ``ExactMean.deviations``) columns in a single pass without a shuffle.

    Rows with vectors that ``fit_whitening`` would exclude are dropped. All other rows, including duplicates,
    keep their columns, although existing ``whitened`` and ``deviation`` columns are overwritten. Deviations
    are exact, or null if they exceed 38 digits. A non-zero element beyond the fitted dimensions fails the
    job. The model is broadcast; ``MAX_DIMENSIONS`` bounds its size.
    """
    prepare_workers(rows.sparkSession)
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
    def transform(embeddings: pa.Array) -> pa.Array:
        fitted_model = broadcast_model.value
        whitened = [np.empty(0)]
        deviations = []
        is_valid, vectors = quantize_embeddings(embeddings, fitted_model.scale)
        for block in fitted_model.centre.offsets(vectors):
            whitened.append(fitted_model.project(block).ravel())
            deviations.extend(fitted_model.centre.deviations(block))
        whitened_array = to_list_array(
            np.concatenate(whitened),
            np.arange(len(vectors) + 1) * len(fitted_model.variances),
        )
        deviation_array = pa.array(
            [
                value if value < 10**_DEVIATION_TYPE.precision else None
                for value in deviations
            ],
            _DEVIATION_TYPE,
        )
        return pa.StructArray.from_arrays(
            [whitened_array, deviation_array],
            ["whitened", "deviation"],
            mask=pa.array(~is_valid),
        )

    struct_column = unique_column_name(rows, "both")
    # Mark the UDF as nondeterministic, or Spark would inline it into the filter and whiten each vector twice.
    valid_df = rows.withColumn(
        struct_column, transform.asNondeterministic()(quoted(column))
    ).filter(F.col(struct_column).isNotNull())
    return valid_df.withColumns(
        {name: F.col(struct_column)[name] for name in ("whitened", "deviation")}
    ).drop(struct_column)


def quantize_embeddings(
    embeddings: pa.Array, scale: int
) -> tuple[np.ndarray, pa.Array]:
    """Return a validity mask and each vector quantised to int64 and packed as bytes, without trailing zeros."""
    bounds = counts_to_offsets(embeddings.value_lengths().fill_null(0).to_numpy())
    elements = (
        embeddings.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    in_range = np.abs(elements) < 2.0**63 / scale
    is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False) & (
        sum_runs(~in_range, bounds) == 0
    )
    quantized = np.floor(
        np.where(np.repeat(is_valid, np.diff(bounds)), elements, 0) * scale
    ).astype(np.int64)
    nonzero_ends = np.append(0, np.flatnonzero(quantized) + 1)
    lengths = np.maximum(
        nonzero_ends[np.searchsorted(nonzero_ends, bounds[1:], "right") - 1]
        - bounds[:-1],
        0,
    )
    return is_valid, to_binary_array(
        quantized[concat_ranges(bounds[:-1], lengths)], counts_to_offsets(lengths)
    )


def squared_sums(offsets: np.ndarray) -> np.ndarray:
    """Sum ``(a + b) ** 2`` for each pair of columns, as a row-major upper triangle with ``a ** 2`` sums on the diagonal."""
    columns = np.ascontiguousarray(offsets.T)
    triangle_rows = [np.empty(0, offsets.dtype)]
    for index, column in enumerate(columns):
        pair_sums = columns[index:] + column
        pair_sums[0] = column
        triangle_rows.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(triangle_rows)


def covariance_from_squared_sums(
    sums_of_squares: np.ndarray, mean: ExactMean
) -> np.ndarray:
    """Compute the covariance from the ``squared_sums`` of all vectors, rounding each element only in the final step."""
    row_indices, col_indices = np.triu_indices(len(mean.floor))
    remainders = mean.remainder[row_indices] + mean.remainder[col_indices] * (
        row_indices != col_indices
    )
    # Offsets are relative to the mean's floor; correcting for its remainder gives variances scaled by count squared.
    scaled_variances = np.zeros((len(mean.floor),) * 2, object)
    scaled_variances[row_indices, col_indices] = scaled_variances[
        col_indices, row_indices
    ] = (mean.count * sums_of_squares - remainders**2)
    diagonal = np.diag(scaled_variances)
    scaled_covariance = scaled_variances - diagonal - diagonal[:, None]
    np.fill_diagonal(scaled_covariance, 2 * diagonal)
    return (scaled_covariance / max(2 * mean.count**2, 1)).astype(float)


def _principal_components(
    covariance: np.ndarray, limit: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvectors as rows and their eigenvalues, dropping eigenvalues within rounding error of zero."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = 16 * len(eigenvalues) * np.finfo(float).eps * eigenvalues.max(initial=0)
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:limit]
    signs = [
        np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[top_indices]
    ]
    return (eigenvectors[:, top_indices] * signs).T, eigenvalues[top_indices]


def _identity_error(vectors_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Whitened vectors are already centred. Their products are summed in fixed point, so summation order does not matter.
    """

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        whitened = model.project(block)
        return np.frompyfunc(int, 1, 1)(
            (whitened.T @ whitened).ravel() * 2.0**_FRACTION_BITS
        )

    identity = np.eye(len(model.variances)).ravel()
    sums = _exact_sums(vectors_df, model.centre, compute_gram_matrix, len(identity))
    return float(
        np.abs(sums / (model.centre.count << _FRACTION_BITS) - identity).max(initial=0)
    )


def _exact_sums(
    vectors_df: DataFrame,
    mean: ExactMean,
    aggregate_block: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum, as Python integers, the ``size`` integers that ``aggregate_block`` returns for each block of offsets.

    Each task emits its partial sums as signed digits, which Spark can sum across billions of tasks without overflow.
    """

    def emit_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(size, object)
        shift = 0
        half_base = 2 ** (_DIGIT_BITS - 1)
        for batch in batches:
            for block in mean.offsets(batch["x"]):
                totals += aggregate_block(block).astype(object)
        while len(slots := np.flatnonzero(totals)):
            low_digits = (totals + half_base) % (2 * half_base) - half_base
            yield {
                "slot": slots,
                "shift": np.full(len(slots), shift),
                "digit": low_digits[slots].astype(np.int64),
            }
            totals = (totals - low_digits) >> _DIGIT_BITS
            shift = shift + _DIGIT_BITS

    digit_sums_df = (
        map_batches(vectors_df, emit_partial_sums, "slot long, shift long, digit long")
        .groupBy("slot", "shift")
        .sum("digit")
    )
    slots, shifts, sums = (
        column.to_numpy() for column in digit_sums_df.toArrow().columns
    )
    totals = np.zeros(size, object)
    np.add.at(totals, slots, sums.astype(object) << shifts.astype(object))
    return totals

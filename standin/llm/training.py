"""Training utilities shared by the two classifiers: bounded sampling, a CSR matrix and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.arrays import counts_to_offsets, sum_runs
from standin.llm.execution import sanitized_text
from standin.session import checkpoint_with_metrics, create_local_df


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a training sample.

    Each of the two classes gets up to half of each limit.
    """

    rows: int = 8000
    text_bytes: int = 12 * 2**20


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits,
    extra_columns: Sequence[Column] = (),
) -> pa.Table:
    """Collect a stratified sample of untruncated labelled texts within ``limits``.

    The result contains ``text``, the ``extra_columns``, ``label`` and ``weight``, the number of labelled
    rows that each sampled row represents. Rows are selected in hash order, so the sample does not depend
    on partitioning. Null ids, null labels and labels other than 0 and 1 are ignored. An id with both
    labels gets label 1, and duplicate rows count once.
    """
    labels_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        labels[label].cast("int").alias("label"),
    )
    labels_df = (
        labels_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    docs_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )
    docs_df = docs_df.withColumn("draw", F.xxhash64(*docs_df.columns))
    sizes_df = docs_df.select(
        "doc_id", "draw", F.octet_length("text").alias("size")
    ).distinct()
    sizes_df, metrics = checkpoint_with_metrics(
        sizes_df.join(labels_df, "doc_id"),
        rows=F.count("*"),
        ones=F.count_if(F.col("label") == 1),
    )

    selected_rows = []
    for label_value, label_count in enumerate(
        [metrics["rows"] - metrics["ones"], metrics["ones"]]
    ):
        remaining_bytes, keys = limits.text_bytes // 2, []
        for row in (
            sizes_df.where(F.col("label") == label_value)
            .orderBy("draw")
            .limit(limits.rows // 2)
            .collect()
        ):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                keys.append((row.doc_id, row.draw))
        selected_rows += [(*key, label_value, label_count / len(keys)) for key in keys]
    selected_df = create_local_df(
        docs.sparkSession,
        selected_rows,
        "doc_id long, draw long, label int, weight double",
    )
    sample = (
        docs_df.join(F.broadcast(selected_df), ["doc_id", "draw"]).distinct().toArrow()
    )
    return sample.sort_by("draw").drop_columns(["doc_id", "draw"])


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix. Row ``n`` spans ``offsets[n]:offsets[n + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_entries(
        cls, num_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> CsrMatrix:
        """Build a matrix with ``num_rows`` rows from coordinate (COO) entries in any order."""
        order = np.argsort(rows, kind="stable")
        return cls(
            counts_to_offsets(np.bincount(rows, minlength=num_rows)),
            columns[order],
            values[order].astype(np.float32),
        )

    @classmethod
    def stacked(cls, matrices: Sequence[CsrMatrix]) -> CsrMatrix:
        """Stack matrices vertically."""
        counts, columns, values = zip(
            *(
                (np.diff(matrix.offsets), matrix.columns, matrix.values)
                for matrix in matrices
            )
        )
        return cls(
            counts_to_offsets(np.concatenate(counts)),
            np.concatenate(columns),
            np.concatenate(values),
        )

    def restricted(self, columns: pd.Index) -> CsrMatrix:
        """Select the given columns, in the given order. They must be unique."""
        column_indices = columns.get_indexer(self.columns)
        selected_entries = np.flatnonzero(column_indices >= 0)
        return CsrMatrix(
            np.searchsorted(selected_entries, self.offsets),
            column_indices[selected_entries],
            self.values[selected_entries],
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one element per column."""
        return sum_runs(vector.take(self.columns) * self.values, self.offsets)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one element per row."""
        weights = (
            np.repeat(vector.astype(np.float32), np.diff(self.offsets)) * self.values
        )
        return np.bincount(self.columns, weights, num_columns).astype(np.float32)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a single weight array in place."""

    def __init__(self, weights: np.ndarray, rate: float | np.ndarray):
        self._weights, self._rate = weights, rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights with one optimisation step."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._weights -= self._rate * self._mean / (1 - 0.9**self._steps) / scale

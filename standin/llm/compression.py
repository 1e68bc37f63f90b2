"""Quality rules based on word statistics and zstandard compression ratios of documents and fixed-size chunks.

The compression ratio of prose depends mostly on its length. Repetitive text falls below the accepted
band for its length, and encoded or random data falls above it. Chunk-level checks catch documents
whose overall ratio looks normal because they mix the two, or mix either with prose.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.arrays import (
    first_occurrence_indices,
    flatten_strings,
    counts_to_offsets,
    counts_to_run_ids,
    factorize_pairs,
    concat_ranges,
    sum_runs,
)
from standin.llm.execution import Columns, map_blocks, select_id_and_text
from standin.llm.words import WHITESPACE, Shingles, TokenizedTexts, byte_mask

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-raw size ratios for texts from ``min_bytes`` up to the next band's minimum."""

    min_bytes: int
    low: float
    high: float


# Thresholds for zstandard level 3. Frame overhead dominates for the shortest texts, so any ratio passes.
PROSE_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(128, 0.36, 1.10),
    CompressionBand(256, 0.33, 0.97),
    CompressionBand(512, 0.30, 0.85),
    CompressionBand(1024, 0.27, 0.77),
    CompressionBand(2048, 0.24, 0.73),
    CompressionBand(8192, 0.20, 0.68),
    CompressionBand(65536, 0.15, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in 3-word shingles that occur more than once in the text.
        bands: Accepted compression ratios by length, in ascending order of length starting at 0.
        chunk_bytes: Chunk size in bytes. Each chunk is checked against the band for its own length.
        max_odd_chunk_share: Maximum fraction of bytes in chunks outside their band.
        level: The zstandard compression level the bands are calibrated for.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def __post_init__(self) -> None:
        min_lengths = [band.min_bytes for band in self.bands]
        if min_lengths[:1] != [0] or min_lengths != sorted(set(min_lengths)):
            raise ValueError("bands must start at 0 bytes and rise")


_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, compression_ratio double, band_side int, repetitive_bytes long, incompressible_bytes long"
)


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each full document, in one pass without a shuffle.

    Words are split on ASCII whitespace. Each input row produces one output row, including duplicate
    rows and null ids; other columns are ignored. A null text is treated as empty and fails the
    minimum word count. Thresholds are inclusive.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
        ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``;
        ``base_failed``, whether a word rule failed; ``kept``; ``reason``, the first failed rule or null;
        ``compression_ratio``, null for an empty text; and ``repetitive_bytes`` and
        ``incompressible_bytes``, the bytes in chunks below and above their band.
    """
    metrics_df = map_blocks(
        select_id_and_text(docs_df),
        lambda block: compute_word_statistics(block["text"])
        | _compute_compression_metrics(block["text"], rules),
        _METRICS_SCHEMA,
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    repetitive_bytes = F.col("repetitive_bytes")
    incompressible_bytes = F.col("incompressible_bytes")
    too_many_outliers = (
        repetitive_bytes + incompressible_bytes
        > rules.max_odd_chunk_share * F.col("n_bytes")
    )
    reason = (
        F.when(too_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("band_side") < 0, "repetitive")
        .when(F.col("band_side") > 0, "incompressible")
        .when(
            too_many_outliers & (repetitive_bytes >= incompressible_bytes),
            "repetitive_chunks",
        )
        .when(too_many_outliers, "incompressible_chunks")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    status_columns = [
        (too_short | too_many_repeats).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    ]
    return metrics_df.select(
        "doc_id",
        *count_columns,
        *status_columns,
        "compression_ratio",
        repetitive_bytes,
        incompressible_bytes,
    )


def compute_word_statistics(texts: pa.Array) -> Columns:
    """Count the words, characters, symbols, duplicate lines and words in repeated shingles for each text."""
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of(texts, b"\n")
    vocab_bytes, vocab_offsets = flatten_strings(words.vocabulary)
    symbol_counts = sum_runs(byte_mask(vocab_bytes, SYMBOLS), vocab_offsets)

    has_word = (
        pc.binary_length(
            pc.ascii_ltrim(lines.spellings, WHITESPACE.decode())
        ).to_numpy()
        > 0
    )
    is_duplicate_line = has_word[lines.ids]
    is_duplicate_line[
        first_occurrence_indices(factorize_pairs(lines.owners, lines.ids))
    ] = False

    shingles = Shingles.of(words, REPEAT_WINDOW)
    shingle_ids = shingles.ids(within_text=True)
    is_repeated = np.bincount(shingle_ids)[shingle_ids] > 1
    newly_covered_words = np.minimum(
        np.diff(shingles.starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_runs(
            pc.utf8_length(words.spellings).to_numpy()[words.ids], words.offsets
        ),
        "n_symbols": sum_runs(symbol_counts[words.ids], words.offsets),
        "n_dup_lines": sum_runs(is_duplicate_line, lines.offsets),
        "n_repeat_words": np.bincount(
            shingles.owners[is_repeated], newly_covered_words, len(texts)
        ).astype(np.int64),
    }


def _compute_compression_metrics(texts: pa.Array, rules: QualityRules) -> Columns:
    data, offsets = flatten_strings(texts)
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    min_bytes, min_ratios, max_ratios = np.array(rules.bands).T

    def classify_ranges(
        starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte range's compression ratio, and -1, 0 or 1 for below, within or above its band."""
        compressed_sizes = [
            len(compress(data[start : start + size]))
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        ratios = np.array(compressed_sizes) / np.maximum(sizes, 1)
        band_indices = np.searchsorted(min_bytes, sizes, "right") - 1
        return ratios, (ratios > max_ratios[band_indices]).astype(np.int32) - (
            ratios < min_ratios[band_indices]
        )

    sizes = np.diff(offsets)
    ratios, band_sides = classify_ranges(offsets[:-1], sizes)
    chunk_counts = -(-sizes // rules.chunk_bytes)
    text_indices = counts_to_run_ids(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * rules.chunk_bytes
    chunk_sizes = np.minimum(sizes[text_indices] - chunk_offsets, rules.chunk_bytes)
    _, chunk_band_sides = classify_ranges(
        offsets[text_indices] + chunk_offsets, chunk_sizes
    )
    return {
        "n_bytes": sizes,
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "band_side": band_sides,
        "repetitive_bytes": sum_runs(
            chunk_sizes * (chunk_band_sides < 0), counts_to_offsets(chunk_counts)
        ),
        "incompressible_bytes": sum_runs(
            chunk_sizes * (chunk_band_sides > 0), counts_to_offsets(chunk_counts)
        ),
    }

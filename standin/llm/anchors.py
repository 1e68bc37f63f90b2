"""Select anchors: sparse positions shared by identical byte windows (minimizers, Roberts et al., 2004).

A seed is a fixed-length substring, and a window's anchor is the start of its seed with the minimum
hash. The anchor depends only on the window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from standin.llm.arrays import hash_byte_windows, mix64, find_run_offsets

# Sized so a batch of 32-bit hashes fits in the CPU cache and stays below the allocator's mmap threshold.
_WINDOWS_PER_BATCH = 30_000
_HASH_MULTIPLIERS = mix64(np.arange(32)).astype(np.uint32) | np.uint32(1)


class Anchors(NamedTuple):
    """Anchors and the run of windows that selected each one. Offsets are relative to the start of the data.

    Attributes:
        texts: Index of the text containing each anchor.
        places: Start offset of the anchor's seed.
        seeds: 64-bit hash of the seed.
        first_windows: Start offset of the first window in the run.
        last_windows: Start offset of the last window in the run.
    """

    texts: np.ndarray
    places: np.ndarray
    seeds: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray

    def take(self, indexer: np.ndarray) -> Anchors:
        """Select anchors by index array or boolean mask."""
        return Anchors(*(column[indexer] for column in self))


def find_anchors(
    data: np.ndarray, text_offsets: np.ndarray, window_size: int
) -> Anchors:
    """Return the anchors of all windows contained in a single text, with ``text_offsets`` delimiting ``data``.

    A text's anchors are independent of the adjacent texts.
    """
    num_windows = len(data) - window_size + 1
    seed_length = 1 << max(0, (window_size // 2).bit_length() - 1)
    batch_results = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        hashes = _compute_seed_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1], seed_length
        )
        min_positions = _sliding_window_argmin(hashes, window_size - seed_length + 1)
        change_points = find_run_offsets(min_positions)[:-1]
        batch_results.append(
            (
                start + change_points,
                start + min_positions[change_points].astype(np.int64),
            )
        )
    run_starts, positions = map(np.concatenate, zip(*batch_results))

    # Split runs of windows at the start of each text and where windows begin to cross the end of a text.
    splits = np.concatenate(
        [
            run_starts[find_run_offsets(positions)[:-1]],
            text_offsets,
            text_offsets - window_size + 1,
        ]
    )
    splits = np.sort(splits[(splits >= 0) & (splits < num_windows)], kind="stable")
    splits = splits[find_run_offsets(splits)[:-1]]
    text_indices = np.searchsorted(text_offsets, splits, "right") - 1
    run_ids = np.searchsorted(run_starts, splits, "right") - 1
    anchors = Anchors(
        text_indices,
        positions[run_ids],
        hash_byte_windows(data, positions[run_ids], seed_length),
        splits,
        np.append(splits, num_windows)[1:] - 1,
    )
    return anchors.take(splits + window_size <= text_offsets[text_indices + 1])


def _compute_seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every ``length``-byte substring by doubling. ``length`` must be a power of two."""
    hashes = (data.astype(np.uint32) + np.uint32(1)) * _HASH_MULTIPLIERS[0]
    span = 1
    for multiplier in _HASH_MULTIPLIERS[1 : length.bit_length()]:
        combined = hashes[:-span] * multiplier
        combined += hashes[span:]
        hashes, span = combined, 2 * span
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing their upper bits."""
    if _WINDOWS_PER_BATCH + width <= 2**15:
        index_mask = np.uint32(2**15 - 1)
    else:
        hashes = hashes.astype(np.uint64) << np.uint64(32)
        index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=hashes.dtype)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & index_mask

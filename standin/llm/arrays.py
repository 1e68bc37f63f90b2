"""NumPy helpers for ragged arrays and hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_WORDS_PER_BATCH = 2**13


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed unsigned 64-bit hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the last axis. Empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values[..., :0].sum().dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[..., non_empty] = np.add.reduceat(
        values[..., : offsets[-1]], offsets[:-1][non_empty], axis=-1, dtype=sums.dtype
    )
    return sums


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign zero-based ids to the distinct pairs of two non-negative 31-bit columns, in order of appearance."""
    return pd.factorize(
        first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    )[0]


def first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence. Ids must be numbered in order of appearance."""
    return find_run_offsets(np.maximum.accumulate(ids))[:-1]


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets of the strings within it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the runs of an array as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix of the ``width`` bytes at each start offset, zero-padded past the end of the data."""
    if starts.max(initial=0) + width > len(data):
        data = np.append(data, np.zeros(width, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(data, width)[starts]


def hash_byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start offset."""
    hashes = np.empty(len(starts), np.uint64)
    salts = mix64(np.arange(-(-width // 8)))
    batch_size = -(-_WORDS_PER_BATCH // len(salts))
    for batch_offset in range(0, len(starts), batch_size):
        window_starts = starts[batch_offset : batch_offset + batch_size]
        words = np.zeros((len(window_starts), len(salts)), np.uint64)
        words.view(np.uint8)[:, :width] = gather_byte_windows(
            data, window_starts, width
        )
        hashes[batch_offset : batch_offset + batch_size] = mix64(words ^ salts).sum(
            axis=1
        )
    return hashes


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean matrix in which the first ``lengths[i]`` elements of row ``i`` are true."""
    return gather_byte_windows(np.arange(2 * width) < width, width - lengths, width)


def gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Gather short, possibly overlapping byte slices into an Arrow binary array."""
    width = lengths.max(initial=1)
    return to_binary_array(
        gather_byte_windows(data, starts, width)[prefix_mask(lengths, width)],
        counts_to_offsets(lengths),
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the runs of an array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list elements and the list offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )

"""Front-coded runs of sorted strings and an LCP-aware loser tree merge (Bingmann, Eberle and Sanders, 2017).

A run pairs each string with its LCP: the length of its longest common prefix with the previous
string. Only the remaining suffix is stored, and the merge never compares a known prefix again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from standin.llm.arrays import (
    to_binary_array,
    flatten_strings,
    counts_to_offsets,
    prefix_mask,
    gather_byte_windows,
    find_run_offsets,
)

Run = Iterable[tuple[int, bytes]]


def common_prefix(first: bytes, second: bytes, known_lcp: int = 0) -> int:
    """Return the common prefix length of two strings whose first ``known_lcp`` bytes are known to be equal."""
    end = min(len(first), len(second))
    diff_bits = int.from_bytes(first[known_lcp:end]) ^ int.from_bytes(
        second[known_lcp:end]
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_encode(
    strings: Sequence[bytes] | pa.Array, run_starts: np.ndarray | None = None
) -> tuple[np.ndarray, bytes]:
    """Front-code one or more runs of sorted strings, returning the LCPs and the concatenated suffixes."""
    data, offsets = flatten_strings(pa.array(strings, pa.large_binary()))
    lengths = np.diff(offsets)
    width = lengths.max(initial=0) + 1
    rows = gather_byte_windows(data, offsets[:-1], width)
    lcps = np.zeros(len(lengths), np.int32)
    mismatch_mask = rows[1:] != rows[:-1]
    mismatch_mask[:, -1] = True
    lcps[1:] = np.minimum(
        mismatch_mask.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    if run_starts is not None:
        lcps[run_starts] = 0
    return lcps, rows[prefix_mask(lengths, width) ^ prefix_mask(lcps, width)].tobytes()


def front_decode_all(
    lcps: np.ndarray, lengths: np.ndarray, suffixes: np.ndarray
) -> pa.Array:
    """Decode consecutive front-coded runs into a single array of strings."""
    width = lengths.max(initial=1)
    rows = np.empty((len(lengths), width), np.uint8)
    valid_mask = prefix_mask(lengths, width)
    rows[valid_mask ^ prefix_mask(lcps, width)] = suffixes
    rows_to_fill = np.arange(len(lengths))
    for column in range(lcps.max(initial=0)):
        rows_to_fill = rows_to_fill[lcps[rows_to_fill] > column]
        group_offsets = find_run_offsets(rows_to_fill - np.arange(len(rows_to_fill)))
        rows[rows_to_fill, column] = np.repeat(
            rows[rows_to_fill[group_offsets[:-1]] - 1, column], np.diff(group_offsets)
        )
    return to_binary_array(rows[valid_mask], counts_to_offsets(lengths))


def front_decode_run(
    lcps: Iterable[int], lengths: Iterable[int], suffixes: bytes
) -> Run:
    """Yield the (LCP, string) pairs of a front-coded run."""
    string, start = b"", 0
    for lcp, length in zip(lcps, lengths):
        string = string[:lcp] + suffixes[start : start + length - lcp]
        start += length - lcp
        yield lcp, string


def merge(runs: Sequence[Run]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs, yielding each string's run index and its LCP with the previous string in merged order.

    Each tree node stores the loser of its comparison, along with the LCP of loser and winner. The next
    string of the winning run follows the winner's path to the root, so both LCPs at a node are relative
    to the same smaller string. The longer LCP wins without a byte comparison; on a tie, only the bytes
    after the common prefix are compared.
    """
    iterators = [iter(run) for run in runs]
    sentinel = (-1, b"")
    num_runs = len(iterators)
    heads = [b""] * num_runs
    lcps = [-1] * num_runs
    losers = [-1] * num_runs

    def advance(run: int) -> int:
        """Propagate the run's next string up the tree. Return the winning run, or -1 while the tree is being built."""
        lcp, heads[run] = next(iterators[run], sentinel)
        node = num_runs + run
        while node := node >> 1:
            other_run = losers[node]
            if other_run < 0:
                losers[node], lcps[run] = run, lcp
                return -1
            other_lcp = lcps[other_run]
            if other_lcp > lcp:
                losers[node], lcps[run] = run, lcp
                run, lcp = other_run, other_lcp
            elif other_lcp == lcp >= 0:
                head, other_head = heads[run], heads[other_run]
                prefix_length = common_prefix(head, other_head, lcp)
                if (
                    other_head[prefix_length : prefix_length + 1]
                    < head[prefix_length : prefix_length + 1]
                ):
                    losers[node], run = run, other_run
                lcps[losers[node]] = prefix_length
        lcps[run] = lcp
        return run

    winner = -1
    for run in range(num_runs):
        winner = advance(run)
    while num_runs and lcps[winner] >= 0:
        yield winner, lcps[winner]
        winner = advance(winner)

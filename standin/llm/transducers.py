"""Deterministic finite-state transducers, vectorised across the chunks of an input.

Each chunk defines a *state map* from an entry state to an exit state and the sum of the chunk's
outputs. Map composition is associative, so a prefix scan finds every chunk's actual entry state
and running total in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np
import pandas as pd

from standin.llm.arrays import mix64, counts_to_offsets, concat_ranges

CHUNK_SIZE = 128
LOOKBACK_LENGTH = 20
SLAB = 2**20
MAX_STATES = 120_000

_PAGE_BITS = 4
_OUTPUT_BITS = 8


class _StateMaps(NamedTuple):
    """State maps for consecutive chunks. Column ``s`` of a chunk's row corresponds to its ``s``-th candidate entry state."""

    exit_slots: np.ndarray
    runs: np.ndarray
    exits: np.ndarray
    outputs: np.ndarray


class Transducer:
    """A transducer defined by a ``step(state, symbol) -> (next state, output)`` function, with outputs below 256.

    Transitions are compiled lazily and cached in a paged integer table. The table is cleared when it
    exceeds ``MAX_STATES``, which costs time but does not affect results.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        symbol_count: int,
    ):
        self._start, self._step = start, step
        self._pages_per_state = -(-symbol_count >> _PAGE_BITS)
        self._clear()

    def _clear(self) -> None:
        # State 0 and page 0 are reserved, so a zero in the table marks a transition that is not compiled yet.
        self._states: list[Hashable] = [None]
        self._numbers: dict[Hashable, int] = {}
        self._directory, self._table = np.zeros(0, np.int32), np.zeros(
            1 << _PAGE_BITS, np.int32
        )
        self._table_size = len(self._table)

    def _number(self, state: Hashable) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._directory = _ensure_capacity(
                self._directory, len(self._states) * self._pages_per_state
            )
        return self._numbers[state]

    def _compile(self, state: int, symbol: int) -> int:
        next_state, output = self._step(self._states[state], symbol)
        if output >> _OUTPUT_BITS:
            raise OverflowError(f"a transition cannot emit {output}")
        transition = self._number(next_state) << _OUTPUT_BITS | output
        page, page_offset = divmod(symbol, 1 << _PAGE_BITS)
        directory_index = state * self._pages_per_state + page
        if not self._directory[directory_index]:
            self._directory[directory_index] = self._table_size
            self._table_size += 1 << _PAGE_BITS
            self._table = _ensure_capacity(self._table, self._table_size)
        self._table[self._directory[directory_index] + page_offset] = transition
        return transition

    def _lockstep(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all chunks from their entry states one symbol at a time, and return exit states and outputs."""
        outputs = np.empty(chunks.shape[::-1], np.uint8)
        for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            pages = self._directory.take(
                states * self._pages_per_state + (symbols >> _PAGE_BITS)
            )
            transitions = self._table.take(pages + (symbols & (1 << _PAGE_BITS) - 1))
            if not transitions.all():
                cache_misses = np.flatnonzero(transitions == 0)
                pairs = list(
                    zip(states[cache_misses].tolist(), symbols[cache_misses].tolist())
                )
                compiled = {pair: self._compile(*pair) for pair in set(pairs)}
                transitions[cache_misses] = [compiled[pair] for pair in pairs]
            outputs[position], states = transitions, transitions >> _OUTPUT_BITS
        return states, outputs.T

    def _state_maps(self, chunks: np.ndarray, entry: int) -> _StateMaps:
        """Compute each chunk's state map for every candidate exit state of the previous chunk.

        Entry states are predicted from the last few symbols before each chunk, which is almost always
        correct. Mispredicted chunks are rerun. A state that keeps propagating, as in a long periodic
        sequence, is evaluated on all chunks with the same content at once.
        """
        num_chunks = len(chunks)
        predicted_states, _ = self._lockstep(
            chunks[:-1, -LOOKBACK_LENGTH:],
            np.full(num_chunks - 1, self._number(self._start), np.int32),
        )
        pending = np.arange(num_chunks) << 32 | np.append(entry, predicted_states)
        visited, results = pending[:0], []
        while len(pending):
            visited = np.append(visited, pending)
            chunk_ids = pending >> 32
            results.append(self._lockstep(chunks[chunk_ids], pending.astype(np.int32)))
            successor_keys = ((chunk_ids + 1) << 32 | results[-1][0])[
                chunk_ids + 1 < num_chunks
            ]
            pending = _unique_new_keys(successor_keys, visited)
            if len(pending) and len(results) > 1:
                pending = _unique_new_keys(
                    _propagate_to_duplicate_chunks(pending, chunks), visited
                )

        exits, outputs = map(np.concatenate, zip(*results))
        order = np.argsort(visited)
        chunk_ids = visited[order] >> 32
        state_counts = np.bincount(chunk_ids)
        slots = concat_ranges(0, state_counts)
        successors = np.searchsorted(
            visited[order], (chunk_ids + 1) << 32 | exits[order]
        )
        runs, exit_slots = np.zeros((2, num_chunks, state_counts.max()), np.intp)
        runs[chunk_ids, slots], exit_slots[chunk_ids, slots] = (
            order,
            successors - counts_to_offsets(state_counts)[chunk_ids + 1],
        )
        return _StateMaps(exit_slots, runs, exits, outputs)

    def run(self, symbols: np.ndarray) -> Transduction:
        """Run the transducer over ``symbols`` from the start state, processing chunks in batches."""
        chunks = np.pad(symbols, (0, CHUNK_SIZE - len(symbols) % CHUNK_SIZE)).reshape(
            -1, CHUNK_SIZE
        )
        state = self._start
        outputs = []
        totals = [np.zeros(1, np.int64)]
        for batch in np.array_split(chunks, -(-chunks.size // SLAB)):
            if len(self._states) > MAX_STATES:
                self._clear()
            maps = self._state_maps(batch, self._number(state))
            slots, sums = prefix_scan(
                maps.exit_slots, maps.outputs.sum(axis=1, dtype=np.int64)[maps.runs]
            )
            selected_runs = maps.runs[
                np.arange(len(batch)), np.append(0, slots[:-1, 0])
            ]
            outputs.append(maps.outputs[selected_runs])
            totals.append(totals[-1][-1] + sums[:, 0])
            state = self._states[maps.exits[selected_runs[-1]]]
        return Transduction(np.concatenate(outputs), np.concatenate(totals))


class Transduction(NamedTuple):
    """The result of a transducer run: one row of ``outputs`` per chunk, and the running ``totals`` before each chunk."""

    outputs: np.ndarray
    totals: np.ndarray

    def total_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the outputs at each position."""
        chunk_ids, chunk_offsets = np.divmod(positions, CHUNK_SIZE)
        is_before = np.arange(CHUNK_SIZE) < chunk_offsets[:, None]
        return self.totals[chunk_ids] + self.outputs[chunk_ids].sum(
            axis=1, dtype=np.int64, where=is_before
        )


def prefix_scan(exits: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose state maps with an inclusive prefix scan (Hillis and Steele, 1986).

    Map ``n`` takes state ``s`` to ``exits[n, s]`` and emits ``sums[n, s]``. Row ``n`` of the result is
    maps 0 to ``n`` applied in order.
    """
    exits, sums, stride = exits.copy(), sums.copy(), 1
    while stride < len(exits):
        intermediate_states = exits[:-stride]
        sums[stride:] = sums[:-stride] + np.take_along_axis(
            sums[stride:], intermediate_states, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], intermediate_states, axis=1)
        stride *= 2
    return exits, sums


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return table if size <= len(table) else np.pad(table, (0, size))


def _unique_new_keys(keys: np.ndarray, visited: np.ndarray) -> np.ndarray:
    return pd.unique(keys[~pd.Index(keys).isin(visited)])


def _propagate_to_duplicate_chunks(
    pending: np.ndarray, chunks: np.ndarray
) -> np.ndarray:
    """Expand each (chunk, state) key to all chunks with the same content hash, excluding chunk 0."""
    content_hashes = chunks.astype(np.uint64) @ mix64(np.arange(chunks.shape[1]))
    pending_df = pd.DataFrame(
        {"content": content_hashes[pending >> 32], "state": pending & 0xFFFFFFFF}
    ).drop_duplicates()
    pairs_df = pending_df.merge(
        pd.DataFrame(
            {"content": content_hashes[1:], "chunk": np.arange(1, len(chunks))}
        )
    )
    return pairs_df["chunk"].to_numpy() << 32 | pairs_df["state"].to_numpy()

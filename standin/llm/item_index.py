"""Approximate substring search using a pigeonhole filter and Myers' bit-parallel edit distance (1999).

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any occurrence contains at least one
piece exactly. Pieces are looked up by hash. Each hit is verified hierarchically (Navarro and
Baeza-Yates, 1999): first a small group of surrounding pieces, which must also contain an exact piece and
fit in a machine word, then the whole item. Only the last step accepts a match, so hash collisions
cannot affect the results.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standin.llm.arrays import (
    to_binary_array,
    flatten_strings,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from standin.llm.words import NON_ALPHANUMERIC

CHARACTERS_AT_ONCE = 2**16
HITS_AT_ONCE = 2**14

_HASHED_CHARACTERS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLOTS_PER_PIECE = 16
_PIECES_PER_GROUP = 4
_WORD_BITS = 64
_LETTER_CODES = 64
_SEPARATORS_TO_SPACES = bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC))


def normalise_texts(texts: pa.Array) -> list[str]:
    """Lowercase the texts, collapse each run of non-alphanumeric ASCII characters to one space, and trim."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8)
    is_space = data == ord(" ")
    is_redundant = is_space & np.append(True, is_space)[:-1]
    collapsed = to_binary_array(
        data[~is_redundant],
        offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets),
    )
    return [text.strip(" ") for text in collapsed.view(pa.large_string()).to_pylist()]


def myers_distances(match_masks: Iterable, length):
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    Accepts Python integers for a single pattern of any length, or uint64 arrays to vectorize over many
    short patterns.

    Args:
        match_masks: For each text character, a bitmask of the pattern positions that match it.
        length: The pattern length.
    """
    high_bit = length - 1
    full_mask = (1 << high_bit) - 1 | 1 << high_bit
    vert_pos = full_mask
    vert_neg = 0
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
        yield distance


class ConcatenatedTexts(NamedTuple):
    """Normalised texts joined into one string, each followed by a newline. Text ``n`` starts at ``bounds[n]``."""

    text: str
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ConcatenatedTexts:
        """Normalise and concatenate the texts, which must not be null."""
        normalised = normalise_texts(texts)
        return cls(
            "\n".join([*normalised, ""]),
            counts_to_offsets(np.array([len(text) + 1 for text in normalised])),
        )

    def codes(self) -> np.ndarray:
        """Map the characters to a reduced alphabet. Collisions can only lower a distance, so no match is missed."""
        return _to_code_points(self.text).astype(np.uint8) % _LETTER_CODES

    def hashes(self, lengths: Collection[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (start, length, hashes) per batch and length, hashing the character n-gram at every position."""
        max_length = max(lengths, default=0)
        for start in range(0, len(self.text), CHARACTERS_AT_ONCE):
            batch_size = min(CHARACTERS_AT_ONCE, len(self.text) - start)
            code_points = _to_code_points(
                self.text[start : start + batch_size + max_length].ljust(
                    batch_size + max_length
                )
            )
            hashes = np.ones(batch_size, np.uint32)
            for length in range(1, max_length + 1):
                hashes = (
                    hashes + code_points[length - 1 :][:batch_size]
                ) * _HASH_MULTIPLIER
                if length in lengths:
                    yield start, length, hashes


class ItemIndex:
    """An index of item pieces, sorted by hash. Uses about six bytes per character for ASCII items.

    Attributes:
        lengths: The length of each normalised item, in characters.
    """

    def __init__(self, items: pa.Array, max_edit_percent: int):
        self._items = ConcatenatedTexts.of(items)
        self._codes, self.lengths = self._items.codes(), np.diff(self._items.bounds) - 1
        self._budgets = self.lengths * max_edit_percent // 100
        piece_counts = np.where(self.lengths > 0, self._budgets + 1, 0)
        item_indices = counts_to_run_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        starts = self._items.bounds[item_indices] + self._cut(
            item_indices, piece_indices
        )
        sizes = np.minimum(
            self._cut(item_indices, piece_indices + 1)
            - self._cut(item_indices, piece_indices),
            _HASHED_CHARACTERS,
        )

        self._sizes = set(np.unique(sizes).tolist())
        hashes = np.zeros(len(starts), np.uint32)
        for start, size, batch_hashes in self._items.hashes(self._sizes):
            batch_pieces = np.arange(
                *np.searchsorted(starts, [start, start + len(batch_hashes)])
            )
            batch_pieces = batch_pieces[sizes[batch_pieces] == size]
            hashes[batch_pieces] = batch_hashes[starts[batch_pieces] - start]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._pieces = np.array([item_indices[order], piece_indices[order]], np.int32)
        self._shift = 32 - min(
            max(18, (_SLOTS_PER_PIECE * len(hashes)).bit_length()), 30
        )
        self._is_used = np.zeros(1 << 32 - self._shift, bool)
        self._is_used[hashes >> self._shift] = True

    def find(self, texts: ConcatenatedTexts) -> np.ndarray:
        """Return a (text index, item index, minimum edit distance) row for each item found in each text."""
        min_distances: dict[tuple[int, int], int] = {}
        for text_index, item_index, start, end in self._windows(texts):
            best = min_distances.get(
                (text_index, item_index), self._budgets[item_index] + 1
            )
            if (
                best
                and (distance := self._distance(item_index, texts.text[start:end]))
                < best
            ):
                min_distances[text_index, item_index] = distance
        return np.array(
            [(*pair, distance) for pair, distance in min_distances.items()], np.int32
        ).reshape(-1, 3)

    def _cut(self, items: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece within its item."""
        return self.lengths[items] * pieces // (self._budgets[items] + 1)

    def _distance(self, item_index: int, window: str) -> int:
        pattern = self._items.text[
            self._items.bounds[item_index] : self._items.bounds[item_index + 1] - 1
        ]
        masks = {}
        for position, character in enumerate(pattern):
            masks[character] = masks.get(character, 0) | 1 << position
        distances = myers_distances(
            (masks.get(character, 0) for character in window), len(pattern)
        )
        return min(distances, default=len(pattern))

    def _hits(
        self, texts: ConcatenatedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and the pieces whose hashes match, in bounded batches even for frequent pieces."""
        buffer = []
        for start, _, hashes in texts.hashes(self._sizes):
            positions = np.flatnonzero(self._is_used.take(hashes >> self._shift))
            range_starts = np.searchsorted(self._hashes, hashes[positions])
            positions, range_starts = (
                values[
                    self._hashes.take(range_starts, mode="clip") == hashes[positions]
                ]
                for values in (positions, range_starts)
            )
            buffer.append(
                [
                    start + positions,
                    range_starts,
                    np.searchsorted(self._hashes, hashes[positions], "right")
                    - range_starts,
                ]
            )
            if sum(len(chunk[0]) for chunk in buffer) >= HITS_AT_ONCE:
                yield from _iter_hit_batches(*np.hstack(buffer))
                buffer = []
        if buffer:
            yield from _iter_hit_batches(*np.hstack(buffer))

    def _windows(self, texts: ConcatenatedTexts) -> Iterator[list[int]]:
        """Yield candidate windows as (text index, item index, start, end), merging overlaps within each batch."""
        codes = texts.codes()
        for positions, entry_indices in self._hits(texts):
            items, pieces = self._pieces[:, entry_indices]
            aligned_starts = positions - self._cut(items, pieces)
            is_candidate = self._has_close_group(codes, items, pieces, aligned_starts)
            items = items[is_candidate]
            aligned_starts = aligned_starts[is_candidate]
            text_indices = (
                np.searchsorted(texts.bounds, positions[is_candidate], "right") - 1
            )
            starts = np.maximum(
                aligned_starts - self._budgets[items], texts.bounds[text_indices]
            )
            ends = np.minimum(
                aligned_starts + self.lengths[items] + self._budgets[items],
                texts.bounds[text_indices + 1] - 1,
            )
            windows = []
            for window in np.unique(
                [text_indices, items, starts, ends], axis=1
            ).T.tolist():
                if (
                    windows
                    and windows[-1][:2] == window[:2]
                    and window[2] <= windows[-1][3]
                ):
                    windows[-1][3] = window[3]
                else:
                    windows.append(window)
            yield from windows

    def _has_close_group(
        self,
        codes: np.ndarray,
        items: np.ndarray,
        pieces: np.ndarray,
        aligned_starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the hits whose piece group may match the text with fewer edits than it has pieces."""
        piece_counts = self._budgets[items] + 1
        group_counts = np.maximum(piece_counts // _PIECES_PER_GROUP, 1)
        group_start, group_stop = (
            -(
                -(pieces * group_counts // piece_counts + step)
                * piece_counts
                // group_counts
            )
            for step in (0, 1)
        )
        offsets = self._cut(items, group_start)
        max_edits = group_stop - group_start - 1
        # A group's prefix satisfies the same edit bound, so long groups can be truncated to a machine word.
        lengths = np.minimum(self._cut(items, group_stop) - offsets, _WORD_BITS)

        starts, mask_indices = np.unique(
            self._items.bounds[items] + offsets, return_inverse=True
        )
        masks = np.zeros((len(starts), _LETTER_CODES), np.uint64)
        for position in range(lengths.max()):
            masks[
                np.arange(len(starts)), self._codes.take(starts + position, mode="clip")
            ] |= np.uint64(1 << position)
        mask_indices, scan_starts = (
            mask_indices * _LETTER_CODES,
            aligned_starts + offsets - max_edits,
        )
        steps = range((lengths + 2 * max_edits).max())
        min_distances = lengths.astype(np.uint64)
        match_masks = (
            masks.take(mask_indices + codes.take(scan_starts + step, mode="clip"))
            for step in steps
        )
        for distances in myers_distances(match_masks, min_distances.copy()):
            np.minimum(min_distances, distances, out=min_distances)
        return min_distances <= max_edits


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _iter_hit_batches(
    positions: np.ndarray, range_starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each position's range of index entries into (position, entry) pairs, ``HITS_AT_ONCE`` at a time."""
    offsets = counts_to_offsets(counts)
    for start in range(0, offsets[-1], HITS_AT_ONCE):
        hit_indices = np.arange(start, min(start + HITS_AT_ONCE, offsets[-1]))
        range_indices = np.searchsorted(offsets, hit_indices, "right") - 1
        yield positions[range_indices], range_starts[
            range_indices
        ] + hit_indices - offsets[range_indices]

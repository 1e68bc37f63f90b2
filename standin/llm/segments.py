"""Partition-based signatures for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most ``d`` tokens. The token universe is hash-partitioned, which splits
each set into segments. A probing set assigns each segment a level: 0 skips it, 1 finds sets with an
equal segment, and 2 also finds sets whose segment differs by one token, using *variants* with one
token deleted. If the levels sum to ``d + 1``, the pigeonhole principle guarantees no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standin.llm.arrays import (
    first_occurrence_indices,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    sum_runs,
)
from standin.llm.words import Shingles, TokenizedTexts


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch. Text ``n`` has ``hashes[offsets[n]:offsets[n + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shingles: Shingles) -> ShingleSets:
        """Deduplicate each text's shingles by their words rather than their hashes, so set sizes are exact."""
        first_indices = first_occurrence_indices(shingles.ids(within_text=True))
        sizes = np.bincount(
            shingles.owners[first_indices], minlength=len(shingles.words.counts)
        )
        return cls(shingles.hashes()[first_indices], counts_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    @property
    def keys(self) -> np.ndarray:
        """A signed 64-bit hash of each set."""
        return sum_runs(self.hashes, self.offsets).view(np.int64)

    @property
    def checks(self) -> np.ndarray:
        """A secondary hash of each set. Sets that match on both hashes are treated as equal."""
        return sum_runs(mix64(self.hashes), self.offsets).view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def shingles(self, texts: pa.Array) -> Shingles:
        """Return the shingles of the texts after lowercasing ASCII letters."""
        return Shingles.of(TokenizedTexts.of(pc.ascii_lower(texts)), self.width)

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between matching sets of these sizes."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of each given size."""
        return sizes * 100 // self.percent

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The inclusive upper bound of each size band. Matching sets fall in the same or adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(
                    self.largest_partner(self.largest_partner(upper_bounds[-1] + 1)),
                    upper_bounds[-1] * 5 // 4,
                )
            )
        return np.array(upper_bounds)


class SegmentedSets:
    """Sets partitioned into segments. A pair is compared using the partition scheme of the smaller set's size band.

    Each set therefore has one partitioning (a *cut*) for its own band, and another for the band below
    if a matching set can be that small.

    Attributes:
        cut_sets: The set index of each partitioning.
        is_own: Whether each partitioning is for its set's own band.
        cuts: The partitioning index of each segment.
        signatures: A hash of each segment's band, index and tokens.
    """

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        upper_bounds = similarity.band_tops
        self._similarity = similarity
        own_bands = np.searchsorted(upper_bounds, sets.sizes)
        bands_per_set = (sets.sizes > 0) * (
            1 + (sets.sizes <= similarity.largest_partner(upper_bounds[own_bands - 1]))
        )
        self.cut_sets = counts_to_run_ids(bands_per_set)
        self.is_own = concat_ranges(0, bands_per_set) == 0
        bands = own_bands[self.cut_sets] - ~self.is_own
        self._sizes = sets.sizes[self.cut_sets]
        self._tops = upper_bounds[bands]

        # Use a few more segments than the pigeonhole principle requires, so probes can choose which to skip.
        max_difference = similarity.max_difference(
            self._tops, similarity.largest_partner(self._tops)
        )
        self._counts = max_difference + max_difference // 8 + 3
        self.cuts = counts_to_run_ids(self._counts)
        self._tokens = sets.hashes[
            concat_ranges(sets.offsets[self.cut_sets], self._sizes)
        ]
        self._homes = (self._tokens >> np.uint64(33)).view(np.int64) * np.repeat(
            self._counts, self._sizes
        ) >> 31
        self._homes += np.repeat(counts_to_offsets(self._counts)[:-1], self._sizes)
        self.signatures = mix64(concat_ranges(bands << 40, self._counts))
        np.add.at(self.signatures, self._homes, self._tokens)

    def least_shared(self) -> np.ndarray:
        """Return the minimum number of segments each partitioning must share with another set to find a match."""
        max_match_sizes = np.where(
            self.is_own, self._similarity.largest_partner(self._sizes), self._tops
        )
        return self._counts - self._similarity.max_difference(
            self._sizes, max_match_sizes
        )

    @cached_property
    def neighbourhood(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The signatures of all segments, then all variants, with each one's set index and position within that set."""
        signatures = np.append(
            self.signatures, self.signatures[self._homes] - self._tokens
        )
        set_indices = self.cut_sets[np.append(self.cuts, self.cuts[self._homes])]
        positions = np.empty_like(set_indices)
        positions[np.argsort(set_indices, kind="stable")] = concat_ranges(
            0, np.bincount(set_indices)
        )
        return signatures, set_indices, positions

    def levels(
        self, segment_freqs: np.ndarray, variant_freqs: np.ndarray
    ) -> np.ndarray:
        """Assign probe levels to segments, greedily taking the cheapest increment until each partitioning has enough.

        Args:
            segment_freqs: For each signature in ``neighbourhood``, the number of other sets that have it as a segment.
            variant_freqs: For each signature, the number of other sets that have it as a variant.
        """
        num_segments = len(self.signatures)
        level1_costs = segment_freqs[:num_segments]
        level2_costs = variant_freqs[:num_segments] + np.bincount(
            self._homes, segment_freqs[num_segments:], num_segments
        )
        order = np.lexsort(
            [
                np.append(level1_costs, np.maximum(level1_costs, level2_costs)),
                np.tile(self.cuts, 2),
            ]
        )
        max_difference = self._similarity.max_difference(
            self._sizes, np.minimum(self._sizes, self._tops)
        )
        # Identical sets are already deduplicated, so a set that allows no difference needs no probes.
        selected = concat_ranges(
            2 * counts_to_offsets(self._counts)[:-1],
            np.where(max_difference > 0, max_difference + 1, 0),
        )
        return np.bincount(
            order[selected] % max(num_segments, 1), minlength=num_segments
        )

    def lists(
        self, segment_freqs: np.ndarray, variant_freqs: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the keys and set indices of the inverted index entries (``postings``) and lookups (``probes``).

        Segment posting lists are keyed by signature, and variant posting lists by its bitwise complement.
        Entries that cannot match any other set are omitted.
        """
        signatures, set_indices, _ = self.neighbourhood
        segment_indices = np.append(np.arange(len(self.signatures)), self._homes)
        is_segment = np.arange(len(segment_indices)) < len(self.signatures)
        levels = self.levels(segment_freqs, variant_freqs)[segment_indices]
        posting_mask = self.is_own[self.cuts[segment_indices]] & (
            (segment_freqs > 0) | is_segment & (variant_freqs > 0)
        )
        segment_probe_mask = (segment_freqs > 0) & (
            levels >= np.where(is_segment, 1, 2)
        )
        variant_probe_mask = (variant_freqs > 0) & is_segment & (levels == 2)
        return {
            "postings": (
                np.where(is_segment, signatures, ~signatures)[posting_mask],
                set_indices[posting_mask],
            ),
            "probes": (
                np.append(
                    signatures[segment_probe_mask], ~signatures[variant_probe_mask]
                ),
                np.append(
                    set_indices[segment_probe_mask], set_indices[variant_probe_mask]
                ),
            ),
        }

    def families(self, segment_freqs: np.ndarray, num_sets: int) -> np.ndarray:
        """Return a blocking key that near-duplicates usually share, from one of each set's most frequent non-empty segments."""
        num_segments = len(self.signatures)
        log_freqs = (
            np.log2(
                1
                + 3
                * segment_freqs[:num_segments]
                * (np.bincount(self._homes, minlength=num_segments) > 0)
            )
            // 2
        )
        blocking_keys = np.zeros(num_sets, np.uint64)
        ranks = log_freqs.astype(np.uint64) << np.uint64(
            56
        ) | self.signatures >> np.uint64(8)
        np.maximum.at(blocking_keys, self.cut_sets[self.cuts], ranks)
        return blocking_keys.view(np.int64)

    def typicality(self, segment_freqs: np.ndarray, num_sets: int) -> np.ndarray:
        """Return each set's mean log segment frequency. Among near-duplicates, the least edited score highest."""
        set_indices = self.cut_sets[self.cuts]
        totals = np.bincount(
            set_indices, np.log1p(segment_freqs[: len(set_indices)]), num_sets
        )
        return totals / np.maximum(np.bincount(set_indices, minlength=num_sets), 1)

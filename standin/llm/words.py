"""Vectorised tokenisation and shingling. Words are encoded as integer arrays to avoid per-word Python loops."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from standin.llm.arrays import (
    GOLDEN,
    to_binary_array,
    flatten_strings,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    factorize_pairs,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def byte_mask(data: np.ndarray | bytes, byte_set: bytes) -> np.ndarray:
    """Return a Boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        bytes(data).translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order as a binary array, and each text's offset into that array."""
    data, bounds = flatten_strings(texts)
    raw_bytes = data.tobytes()
    is_separator = byte_mask(raw_bytes, separators)
    after_separator = np.append(True, is_separator)
    before_separator = np.append(is_separator, True)
    after_separator[bounds] = before_separator[bounds] = True
    starts = np.flatnonzero(after_separator[:-1] > is_separator)
    ends = np.flatnonzero(before_separator[1:] > is_separator) + 1
    word_bytes = np.frombuffer(raw_bytes.translate(None, separators), np.uint8)
    return to_binary_array(
        word_bytes, counts_to_offsets(ends - starts)
    ), np.searchsorted(starts, bounds)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order. Text ``n`` spans ``offsets[n]:offsets[n + 1]``.

    Attributes:
        vocabulary: The distinct words, as bytes.
        ids: The vocabulary index of each word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Tokenise texts by splitting on the ASCII ``separators``, discarding empty tokens."""
        words, offsets = split_words(texts, separators)
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def spellings(self) -> pa.Array:
        """The vocabulary as strings."""
        return self.vocabulary.view(pa.large_string())

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return counts_to_run_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary word, stable across blocks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class Shingles:
    """Word n-grams of length ``width``. A text with at least one but fewer than ``width`` words forms a single shingle.

    Attributes:
        padded: Word ids plus one, with ``width - 1`` zeros of padding after each text.
        starts: The start index of each shingle in ``padded``.
        owners: The index of the text containing each shingle.
    """

    words: TokenizedTexts
    width: int
    padded: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, width: int) -> Shingles:
        """Build the shingles of all texts, in order."""
        text_offsets = counts_to_offsets(words.counts + width - 1)
        padded = np.zeros(text_offsets[-1] + width, np.int64)
        padded[concat_ranges(text_offsets[:-1], words.counts)] = words.ids + 1
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return cls(
            words,
            width,
            padded,
            concat_ranges(text_offsets[:-1], shingle_counts),
            counts_to_run_ids(shingle_counts),
        )

    def _columns(self, values: np.ndarray) -> list[np.ndarray]:
        return [
            values[offset : len(values) - self.width + offset]
            for offset in range(self.width)
        ]

    def ids(self, within_text: bool = False) -> np.ndarray:
        """Assign each distinct shingle a collision-free id, starting from 0 in order of first appearance.

        If ``within_text`` is true, shingles from different texts never share an id.
        """
        base = len(self.words.vocabulary) + 1
        ids = self.owners if within_text else np.zeros_like(self.owners)
        *leading_columns, last_column = (
            column[self.starts] for column in self._columns(self.padded)
        )
        for column in leading_columns:
            fits_int64 = (int(ids.max(initial=0)) + 1) * base * base < 2**63
            ids = ids * base + column if fits_int64 else factorize_pairs(ids, column)
        return factorize_pairs(ids, last_column)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, stable across blocks."""
        first_column, *remaining_columns = self._columns(
            np.append(np.uint64(0), self.words.hashes)[self.padded]
        )
        hashes = first_column.copy()
        for column in remaining_columns:
            hashes *= GOLDEN
            hashes += column
        return mix64(hashes[self.starts])

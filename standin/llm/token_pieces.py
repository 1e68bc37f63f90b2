"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from standin.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    flatten_lists,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from standin.llm.execution import Columns, iter_blocks, map_batches, select_id_and_text
from standin.llm.words import byte_mask, split_words

REMEMBERED_BYTES = 48 * 2**20

_LOOKUP_BYTES = 2**23
_WORDS_PER_CALL = 16
_PUNCTUATION = "!#$%&)*,.:;?"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split the ids into chunks of ``max_tokens``.

    A document's last chunk may be shorter. Every input row is a document, including duplicate rows
    and null ids; other columns are ignored. A null text is treated as empty and produces one chunk
    containing only ``eos_id``. Runs in one pass without a shuffle.

    Args:
        tokenizer_path: A ``tokenizers`` JSON file, read on the driver and then broadcast.

    Returns:
        One row per chunk with ``doc_id``; ``piece``, the zero-based chunk index; ``start``, the token
        offset within the document; ``length``; and ``ids``, as little-endian unsigned 32-bit integers.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, ids, offsets in chain.from_iterable(
            map(broadcast_encoder.value.encode, iter_blocks(batches, _LOOKUP_BYTES))
        ):
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_indices = counts_to_run_ids(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            yield {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": chunk_indices,
                "start": chunk_indices * max_tokens,
                "length": chunk_lengths,
                "ids": to_binary_array(ids, counts_to_offsets(chunk_lengths)),
            }

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """A tokenizer wrapper that encodes without truncation, padding or adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct
    word is then encoded once, and each worker caches up to ``REMEMBERED_BYTES`` of words and ids across tasks.
    If it also splits on punctuation, punctuation marks start new words, which greatly reduces the distinct count.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _setup(self) -> tuple[Tokenizer, bool, bool]:
        """The tokenizer, whether it discards whitespace, and whether it also splits on punctuation."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def is_split_invariant(parts: list[str], separator: str) -> bool:
            return (
                _encode_texts(tokenizer, parts).flatten()
                == _encode_texts(tokenizer, [separator.join(parts)]).flatten()
            )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                "One",
                "'4'",
                *added_tokens,
                *(f"two{punct} T{punct}{punct}s" for punct in _PUNCTUATION),
            ]
        )
        split_on_whitespace = all(
            is_split_invariant(probe.split(), space * repeats)
            for space in string.whitespace
            for repeats in (1, 2)
        )
        split_on_punctuation = split_on_whitespace and is_split_invariant(
            _split_before_punctuation(pa.array([probe]))[0].to_pylist(), ""
        )
        if split_on_whitespace:
            # Register the space as a delimiter token, so one call can encode many words and preserve their boundaries.
            tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        return tokenizer, split_on_whitespace, split_on_punctuation

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Split the batch into small blocks and yield each with its flattened token ids and per-text offsets.

        Words from all blocks are looked up together, because each lookup scans the whole cache.
        """
        tokenizer, split_on_whitespace, split_on_punctuation = self._setup
        blocks = list(iter_blocks([batch]))
        if not split_on_whitespace or not blocks:
            yield from (
                (
                    block,
                    *flatten_lists(_encode_texts(tokenizer, block["text"].to_pylist())),
                )
                for block in blocks
            )
            return
        vocabulary, word_indices, offsets_by_block = _dictionary_encode_words(
            [block["text"] for block in blocks], split_on_punctuation
        )
        ids_by_word = self._ids_of(vocabulary)
        for block, text_offsets in zip(blocks, offsets_by_block):
            ids, word_offsets = flatten_lists(
                ids_by_word.take(word_indices[: text_offsets[-1]])
            )
            yield block, ids, word_offsets[text_offsets]
            word_indices = word_indices[text_offsets[-1] :]

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word in ``vocabulary``, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        tokenizer = self._setup[0]
        word_strings = (
            new_words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        word_batches = [
            " ".join(word_strings[n : n + _WORDS_PER_CALL]) + " "
            for n in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        ids, _ = flatten_lists(_encode_texts(tokenizer, word_batches))
        is_space = ids == tokenizer.token_to_id(" ")
        new_ids = to_list_array(
            ids[~is_space],
            np.append(0, np.flatnonzero(is_space) - np.arange(len(new_words))),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    """Return the token ids of each text. Texts are encoded one at a time to limit the library to the task's core."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.uint32),
        counts_to_offsets(np.fromiter(map(len, ids), int)),
    )


def _dictionary_encode_words(
    text_blocks: list[pa.Array], split_on_punctuation: bool
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return the distinct words across all blocks, each word's dictionary index, and each block's per-text offsets."""
    words, offsets = [], []
    for texts in text_blocks:
        parts, text_offsets = (
            _split_before_punctuation(texts)
            if split_on_punctuation
            else (texts, slice(None))
        )
        block_words, part_offsets = split_words(parts)
        words.append(block_words)
        offsets.append(part_offsets[text_offsets])
    encoded = pc.dictionary_encode(pa.concat_arrays(words))
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _split_before_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever punctuation follows an ASCII letter, returning the parts and each text's offset into them."""
    data, text_offsets = flatten_strings(texts)
    is_boundary = (
        byte_mask(data, string.ascii_letters.encode())[:-1]
        & byte_mask(data, _PUNCTUATION.encode())[1:]
    )
    part_offsets = np.sort(np.append(text_offsets, np.flatnonzero(is_boundary) + 1))
    return to_binary_array(data, part_offsets).view(pa.large_string()), np.searchsorted(
        part_offsets, text_offsets
    )

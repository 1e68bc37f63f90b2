"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017).

Each word is represented by its hashed character n-grams plus the whole word. A text's vector is the mean
of its subword embeddings, which a linear softmax layer maps to a probability. The embeddings and the softmax
layer are trained jointly. Unseen misspellings share n-grams, and therefore embeddings, with the original word.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.arrays import (
    GOLDEN,
    first_occurrence_indices,
    counts_to_offsets,
    factorize_pairs,
    concat_ranges,
)
from standin.llm.execution import (
    LARGE_BLOCK_BYTES,
    iter_blocks,
    prepare_workers,
    release_memory,
    select_id_and_text,
    sanitized_text,
)
from standin.llm.training import Adam, SampleLimits, CsrMatrix, collect_labelled_sample
from standin.llm.words import TokenizedTexts

SLAB_CHARACTERS = 2**15
"""Number of characters hashed per batch. Hashing uses about 160 bytes of memory per character."""

_PRIOR_COUNT = 2


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    Attributes:
        ngram_lengths: Character n-gram lengths, including the boundary markers at both ends of a word.
        bucket_bits: Subwords are hashed into ``2 ** bucket_bits`` buckets.
        dimensions: Embedding size.
        epochs: Number of passes over the sample, with one Adam step per pass.
        rate: Learning rate.
        min_ratio: Toxic to non-toxic frequency ratio that a subword must exceed to get an embedding.
        label_noise: Assumed fraction of toxic labels that are wrong. Toxic and clean texts are assumed to be
            mislabelled at the same rate.
        sample: Size limits for the training sample.
    """

    ngram_lengths: tuple[int, ...] = (3, 4, 5, 6, 7)
    bucket_bits: int = 22
    dimensions: int = 8
    epochs: int = 200
    rate: float = 0.3
    min_ratio: float = 2.7
    label_noise: float = 0.1
    seed: int = 42
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the non-zero ``embeddings``, their hash ``buckets``, and the softmax layer."""

    settings: SubwordSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.probabilities(
            _build_subword_bags(texts, self.settings, pd.Index(self.buckets))
        )[1]

    def probabilities(self, bags: CsrMatrix) -> np.ndarray:
        """Return softmax probabilities, one row per label, from each text's relative frequencies of the model's buckets."""
        # Averaging and the output layer are both linear, so embeddings can be projected before they are averaged.
        logits = self.bias + [bags.times(row) for row in self.output @ self.embeddings]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: SubwordSettings = SubwordSettings(),
) -> ToxicityModel:
    """Fit a model on a sample of the documents labelled 0 or 1 in ``labels``, limited by ``settings.sample``.

    Features come from the text only. See ``collect_labelled_sample`` for how invalid or conflicting labels
    are handled. Unless the sample contains both classes, nothing can be learned and every text gets the
    same score: high if all labels are 1, otherwise low.
    """
    return _train(
        collect_labelled_sample(docs, labels, label, settings.sample), settings
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column that scores each row's full ``text`` from 0 to 1.

    The model is broadcast; its settings bound its size.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"text": texts})], LARGE_BLOCK_BYTES)
        scores = np.concatenate(
            [[], *(broadcast_model.value.scores(block["text"]) for block in blocks)]
        )
        release_memory()
        return pa.array(scores)

    return score(sanitized_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each document's full text, in a single pass without a shuffle.

    Each input row produces one output row, including duplicates and rows with null ids; other columns are
    ignored. A text that is null or has no words maps to the zero vector, so its score depends only on the bias.
    """
    return select_id_and_text(docs).select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(toxicity_score(docs.sparkSession, model) < threshold)


def _build_subword_bags(
    texts: pa.Array, settings: SubwordSettings, buckets: pd.Index | None = None
) -> CsrMatrix:
    """Build a sparse matrix of relative subword frequencies with one row per text.

    Each row has an entry for every subword of every distinct word, normalised by the text's total subword count.
    Columns are hash buckets, or indices into ``buckets`` if it is given.
    """
    words = TokenizedTexts.of(texts)
    normalized = pc.dictionary_encode(
        pc.ascii_trim(pc.utf8_lower(words.spellings), string.punctuation)
    )
    word_ids = normalized.indices.to_numpy()[words.ids]
    vocabulary = normalized.dictionary
    batches = [
        block["text"]
        for block in iter_blocks(
            [pa.record_batch({"text": vocabulary})], SLAB_CHARACTERS
        )
    ]
    matrices = (_hash_subwords(batch, settings) for batch in batches or [vocabulary])
    subwords = CsrMatrix.stacked(
        [
            matrix if buckets is None else matrix.restricted(buckets)
            for matrix in matrices
        ]
    )

    subword_totals = np.bincount(
        words.owners, _count_subwords(vocabulary, settings)[word_ids], len(texts)
    )
    pair_ids = factorize_pairs(words.owners, word_ids)
    first_indices = first_occurrence_indices(pair_ids)
    text_ids = words.owners[first_indices]
    word_ids = word_ids[first_indices]
    sizes = np.diff(subwords.offsets)[word_ids]
    entries = concat_ranges(subwords.offsets[word_ids], sizes)
    frequencies = (np.bincount(pair_ids) / subword_totals[text_ids]).astype(np.float32)
    return CsrMatrix(
        offsets=counts_to_offsets(sizes)[np.searchsorted(first_indices, words.offsets)],
        columns=subwords.columns[entries],
        values=np.repeat(frequencies, sizes) * subwords.values[entries],
    )


def _count_subwords(words: pa.Array, settings: SubwordSettings) -> np.ndarray:
    marked_lengths = pc.utf8_length(words).to_numpy() + 2
    return 1 + sum(
        np.maximum(marked_lengths - length + 1, 0) for length in settings.ngram_lengths
    )


def _hash_subwords(words: pa.Array, settings: SubwordSettings) -> CsrMatrix:
    """Return one row of bucket counts per word, covering its n-grams and the whole word, with boundary markers."""
    marked_text = "".join(f"<{word}>" for word in words.to_numpy(zero_copy_only=False))
    if len(words) == 1 and len(marked_text) > SLAB_CHARACTERS:
        return _hash_long_word_subwords(marked_text, settings)
    lengths = pc.utf8_length(words).to_numpy() + 2
    starts = counts_to_offsets(lengths)
    positions = concat_ranges(0, lengths)
    code_points, hashes = _ngram_hashes(marked_text, len(marked_text), settings)
    word_hashes = np.zeros(len(marked_text), np.uint64)
    word_hashes[starts[:-1]] = np.add.reduceat(
        code_points * _hash_powers(lengths.max(initial=0))[positions], starts[:-1]
    )

    within_word = (np.repeat(lengths, lengths) - positions)[
        :, None
    ] >= settings.ngram_lengths
    buckets = _hashes_to_buckets(
        np.column_stack([*hashes, word_hashes])[
            np.column_stack([within_word, positions == 0])
        ],
        settings,
    )
    return CsrMatrix(
        counts_to_offsets(_count_subwords(words, settings)),
        buckets,
        np.ones(len(buckets), np.float32),
    )


def _hash_long_word_subwords(marked_word: str, settings: SubwordSettings) -> CsrMatrix:
    """Return the row for a single word of any length, accumulating bucket counts over overlapping chunks."""
    counts = np.zeros(1 << settings.bucket_bits, np.int32)
    word_hash = 0
    for start in range(0, len(marked_word), SLAB_CHARACTERS):
        size = min(SLAB_CHARACTERS, len(marked_word) - start)
        code_points, hashes = _ngram_hashes(
            marked_word[start : start + size + max(settings.ngram_lengths)],
            size,
            settings,
        )
        for length, ngram_hashes in zip(settings.ngram_lengths, hashes):
            np.add.at(
                counts,
                _hashes_to_buckets(
                    ngram_hashes[: max(0, len(marked_word) - start - length + 1)],
                    settings,
                ),
                np.int32(1),
            )
        word_hash += int((code_points * _hash_powers(size)).sum()) * pow(
            int(GOLDEN), start, 2**64
        )
    counts[_hashes_to_buckets(np.array([word_hash % 2**64], np.uint64), settings)] += 1
    buckets = np.flatnonzero(counts).astype(np.int32)
    return CsrMatrix(
        np.array([0, len(buckets)]), buckets, counts[buckets].astype(np.float32)
    )


def _ngram_hashes(
    text: str, size: int, settings: SubwordSettings
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the first ``size`` code points and, for each n-gram length, the hashes of the n-grams starting at them."""
    max_length = max(settings.ngram_lengths)
    code_points = np.frombuffer(
        text.ljust(size + max_length).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    hashes_by_length = [np.zeros(size, np.uint64)]
    for offset in range(max_length):
        hashes_by_length.append(
            (hashes_by_length[-1] + code_points[offset:][:size]) * GOLDEN
        )
    return code_points[:size], [
        hashes_by_length[length] for length in settings.ngram_lengths
    ]


def _hash_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, GOLDEN))


def _hashes_to_buckets(hashes: np.ndarray, settings: SubwordSettings) -> np.ndarray:
    return (hashes >> np.uint64(64 - settings.bucket_bits)).astype(np.int32)


def _compute_log_count_ratios(
    sample: pa.Table, settings: SubwordSettings
) -> np.ndarray:
    """Return each bucket's smoothed toxic to non-toxic log-count ratio, counting each word once per text."""
    counts = np.zeros((2, 1 << settings.bucket_bits), np.float32)
    for block in iter_blocks(sample.to_batches()):
        bags = _build_subword_bags(block["text"], settings)
        for label, text_buckets in zip(
            block["label"].to_pylist(), np.split(bags.columns, bags.offsets[1:])
        ):
            np.add.at(counts[label], text_buckets, np.float32(1))
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    counts *= totals.min() / totals
    counts += _PRIOR_COUNT
    return np.log(counts[1] / counts[0])


def _train(sample: pa.Table, settings: SubwordSettings) -> ToxicityModel:
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    targets = np.array([labels == 0, labels == 1])
    # Only a few words determine a text's label, and the model could overfit on the rest. Each embedding's learning
    # rate therefore scales with how far its log-count ratio exceeds the threshold (following Wang and Manning, 2012).
    # Embeddings that do not exceed it stay zero.
    excess_log_ratios = _compute_log_count_ratios(sample, settings) - np.log(
        settings.min_ratio
    )
    buckets = np.flatnonzero(excess_log_ratios > 0)
    output = np.random.default_rng(settings.seed).normal(size=(2, settings.dimensions))
    bias = np.log(targets.sum(axis=1, keepdims=True) + [[0.5], [0.1]])
    model = ToxicityModel(
        settings, buckets, np.zeros((settings.dimensions, len(buckets))), output, bias
    )
    if not len(buckets):
        return model

    bucket_index = pd.Index(buckets)
    bags = CsrMatrix.stacked(
        [
            _build_subword_bags(block["text"], settings, bucket_index)
            for block in iter_blocks(sample.to_batches())
        ]
    )
    embedding_optimizer = Adam(
        model.embeddings,
        settings.rate * excess_log_ratios[buckets] / excess_log_ratios.max(),
    )
    output_optimizer = Adam(output, settings.rate)
    bias_optimizer = Adam(bias, settings.rate)
    # Label noise correction: the likelihood of each observed label given a clean or a toxic text (Patrini et al., 2017).
    correct_weight, mislabelled_weight = targets @ weights * [1, settings.label_noise]
    likelihoods = np.where(targets, correct_weight, mislabelled_weight) / (
        correct_weight + mislabelled_weight
    )
    for _ in range(settings.epochs):
        probs = model.probabilities(bags)
        joint_probs = likelihoods * np.maximum(probs, np.finfo(float).tiny)
        logit_gradients = (
            (probs - joint_probs / joint_probs.sum(axis=0)) * weights / weights.sum()
        )
        bucket_gradients = np.array(
            [bags.transposed_times(row, len(buckets)) for row in logit_gradients]
        )
        output_gradient = bucket_gradients @ model.embeddings.T
        embedding_optimizer.step(output.T @ bucket_gradients)
        output_optimizer.step(output_gradient)
        bias_optimizer.step(logit_gradients.sum(axis=1, keepdims=True))
    return model

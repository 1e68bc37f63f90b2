"""Document quality scoring with a factorisation machine (Rendle, 2010).

A document is a sparse vector ``x`` of hashed words, text statistics and metadata. Each feature
has a weight ``w`` and a short factor vector ``v``, and each pair of features adds ``<v, v'> x x'``.
The sum over all pairs is ``((sum v x)**2 - sum (v x)**2) / 2``, so scoring takes linear time.

Statistics are binned and one-hot encoded. A bin not seen in training takes the parameters of the nearest
seen bin, minus a penalty proportional to the distance, so out-of-distribution texts do not score well.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from standin.functions.sql import quoted
from standin.llm.arrays import (
    first_occurrence_indices,
    flatten_strings,
    factorize_pairs,
    sum_runs,
)
from standin.llm.execution import iter_blocks, map_blocks, sanitized_text
from standin.llm.training import Adam, SampleLimits, CsrMatrix, collect_labelled_sample
from standin.llm.words import TokenizedTexts, byte_mask

# The fraction of a text's bytes in each of these classes is used as a text statistic.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>",
    "|",
    "\n",
)

_NUM_FRACTION_BINS = 12
# Each statistic has one feature column per bin, placed after the hash bucket columns.
_STATISTICS = len(CHARACTER_CLASSES) + 4
_BINS = 96


@dataclass(frozen=True)
class FactorisationMachineSettings:
    """Model and training hyperparameters.

    Attributes:
        metadata: Columns used as features in addition to the text. Numbers are binned by order of
            magnitude; any other value, including null, is treated as categorical.
        bucket_bits: Words and metadata are hashed into ``2 ** bucket_bits`` buckets.
        factors: The length of a factor vector.
        epochs: Number of passes over the sample, each one a full-batch Adam step.
        l2: L2 regularisation strength for weights and factors.
        novelty_penalty: Log-odds penalty per bin of distance between a statistic and the nearest bin seen in training.
        sample: Size limits for the labelled training sample.
    """

    metadata: tuple[str, ...] = ()
    bucket_bits: int = 18
    factors: int = 4
    epochs: int = 60
    rate: float = 0.1
    l2: float = 1e-4
    novelty_penalty: float = 2.0
    seed: int = 42
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a ``bias``, one weight per feature, and ``factors`` of shape (dimensions, features)."""

    settings: FactorisationMachineSettings
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: CsrMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and its ``sum v x`` in each dimension."""
        sums = np.array([features.times(dimension) for dimension in self.factors])
        squares = replace(features, values=features.values**2).times(
            (self.factors**2).sum(axis=0)
        )
        return (
            self.bias
            + features.times(self.weights)
            + ((sums**2).sum(axis=0) - squares) / 2,
            sums,
        )

    def scores(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the probability of label 1 for each row of ``text`` and hashed metadata."""
        return _sigmoid(self.margins(_extract_features(block, self.settings))[0])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: FactorisationMachineSettings = FactorisationMachineSettings(),
) -> FactorisationMachine:
    """Fit a model on a sample, bounded by ``settings.sample``, of the documents that ``labels`` marks 0 or 1.

    Rows are reweighted to match the label distribution of the full table. See ``collect_labelled_sample``
    for how irregular labels are handled. Unless the sample contains both classes nothing can be learned,
    and every document gets the same score: low if all labels are 0, otherwise high.
    """
    return _train(
        collect_labelled_sample(
            docs, labels, label, settings.sample, _hash_metadata_columns(docs, settings)
        ),
        settings,
    )


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score each document's full text in one pass, without a shuffle. Returns ``doc_id`` and a ``score`` from 0 to 1.

    Each input row produces one output row, including duplicate rows and null ids; extra columns that are
    not metadata are ignored. A null text is treated as empty and scored on its statistics and metadata
    alone: according to the labels of similar texts, or low if the sample had none. The model is broadcast;
    its settings bound its size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
    ]
    input_df = docs.select(*columns, *_hash_metadata_columns(docs, model.settings))
    return map_blocks(
        input_df,
        lambda block: {"score": broadcast_model.value.scores(block)},
        "doc_id long, score double",
    )


def _hash_metadata_columns(
    docs: DataFrame, settings: FactorisationMachineSettings
) -> list[Column]:
    columns = []
    for index, name in enumerate(settings.metadata):
        value = F.col(quoted(name))
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log1p(F.abs(value.cast("double"))))
        columns.append(
            F.xxhash64(F.lit(name), value.cast("string")).alias(f"metadata_{index}")
        )
    return columns


def _extract_features(
    block: pa.RecordBatch, settings: FactorisationMachineSettings
) -> CsrMatrix:
    """Build one feature row per document: relative word frequencies, plus one-hot statistic bins and metadata."""
    words = TokenizedTexts.of(block["text"])
    doc_word_ids = factorize_pairs(words.owners, words.ids)
    first_indices = first_occurrence_indices(doc_word_ids)
    doc_indices = words.owners[first_indices]

    bins = _bin_text_statistics(
        block["text"], words, np.bincount(doc_indices, minlength=len(block))
    )
    one_hot_columns = [
        (1 << settings.bucket_bits) + index * _BINS + values
        for index, values in enumerate(bins)
    ]
    hashes = [
        block[f"metadata_{index}"].to_numpy().view(np.uint64)
        for index in range(len(settings.metadata))
    ]
    shift = np.uint64(64 - settings.bucket_bits)
    one_hot_columns += [values >> shift for values in hashes]
    return CsrMatrix.of_entries(
        len(block),
        rows=np.append(
            doc_indices, np.tile(np.arange(len(block)), len(one_hot_columns))
        ),
        columns=np.concatenate(
            [words.hashes[words.ids[first_indices]] >> shift, *one_hot_columns]
        ).astype(np.int32),
        values=np.append(
            np.bincount(doc_word_ids) / words.counts[doc_indices],
            np.ones(len(block) * len(one_hot_columns)),
        ),
    )


def _bin_text_statistics(
    texts: pa.Array, words: TokenizedTexts, distinct_word_counts: np.ndarray
) -> list[np.ndarray]:
    """Bin each text's character class, distinct word and consecutive repeat fractions, mean word length and word count."""
    data, bounds = flatten_strings(texts)
    byte_counts = np.maximum(np.diff(bounds), 1)
    word_counts = np.maximum(words.counts, 1)
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    fractions = [
        np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, chars.encode())), bounds)
        )
        / byte_counts
        for chars in CHARACTER_CLASSES
    ]
    fractions += [
        distinct_word_counts / word_counts,
        sum_runs(repeats_previous, words.offsets) / word_counts,
    ]
    word_bytes = sum_runs(
        pc.binary_length(words.vocabulary).to_numpy()[words.ids], words.offsets
    )
    length_bins = [
        np.rint(4 * np.log1p(word_bytes / word_counts)),
        np.rint(np.log1p(words.counts)),
    ]
    return [
        np.rint(_NUM_FRACTION_BINS * np.sqrt(fraction)) for fraction in fractions
    ] + length_bins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins.astype(np.float64) / 2)) / 2


def _train(
    sample: pa.Table, settings: FactorisationMachineSettings
) -> FactorisationMachine:
    labels = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    num_features = (1 << settings.bucket_bits) + _STATISTICS * _BINS
    negative_weight, positive_weight = np.bincount(labels, sample_weights, 2)
    bias = np.log([(positive_weight + 0.5) / (negative_weight + 0.1)])
    factors = np.zeros((settings.factors, num_features), np.float32)
    model = FactorisationMachine(
        settings, bias, np.zeros(num_features, np.float32), factors
    )
    if not negative_weight or not positive_weight:
        return model

    features = CsrMatrix.stacked(
        [
            _extract_features(block, settings)
            for block in iter_blocks(sample.to_batches())
        ]
    )
    squared = replace(features, values=features.values**2)
    seen = np.unique(features.columns)
    factors[:, seen] = np.random.default_rng(settings.seed).normal(
        0, 0.01, (settings.factors, len(seen))
    )
    bias_optimiser = Adam(model.bias, settings.rate)
    weight_optimiser = Adam(model.weights, settings.rate)
    factor_optimiser = Adam(factors, settings.rate / 10)
    for _ in range(settings.epochs):
        margins, sums = model.margins(features)
        errors = (_sigmoid(margins) - labels) * sample_weights / sample_weights.sum()
        factor_gradients = np.array(
            [
                features.transposed_times(errors * dimension, num_features)
                for dimension in sums
            ]
        )
        factor_optimiser.step(
            factor_gradients
            + factors * (settings.l2 - squared.transposed_times(errors, num_features))
        )
        weight_optimiser.step(
            features.transposed_times(errors, num_features)
            + settings.l2 * model.weights
        )
        bias_optimiser.step(errors.sum(keepdims=True))
    _fill_unseen_bins(model, seen)
    return model


def _fill_unseen_bins(model: FactorisationMachine, seen: np.ndarray) -> None:
    """Fill bins missing from ``seen`` with the nearest seen bin's parameters, minus the novelty penalty on the weight."""
    for bins in np.arange(1 << model.settings.bucket_bits, len(model.weights)).reshape(
        _STATISTICS, _BINS
    ):
        seen_bins = np.intersect1d(bins, seen)
        nearest = seen_bins[np.abs(bins[:, None] - seen_bins).argmin(axis=1)]
        model.weights[bins] = model.weights[
            nearest
        ] - model.settings.novelty_penalty * np.abs(bins - nearest)
        model.factors[:, bins] = model.factors[:, nearest]

"""Tests for the toxicity and quality models: held-out accuracy, model properties, and edge-case rows and labels."""

import math
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from standin.llm import jobs, toxicity
from standin.llm.quality_model import (
    CHARACTER_CLASSES,
    FactorisationMachine,
    FactorisationMachineSettings,
    fit_quality,
    score_quality,
)
from standin.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from standin.llm.training import SampleLimits, CsrMatrix, collect_labelled_sample
from standin.session import create_local_df
from tests.llm.corpus import (
    assert_rows,
    frame,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)

# Mild insults, inserted into synthetic text to create toxic examples.
INSULTS = ["blockhead", "nincompoop", "scoundrel", "numbskull"]
MODELS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, mark int")


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join([random_text(n, 60), *rng.sample(INSULTS, 2 * (n % 4 == 0))]))
        for n in range(400)
    ]
    return fit_toxicity(
        frame(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
        "mark",
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def toxicity_by_hand(model, text):
    """Compute the reference toxicity score: hash each subword, average the embeddings and apply softmax."""
    hash_base, hashes = 0x9E3779B97F4A7C15, []
    for word in split_words(text):
        code_points = [
            ord(char.lower()[0]) for char in f"<{word.strip(string.punctuation)}>"
        ]
        ngrams = [
            code_points[start : start + n][::-1]
            for n in range(3, 8)
            for start in range(len(code_points) - n + 1)
        ]
        for subword in (code_points, *ngrams):
            hashes.append(
                sum(
                    code_point * pow(hash_base, i, 2**64)
                    for i, code_point in enumerate(subword, 1)
                )
                % 2**64
            )
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings.T))
    total = sum(
        (
            embeddings.get(value >> 64 - model.settings.bucket_bits, 0)
            for value in hashes
        ),
        np.zeros(8),
    )
    clean_logit, toxic_logit = (
        model.output @ total / max(len(hashes), 1) + model.bias[:, 0]
    )
    return (1 + math.tanh((toxic_logit - clean_logit) / 2)) / 2


def quality_by_hand(model, text):
    """Compute the reference quality score: build each feature and explicitly sum all pairwise interactions."""
    words = split_words(text)
    num_bytes = max(len((text or "").encode()), 1)
    bits = model.settings.bucket_bits
    num_words = max(len(words), 1)
    features = Counter()
    for word in words:
        features[xxhash.xxh3_64_intdigest(word.encode()) >> 64 - bits] += 1 / num_words
    ratios = [
        sum(map((text or "").count, char_class)) / num_bytes
        for char_class in CHARACTER_CLASSES
    ]
    ratios += [
        len(set(words)) / num_words,
        sum(a == b for a, b in zip(words, words[1:])) / num_words,
    ]
    bins = [12 * math.sqrt(ratio) for ratio in ratios]
    bins += [
        4 * math.log1p(len("".join(words).encode()) / num_words),
        math.log1p(len(words)),
    ]
    features.update(2**bits + 96 * i + round(value) for i, value in enumerate(bins))
    margin = model.bias[0] + sum(model.weights[a] * x for a, x in features.items())
    for (a, x), (b, y) in combinations(features.items(), 2):
        margin += model.factors[:, a] @ model.factors[:, b] * x * y
    return (1 + math.tanh(margin / 2)) / 2


def assert_scores(spark, score_fn, model, reference_fn, texts):
    actual = (
        score_fn(frame(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [reference_fn(model, text) for text in texts], rel=1e-3
    )


@pytest.fixture(scope="module")
def shouting_model(spark):
    rows = [
        (
            n,
            (
                random_text(n, 20 + n)
                if n % 5
                else random_text(n, 20 + n).upper().replace(" ", "!! ")
            ),
        )
        for n in range(200)
    ]
    return fit_quality(
        frame(spark, rows),
        make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(200)]),
        "mark",
    )


def test_toxicity_scores_match_reference(spark, insult_model):
    texts = [text for _, text in edge_case_rows(300)] + [
        f"{random_text(n, 40 * n)} (Scoundrel!) ?!" for n in range(12)
    ]
    long_word = (random_text(1, 150).replace(" ", "") + "numbskull") * 50
    assert_scores(
        spark,
        score_toxicity,
        insult_model,
        toxicity_by_hand,
        [*texts, f"a {long_word} b"],
    )


def test_toxicity_scores_are_independent_of_chunk_size(insult_model, monkeypatch):
    texts = pa.array([f"{random_text(n, 30 * n)} nincompoop" for n in range(12)])
    expected = insult_model.scores(texts)
    monkeypatch.setattr(toxicity, "SLAB_CHARACTERS", 11)
    assert insult_model.scores(texts) == pytest.approx(expected, rel=1e-5)


def test_scores_8mb_word_without_truncation_in_bounded_memory(insult_model):
    word = random.Random(1).randbytes(2**22).hex()
    tracemalloc.start()
    [score] = insult_model.scores(pa.array([word + "numbskull" * 200_000]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert score > 0.5 and peak_bytes < 160 * 2**20


def test_quality_scores_match_pairwise_reference(spark, shouting_model):
    mixed_texts = [
        f"{random_text(n, 40)} {random_text(n, 7 * n).upper().replace(' ', '!! ')}"
        for n in range(9)
    ]
    texts = [text for _, text in edge_case_rows(300)] + mixed_texts + ["a a a 12|3\n#"]
    assert_scores(spark, score_quality, shouting_model, quality_by_hand, texts)


def test_out_of_distribution_texts_get_low_quality_scores(shouting_model):
    texts = [
        random_text("new"),
        "",
        "x",
        "a" * 30_000,
        "1 2 3 4 5 6 7 8 9 " * 20,
        "word " * 300,
    ]
    assert (
        shouting_model.scores(pa.record_batch({"text": texts})) >= 0.5
    ).tolist() == [True] + [False] * 5


def test_unseen_misspellings_score_as_toxic(insult_model):
    clean_texts = [random_text(f"new {n}", 60) for n in range(20)]
    assert insult_model.scores(pa.array(clean_texts)).max() < 0.5
    assert (
        insult_model.scores(
            pa.array(
                [f"{text} Blockheadd! nincomp00p sc0undrel" for text in clean_texts]
            )
        ).min()
        > 0.5
    )


def test_false_positive_labels_do_not_inflate_clean_text_scores(spark):
    rows = [
        (n, " ".join([random_text(n, 60), *INSULTS[n % 20 :][:1]])) for n in range(400)
    ]
    labels = [(n, int(n % 20 < len(INSULTS) or n % 40 == 9)) for n in range(400)]
    model = fit_toxicity(frame(spark, rows), make_labels_df(spark, labels), "mark")
    clean_texts = [random_text(f"new {n}", 60) for n in range(200)]
    assert model.scores(pa.array(clean_texts)).mean() < 0.01
    assert (
        model.scores(pa.array([f"{text} numbskull" for text in clean_texts])).min()
        > 0.5
    )


def test_drops_toxic_rows_even_if_only_suffix_is_toxic(spark, insult_model):
    toxic_rows = [
        (7, "you scoundrel"),
        (None, f"{random_text(1, 20_000)} {'numbskull ' * 700}"),
    ]
    assert_rows(
        drop_toxic(frame(spark, edge_case_rows() + toxic_rows), insult_model),
        frame(spark, edge_case_rows()).collect(),
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(
        FactorisationMachineSettings(),
        np.array([0.3]),
        rng.normal(size=9),
        rng.normal(size=(4, 9)),
    )
    x = rng.normal(size=9)
    pairwise_sum = sum(
        model.factors[:, a] @ model.factors[:, b] * x[a] * x[b]
        for a, b in combinations(range(9), 2)
    )
    margins, _ = model.margins(CsrMatrix(np.array([0, 9, 9]), np.arange(9), x))
    assert margins == pytest.approx([0.3 + model.weights @ x + pairwise_sum, 0.3])


def test_factorisation_machine_learns_xor_interaction(spark):
    rows = [
        (
            n,
            random_text(n, 40).upper() if n % 2 else random_text(n, 40),
            "ab"[n // 2 % 2],
        )
        for n in range(600)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, kind string")
    labels = make_labels_df(spark, [(n, (n + n // 2) % 2) for n in range(600)])
    model = fit_quality(
        docs,
        labels.where("doc_id < 400"),
        "mark",
        FactorisationMachineSettings(metadata=("kind",)),
    )
    held_out_df = (
        score_quality(docs, model).join(labels, "doc_id").where("doc_id >= 400")
    )
    assert held_out_df.where("int(score >= 0.5) = mark").count() >= 195


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_scores_all_edge_case_rows(spark, fit, score):
    docs = frame(spark, edge_case_rows())
    model = fit(
        docs,
        make_labels_df(
            spark, [(1, 0), (2, 1), (5, 0), (6, 0), (7, 1), (8, None), (None, 1)]
        ),
        "mark",
    )
    scores = score(docs, model).select("doc_id", F.col("score").between(0, 1))
    assert_rows(scores, [(doc_id, True) for doc_id, _ in edge_case_rows()])
    assert score(frame(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("fit", "score", "without_labels"), [(*MODELS[0], False), (*MODELS[1], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, fit, score, without_labels
):
    docs = frame(spark, edge_case_rows(100))
    for labels, is_positive in (
        ([], without_labels),
        ([(4, 0)], False),
        ([(4, 1)], True),
    ):
        scores = (
            score(docs, fit(docs, make_labels_df(spark, labels), "mark"))
            .select("score")
            .distinct()
        )
        assert [row.score >= 0.5 for row in scores.collect()] == [is_positive]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, random_text(n, 30 if n % 10 else 300)) for n in range(300)] * 2
    labels = make_labels_df(
        spark,
        [(n, 0) for n in range(400)]
        + [(n, 1) for n in range(0, 400, 10)]
        + [(1, 7), (2, None)],
    )
    first, second = (
        collect_labelled_sample(
            frame(spark, rows, n), labels, "mark", SampleLimits(40, 20_000)
        )
        for n in (1, 5)
    )
    assert first == second
    by_label = (
        first.to_pandas()
        .assign(size=[len(text.encode()) for text in first["text"].to_pylist()])
        .groupby("label")
    )
    assert by_label.size()[0] == 20 and 8000 < by_label["size"].sum()[1] <= 10_000
    assert by_label["weight"].sum().tolist() == pytest.approx([270, 30])


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 3, 1)],
)
def test_jobs_are_accurate_on_held_out_fold_without_label_leakage(
    spark, data_dir, tmp_path, job, label, folds, fold
):
    scores = job(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scores
    )
    true_labels = dict(read_parquet_rows(data_dir, "labels", ("doc_id", label)))
    for label_value in (0, 1):
        held_out_rows = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label_value
        ]
        assert np.mean([row.predicted == label_value for row in held_out_rows]) >= 0.9

    flipped_label = F.expr(
        f"IF(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    jobs.read_table(spark, data_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_table(spark, data_dir).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(job(spark, str(tmp_path)), scores)

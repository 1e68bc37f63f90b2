"""Tests for the filtered containment join against a brute-force comparison of every block with every template."""

import random
import re
from functools import lru_cache

import pytest

from standin.llm import jobs
from standin.llm.licenses import (
    BASE_PHRASES,
    block_stride,
    load_builtin_templates,
    scan_licenses,
)
from tests.llm.corpus import (
    assert_rows,
    frame,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@lru_cache
def runs_of(words, width):
    return list(zip(*(words[start:] for start in range(width))))


def reference_scan(doc_id, text, templates, min_percent=80):
    words, matches = split_words(text), set()
    for label, template in (
        (label, split_words(passage))
        for label, passages in templates.items()
        for passage in passages
    ):
        width = len(template) if len(template) <= 6 else 3
        template_ngrams = set(runs_of(tuple(template), width))
        stride = block_stride(len(template) - width + 1)
        doc_ngrams = runs_of(tuple(words), width)
        for start in range(0, len(doc_ngrams), stride):
            overlap = len(
                template_ngrams.intersection(doc_ngrams[start : start + 2 * stride])
            )
            if 100 * overlap >= min_percent * len(template_ngrams):
                matches.add(
                    (
                        start,
                        min(start + 2 * stride + 5, len(words)),
                        label,
                        overlap / len(template_ngrams),
                    )
                )

    phrases = [(split_words(phrase), label) for phrase, label in BASE_PHRASES.items()]
    base_matches = [
        (n, label)
        for phrase, label in phrases
        for n in range(len(words))
        if words[n : n + len(phrase)] == phrase
    ]
    starts = [start for start, _ in base_matches]
    labels = {label for _, label in base_matches}
    return (
        *(
            doc_id,
            len(words),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {label for _, _, label, _ in matches})),
        max((containment for *_, containment in matches), default=0.0),
        [
            dict(zip(("start_word", "end_word", "label", "containment"), match))
            for match in sorted(matches)
        ],
    )


def test_handles_edge_case_rows_and_phrases_at_text_boundaries(spark):
    texts = [
        "the MIT",
        "license of",
        "MIT-License, mit\nlicense; Apache  LICENSE",
        "admit license",
        "mit licenseé",
    ]
    rows = edge_case_rows() + list(
        enumerate([*texts, f"{random_text(1, 30_000)} GNU General Public License"], 10)
    )
    expected = [reference_scan(*row, load_builtin_templates()) for row in rows]
    assert_rows(scan_licenses(frame(spark, rows, 1)), expected)
    assert scan_licenses(frame(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def make_text(n_words):
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=n_words))

    templates = {
        f"kind{count}": [make_text(count), make_text(count + 1)]
        for count in (2, 4, 7, 15, 40)
    }
    rows = [(n, make_text(rng.randrange(150))) for n in range(80)]
    expected = [reference_scan(*row, templates, percent) for row in rows]
    assert_rows(scan_licenses(frame(spark, rows), templates, percent), expected)


def test_detects_edited_clause_at_any_offset_without_license_name(spark):
    clause = (
        load_builtin_templates()["bsd"][-1]
        .replace("binary", "compiled")
        .replace(", ", ",\n# ")
    )
    rows = [
        (offset, f"{random_text(offset, offset)} {clause} {random_text(1)}")
        for offset in range(70)
    ]
    assert_rows(
        scan_licenses(frame(spark, rows)).select("base_labels", "labels").distinct(),
        [("", "bsd")],
    )


def test_license_names_require_exact_match_and_single_paragraphs_match(spark):
    expected_labels = {
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "The general public must renew a public license for fishing": "",
        load_builtin_templates()["mit"][2].rpartition("\n")[2]: "mit",
    }
    result_df = scan_licenses(frame(spark, list(enumerate(expected_labels)))).select(
        "doc_id", "labels"
    )
    assert_rows(result_df, enumerate(expected_labels.values()))


def test_detects_edited_full_licenses_without_license_names(spark):
    labels = ["apache", "bsd", "gpl", "isc", "mit", "unlicense", "zlib"]
    rows = []
    for doc_id, label in enumerate(labels):
        words = re.sub(
            "Apache|General", "Ordinary", max(load_builtin_templates()[label], key=len)
        ).split()
        edited_words = (
            "otherwise" if i % 40 == 15 or "://" in word else word
            for i, word in enumerate(words)
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 500)} {' # '.join(edited_words)} {random_text(label)}",
            )
        )
    result_df = scan_licenses(frame(spark, rows), min_percent=75).selectExpr(
        "doc_id", "base_labels", "labels", "score < 1"
    )
    assert_rows(
        result_df, [(doc_id, "", label, True) for doc_id, label in enumerate(labels)]
    )


def test_rejects_single_word_templates(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(frame(spark, []), {"short": ["word"]})


def test_job_matches_reference_on_sample_data(spark, data_dir):
    templates = load_builtin_templates()
    expected = [
        reference_scan(*row, templates)[:-1] for row in read_parquet_rows(data_dir)
    ]
    assert_rows(jobs.license_labels(spark, data_dir), expected)

"""Tests for word statistics against a pure-Python reference, and for compression bands on known text types."""

import base64
import random
import re
from collections import Counter

import pytest
import zstandard

from standin.llm import jobs
from standin.llm.compression import CompressionBand, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    assert_rows,
    frame,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def is_kept(text, rules=QualityRules()):
    def is_within_band(data):
        band = [band for band in rules.bands if band.min_bytes <= len(data)][-1]
        compressed = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        ).compress(data)
        return band.low <= len(compressed) / len(data) <= band.high

    data = (text or "").encode()
    chunks = [
        data[start : start + rules.chunk_bytes]
        for start in range(0, len(data), rules.chunk_bytes)
    ]
    outlier_bytes = sum(len(chunk) for chunk in chunks if not is_within_band(chunk))
    return (
        not counted(None, text)[-1]
        and is_within_band(data)
        and outlier_bytes <= rules.max_odd_chunk_share * len(data)
    )


def random_base64(size):
    """Return `size` seeded random bytes encoded as line-wrapped base64."""
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_word_statistics_match_reference_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "é",
        "#",
        "<a>",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        " ",
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for n in range(10, 400)
    ]
    assert_rows(
        apply_quality_rules(frame(spark, rows)).select(*BASE_COLUMNS),
        [counted(*row) for row in rows],
    )


def test_each_rule_reports_its_reason_and_boundary_values_pass(spark):
    repetitive_text = " ".join(f"{'-' * 30}{number}" for number in range(120))
    repeated_span = " ".join(f"w{n}" for n in range(15))
    unique_span = random_text("rest", 30)
    cases = [
        (random_text(1, 50), None),
        (random_text(2, 20_000), None),
        (f"{repeated_span} {unique_span} {repeated_span}", None),
        (random_text(1, 49), "too_few_words"),
        (None, "too_few_words"),
        ("buy it now " * 40, "repeated_words"),
        (repetitive_text, "repetitive"),
        (random_base64(9000), "incompressible"),
        (f"{random_text(3, 900)} {repetitive_text}", "repetitive_chunks"),
        (f"{random_text(4, 900)} {random_base64(4500)}", "incompressible_chunks"),
    ]
    rules = QualityRules(
        bands=(
            CompressionBand(0, 0, 2),
            CompressionBand(1024, 0.27, 0.72),
            CompressionBand(4096, 0.2, 0.68),
        )
    )
    result_df = apply_quality_rules(
        frame(spark, [(n, text) for n, (text, _) in enumerate(cases)]), rules
    )
    expected = [(n, reason is None, reason) for n, (_, reason) in enumerate(cases)]
    assert_rows(result_df.select("doc_id", "kept", "reason"), expected)


def test_compression_ratio_covers_full_text_and_band_depends_on_length(spark):
    short_text = random_text(1, 60)
    long_text = random_text(2, 3000)
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    ratios = [
        len(compress(text.encode())) / len(text.encode())
        for text in (short_text, long_text)
    ]
    rules = QualityRules(
        bands=(CompressionBand(0, 0, 1), CompressionBand(5000, 0.9, 1))
    )
    result_df = apply_quality_rules(
        frame(spark, [(1, short_text), (2, long_text), (3, "")]), rules
    )
    expected = [(1, ratios[0], True), (2, ratios[1], False), (3, None, False)]
    assert_rows(result_df.select("doc_id", "compression_ratio", "kept"), expected)


def test_kept_flag_matches_reference_across_noise_levels(spark):
    repetitive_texts = [
        " ".join(f"{'-' * 30}{number}" for number in range(count))
        for count in range(0, 300, 20)
    ]
    noise_texts = repetitive_texts + [
        random_base64(size) for size in range(1, 9000, 600)
    ]
    texts = [
        f"{random_text(n_words, n_words)} {noise}"
        for n_words in (0, 60, 400, 1500)
        for noise in noise_texts
    ]
    texts += [random_text("several megabytes", 600_000), random_base64(3_000_000)]
    result_df = apply_quality_rules(frame(spark, list(enumerate(texts))))
    assert_rows(result_df.select("doc_id", "kept"), enumerate(map(is_kept, texts)))
    assert (
        min(
            result_df.filter(condition).count()
            for condition in ("kept", "NOT kept AND NOT base_failed")
        )
        > 20
    )


def test_handles_empty_input_and_rejects_invalid_bands(spark):
    assert apply_quality_rules(frame(spark, [])).count() == 0
    with pytest.raises(ValueError, match="bands"):
        QualityRules(bands=(CompressionBand(10, 0, 1),))


def test_job_keeps_high_quality_sample_documents(spark, data_dir):
    result_df = jobs.quality_verdicts(spark, data_dir)
    assert_rows(
        result_df.select(*BASE_COLUMNS),
        [counted(*row) for row in read_parquet_rows(data_dir)],
    )
    high_quality_df = result_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).filter("quality = 1 AND NOT base_failed")
    assert high_quality_df.filter("NOT kept").count() == 0

"""Each operator reaches the end of a text of several megabytes. The texts and the secret are made up for the tests."""

import pytest

from standin.llm import jobs
from standin.llm.licenses import scan_licenses
from standin.llm.mixing import MixRecipe, plan_mix
from standin.llm.near_duplicates import near_duplicate_groups
from standin.llm.quality_model import fit_quality, score_quality
from standin.llm.repeats import remove_repeats
from standin.llm.secret_scans import find_secrets
from standin.session import create_local_df
from tests.llm.corpus import assert_rows, frame, random_text

WORD_COUNT = 400_000
LONG_TEXT = " ".join(f"w{number}" for number in range(WORD_COUNT))
TEXT_SUFFIX = "MIT License password = madeup123"


@pytest.fixture(scope="module")
def docs(spark):
    """Return two documents: the long text, and a copy with `TEXT_SUFFIX` appended."""
    return frame(
        spark, [(1, LONG_TEXT), (2, f"{LONG_TEXT} {TEXT_SUFFIX}")], partitions=2
    ).checkpoint()


def test_near_duplicate_detection(docs):
    assert_rows(
        near_duplicate_groups(docs), [(1, WORD_COUNT - 4, 1), (2, WORD_COUNT + 1, 1)]
    )


def test_repeat_removal(docs):
    assert_rows(
        remove_repeats(docs).select("doc_id", "n_removed"),
        [(1, 0), (2, len(LONG_TEXT))],
    )


def test_license_and_secret_scans(docs):
    assert_rows(
        scan_licenses(docs).select("doc_id", "first_word", "labels"),
        [(1, None, ""), (2, WORD_COUNT, "mit")],
    )
    assert_rows(
        find_secrets(docs).select("doc_id", "secrets.end"),
        [(1, []), (2, [len(LONG_TEXT) + 1 + len(TEXT_SUFFIX)])],
    )


def test_packing_and_mixing(spark, docs):
    packing_df = jobs.build_packing_plan(frame(spark, [(1, " a" * 1_500_000)]))
    assert_rows(packing_df.selectExpr("sum(length)", "count(*)"), [(1_500_001, 733)])
    sizes_df = plan_mix(
        docs.selectExpr("doc_id", "text", "'s' AS source"), MixRecipe()
    ).select("doc_id", "size")
    assert_rows(sizes_df, [(1, WORD_COUNT), (2, WORD_COUNT + 5)])


def test_quality_scoring(spark):
    train_rows = [
        (n, random_text(n) + " BUY!!" * (n % 2 * 200)) for n in range(100)
    ] + [(100, random_text(100, WORD_COUNT))]
    labels = create_local_df(
        spark, [(n, 1 - n % 2) for n, _ in train_rows], "doc_id long, quality int"
    )
    test_rows = [
        (1, random_text("new", 300_000)),
        (2, random_text("new", 300_000) + " BUY!!" * WORD_COUNT),
    ]
    scores = score_quality(
        frame(spark, test_rows), fit_quality(frame(spark, train_rows), labels)
    )
    assert_rows(scores.selectExpr("doc_id", "score >= 0.5"), [(1, True), (2, False)])

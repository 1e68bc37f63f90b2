"""Tests for joint histograms computed by matrix products against per-term counts. The corpora are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from standin.llm import divergence, jobs
from standin.llm.divergence import (
    AuditSettings,
    CorpusTermCounts,
    audit_sources,
    compute_joint_histograms,
)
from standin.session import create_local_df
from tests.llm.corpus import CLASHING_NAMES, assert_rows, edge_case_rows, random_text
from tests.support import assert_matches_sql, open_extracts, get_physical_plan

SETTINGS = AuditSettings(min_documents=3, top_terms=7)


def frame(spark, rows, partitions=3):
    docs = create_local_df(
        spark, rows, "lang string, source string, text string"
    ).repartition(partitions)
    return docs.withColumns(
        dict.fromkeys([*CLASHING_NAMES, "term", "uses", "value"], F.lit("mine"))
    )


def reference_term_counts(rows, settings):
    """Return the vocabulary per language (filtered by document frequency) and all term counts per language and source."""
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        doc_freqs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    vocabularies = {
        lang: [t for t, n in freqs.items() if n >= settings.min_documents]
        for lang, freqs in doc_freqs.items()
    }
    return vocabularies, counts


def reference_audit(rows, settings):
    def compute_shares(term_counts, terms):
        total = sum(term_counts[term] + settings.smoothing for term in terms)
        return {
            term: 1 + settings.scale * (term_counts[term] + settings.smoothing) // total
            for term in terms
        }

    def rank_by_value(values, limit=None):
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))[
            :limit
        ]
        return [(item, values[item], rank) for rank, item in enumerate(sorted_items, 1)]

    vocabularies, counts = reference_term_counts(rows, settings)
    for lang, terms in vocabularies.items():
        baseline = compute_shares(sum(counts[lang].values(), Counter()), terms)
        shares_by_source = {
            source: compute_shares(term_counts, terms)
            for source, term_counts in counts[lang].items()
        }
        for source, p in shares_by_source.items():
            distances = {
                name: sum(abs(p[t] - q[t]) for t in terms)
                for name, q in shares_by_source.items()
                if name != source
            }
            excess = {
                t: p[t] - baseline[t]
                for t in terms
                if counts[lang][source][t] and p[t] > baseline[t]
            }
            yield from (
                (lang, source, "pair", *row) for row in rank_by_value(distances)
            )
            yield from (
                (lang, source, "term", *row)
                for row in rank_by_value(excess, settings.top_terms)
            )


def mixed_rows():
    """Return rows with source skew, two identical sources that tie, sources and languages without terms, and edge cases."""
    rng = random.Random(3)
    sources = rng.choices([f"s{n}" for n in range(9)], [10, *[1] * 8], k=150)
    rows = [
        (rng.choice(["en", "fr"]), source, random_text(n, 60).title())
        for n, source in enumerate(sources)
    ]
    rows += [("en", tied_source, "Ka1ka_LO ￿ 😀 É") for tied_source in ("￿", "😀")] * 2
    rows += [
        ("en", "silent", "12 + 3"),
        ("rare", "a", "once"),
        ("rare", "b", None),
        ("alone", "a", "x"),
    ]
    return rows + [
        (lang, source, text)
        for lang, source in ((None, None), ("", ""))
        for _, text in edge_case_rows(4000)
    ]


@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 30), st.just(4)), elements=st.integers(0, 5)
    ),
    st.integers(1, 30),
)
def test_joint_histograms_match_direct_counts(counts, max_columns):
    actual = Counter(
        {(left, right, 0, 0): len(counts) for left, right in [(0, 1), (0, 3), (1, 3)]}
    )
    for block in compute_joint_histograms(
        counts, np.array([1, 1, 0, 0], bool), np.array([0, 1, 0, 1], bool), max_columns
    ):
        for *cell, num_terms in block.T.tolist():
            actual[tuple(cell)] += num_terms
    assert actual == Counter(
        (a, b, row[a], row[b])
        for row in counts.tolist()
        for a, b in [(0, 1), (0, 3), (1, 3)]
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"TILE_SOURCES": 5, "BLOCK_TERMS": 40, "PRODUCT_COLUMNS": 30, "TALLY_ROWS": 1},
    ],
)
def test_audit_matches_reference_for_any_block_size(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(divergence, name, limit)
    audit_df = audit_sources(frame(spark, mixed_rows(), len(limits) + 1), SETTINGS)
    assert_rows(audit_df, reference_audit(mixed_rows(), SETTINGS))
    assert "WindowGroupLimit" in get_physical_plan(audit_df) and not re.search(
        "Cartesian|NestedLoop", get_physical_plan(audit_df)
    )


def test_joint_tables_count_terms_per_frequency_pair(spark):
    vocabularies, counts = reference_term_counts(mixed_rows(), SETTINGS)
    cells = Counter(
        (lang, left, right, counts[lang][left][term], counts[lang][right][term])
        for lang, terms in vocabularies.items()
        for left, right in combinations(sorted(counts[lang]), 2)
        for term in terms
    )
    tables_df = CorpusTermCounts.of(frame(spark, mixed_rows()), SETTINGS).joint_tables()
    assert_rows(tables_df, [(*cell, num_terms) for cell, num_terms in cells.items()])


def test_long_texts_and_terms_are_not_truncated(spark):
    rows = [
        ("en", "a", f"{'ab cd ' * 700_000}{'x' * 3_000_000} end"),
        ("en", "b", "end ab"),
    ]
    settings = AuditSettings(min_documents=1)
    assert_rows(
        audit_sources(frame(spark, rows), settings), reference_audit(rows, settings)
    )


def test_shares_are_exact_when_products_exceed_int64(spark):
    counts = [0, 9_223_372_030, 9_223_372_032, 10**14 + 7]
    counts_df = create_local_df(
        spark,
        [(n, 3 * 10**14 + 1, 11) for n in counts],
        "uses long, total long, vocabulary long",
    )
    shares_df = counts_df.selectExpr(AuditSettings().share("uses", "total"))
    assert_rows(
        shares_df, [(1 + 10**9 * (n + 5) // (3 * 10**14 + 56),) for n in counts]
    )


def test_handles_empty_input_and_null_texts(spark):
    assert audit_sources(frame(spark, [])).count() == 0
    nulls_df = frame(spark, [(None, None, None), (None, "b", None)])
    assert_rows(
        audit_sources(nulls_df),
        [("", "", "pair", "b", 0, 1), ("", "b", "pair", "", 0, 1)],
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.source_divergences(spark, data_dir),
        open_extracts(data_dir),
        jobs.SOURCE_DIVERGENCES_SQL,
    )

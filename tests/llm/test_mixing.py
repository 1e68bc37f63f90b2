"""Tests for hash-threshold sampling against a reference that sorts each source's documents. The corpora are synthetic."""

import random
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from standin.llm import jobs, mixing
from standin.llm.mixing import MixRecipe, mix_sources, plan_mix
from standin.operators import joins
from standin.session import create_local_df
from tests.llm.corpus import (
    CLASHING_NAMES,
    assert_rows,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of

RECIPE = MixRecipe((3, 1, 2))


def frame(spark, rows, partitions=3):
    docs = create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(partitions)
    return docs.withColumns(
        dict.fromkeys([*CLASHING_NAMES, "key", "CUT", "threshold"], F.lit("mine"))
    )


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_draw(doc_id, text, seed):
    digest = 42
    packed_ints = [
        struct.pack("<q", value) for value in (seed, doc_id) if value is not None
    ]
    for part in [*packed_ints, (text or "").encode()]:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest >> 64 - mixing.DRAW_BITS


def reference_targets(sizes, recipe, budget):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(recipe.weights, dict):
        weights = {
            source: Fraction(str(recipe.weights.get(source, 0))) for source in sources
        }
    else:
        weights = {
            source: recipe.weights[n % len(recipe.weights)]
            for n, source in enumerate(sources)
        }
    targets, unallocated = dict.fromkeys(sources, Fraction(0)), Fraction(
        str(budget)
    ) * sum(sizes.values())
    while unallocated and (
        below_cap := [
            s
            for s in sources
            if weights[s] and targets[s] < recipe.max_repeats * sizes[s]
        ]
    ):
        proposed = {
            s: targets[s]
            + unallocated * weights[s] / sum(weights[other] for other in below_cap)
            for s in below_cap
        }
        targets |= {
            s: min(target, recipe.max_repeats * sizes[s])
            for s, target in proposed.items()
        }
        unallocated = sum(proposed[s] - targets[s] for s in below_cap)
    return targets


def reference_mix(rows, recipe, budget):
    """Return the expected (doc_id, source, size, source_size, target, copies) for each row."""
    sizes_by_draw = defaultdict(Counter)
    for doc_id, text, source in rows:
        sizes_by_draw[source][reference_draw(doc_id, text, recipe.seed)] += count_words(
            text
        )
    sizes = {source: draw_sizes.total() for source, draw_sizes in sizes_by_draw.items()}
    targets = reference_targets(sizes, recipe, budget)
    copies = {}
    for source, draw_sizes in sizes_by_draw.items():
        epochs, remainder = divmod(
            int(targets[source] + Fraction(1, 2)), sizes[source] or 1
        )
        for draw, size in sorted(draw_sizes.items()):
            copies[source, draw], remainder = (
                epochs + (2 * remainder >= size),
                remainder - size,
            )
    return [
        (
            doc_id,
            source,
            size,
            sizes[source],
            float(targets[source]),
            size and copies[source, draw],
        )
        for doc_id, text, source in rows
        for size, draw in [
            (count_words(text), reference_draw(doc_id, text, recipe.seed))
        ]
    ]


def assert_matches_reference(spark, rows, recipe, budgets, partitions=3):
    plan = plan_mix(frame(spark, rows, partitions), recipe, budgets).collect()
    for i, budget in enumerate(budgets):
        actual = [
            (*row[:4], row.targets[i], row.size and row.copies[i]) for row in plan
        ]
        assert_same_rows(actual, reference_mix(rows, recipe, budget))
    return plan


def skewed_rows(num_rows=3000):
    """Return skewed rows: most belong to one source, and a third have identical text."""
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "Zines", "books", "é", "😀", "￿", "", None],
        [30, 1, 2, 1, 3, 1, 1, 2],
        k=num_rows,
    )
    return [
        (n, "a copy" if n % 3 == 0 else "w " * rng.randrange(40), source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(("bucket_bits", "partitions"), [(8, 1), (4, 7)])
def test_threshold_sampling_matches_reference_and_is_monotonic_in_budget(
    spark, monkeypatch, bucket_bits, partitions
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    plan = assert_matches_reference(
        spark, skewed_rows(), RECIPE, [0, 0.2, 1.5, 3], partitions
    )
    assert all(
        row.copies == sorted(row.copies) and (row.copies[0], row.copies[-1]) == (0, 2)
        for row in plan
    )


def test_handles_edge_case_rows_and_named_weights_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [
        (*row, source) for source in ("a", None, "unlisted") for row in edge_case_rows()
    ] + [(1, None, "wordless")]
    recipe = MixRecipe(
        {"a": 0.7, None: 0.1, "wordless": 5, "absent": 1}, max_repeats=3, seed=-9
    )
    assert_matches_reference(spark, rows, recipe, [1.25])


def test_mix_replicates_rows_without_sort_shuffle_or_python_udf(spark):
    rows = [row for row in skewed_rows(400) if count_words(row[1])]
    docs = frame(spark, rows).checkpoint()
    mixed_df = mix_sources(docs, RECIPE, 1.5)
    copies = {row[0]: row[-1] for row in reference_mix(rows, RECIPE, 1.5)}
    assert_rows(
        mixed_df,
        [
            (*row, epoch)
            for row in docs.collect()
            for epoch in range(copies[row.doc_id])
        ],
    )
    assert not re.search(
        "Sort|hashpartitioning|Python|Arrow", get_physical_plan(mixed_df)
    )


def test_supports_precomputed_size_column(spark):
    counts_df = create_local_df(
        spark, [(1, 10), (2, None), (3, -4)], "doc_id long, n int"
    )
    docs = counts_df.selectExpr("*", "'' AS text", "'s' AS source")
    plan = plan_mix(docs, MixRecipe(size_column="n"), [2]).select(
        "doc_id", "size", "targets", "copies"
    )
    assert_rows(plan, [(1, 10, [20.0], [2]), (2, 0, [20.0], [2]), (3, 0, [20.0], [2])])


def test_handles_empty_input_and_null_text(spark):
    assert (
        plan_mix(frame(spark, []), RECIPE).count()
        == mix_sources(frame(spark, []), RECIPE).count()
        == 0
    )
    assert_rows(
        plan_mix(frame(spark, [(None, None, None)]), RECIPE),
        [(None, None, 0, 0, [0.0], [0])],
    )


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": {"a": -1}}, {"max_repeats": 0}]
)
def test_rejects_invalid_recipes(settings):
    with pytest.raises(ValueError, match="a recipe needs"):
        MixRecipe(**settings)


def test_job_output_is_within_half_a_document_of_each_target(spark, data_dir):
    expected = reference_mix(
        read_parquet_rows(data_dir, columns=("doc_id", "text", "source")), RECIPE, 1.5
    )
    actual = rows_of(jobs.source_mix(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in actual],
        [(row[0], *row[2:5], row[2] * row[5]) for row in expected],
    )
    for source in {row[-1] for row in actual}:
        _, sizes, _, targets, sampled_sizes, pilot_sizes, _ = zip(
            *(row for row in actual if row[-1] == source)
        )
        assert abs(sum(sampled_sizes) - targets[0]) <= (max(sizes) + 1) / 2
        assert all(
            pilot_size <= sampled_size
            for pilot_size, sampled_size in zip(pilot_sizes, sampled_sizes)
        )

"""Pigeonhole matching against the full table of edit distances. The benchmark items are made up for the tests."""

import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standin.llm import decontamination, item_index, jobs
from standin.llm.decontamination import drop_contaminated, find_contamination
from standin.llm.item_index import (
    ItemIndex,
    ConcatenatedTexts,
    myers_distances,
    normalise_texts,
)
from standin.session import create_local_df
from tests.llm.corpus import (
    assert_rows,
    frame,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)

QUESTION = "Which river flows through the old town of Exampleburg?"


def plain(text):
    return re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", (text or "").lower()).strip(
        " "
    )


def reference_edit_distances(pattern, text):
    """The last row of the table in which a match may start anywhere."""
    letters = np.array(list(text), str)
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for letter in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (letters != letter))
        )
        row = np.minimum.accumulate(row - places) + places
    return row


def apply_random_edits(text, edits, chance):
    for _ in range(edits):
        place = chance.randrange(len(text))
        text = (
            text[:place]
            + chance.choice(["", "q", f"q{text[place]}"])
            + text[place + 1 :]
        )
    return text


def make_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_myers_distances_equal_the_table(pattern, text):
    masks = [
        sum(1 << place for place, own in enumerate(pattern) if own == letter)
        for letter in text
    ]
    expected = reference_edit_distances(pattern, text)[1:].tolist()
    assert list(myers_distances(masks, len(pattern))) == expected
    if len(pattern) <= 64:
        lanes = myers_distances(
            np.array(masks, np.uint64)[:, None], np.array([len(pattern)], np.uint64)
        )
        assert [lane.item() for lane in lanes] == expected


@given(st.lists(st.text("aZÉ漢 ,\n-")))
def test_texts_are_normalised_one_by_one(texts):
    assert normalise_texts(pa.array(texts, pa.string())) == list(map(plain, texts))


@pytest.mark.parametrize("percent", [0, 4, 10, 25])
def test_exactly_the_items_within_their_budget_are_found(percent):
    chance = random.Random(percent)
    items = [random_text(f"item {size}", size) for size in (4, 6, 10, 25, 50)]
    copies = [
        apply_random_edits(
            item, chance.randint(0, len(item) * percent // 70 + 1), chance
        )
        for item in items * 12
    ]
    texts = [
        f"{random_text(n, n % 3 * 10)} {copy} {random_text(-n, n % 2 * 10)}"
        for n, copy in enumerate(copies)
    ]
    texts += [items[-1][:150], items[-1][150:]]
    distances = {
        (n, number): reference_edit_distances(item, plain(text)).min()
        for n, text in enumerate(texts)
        for number, item in enumerate(items)
    }
    expected = {
        pair: least
        for pair, least in distances.items()
        if least <= len(items[pair[1]]) * percent // 100
    }
    found = sorted(
        ItemIndex(pa.array(items), percent)
        .find(ConcatenatedTexts.of(pa.array(texts)))
        .tolist(),
        reverse=True,
    )
    assert {(text, item): distance for text, item, distance in found} == expected
    assert 10 < len(expected) < len(copies)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab漢 ", max_size=45)),
    st.lists(st.text("ab漢 ", max_size=90)),
    st.integers(0, 60),
)
def test_items_of_any_length_are_found_across_slabs_and_batches(items, texts, percent):
    with mock.patch.multiple(item_index, CHARACTERS_AT_ONCE=23, HITS_AT_ONCE=200):
        found = ItemIndex(pa.array(items, pa.string()), percent).find(
            ConcatenatedTexts.of(pa.array(texts, pa.string()))
        )
    expected = [
        [n, number, least]
        for n, text in enumerate(map(plain, texts))
        for number, item in enumerate(map(plain, items))
        if item
        and (least := reference_edit_distances(item, text).min())
        <= len(item) * percent // 100
    ]
    assert sorted(found.tolist()) == expected


def test_odd_rows_and_odd_items_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 100)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, f"{QUESTION}!"),
        (None, random_text("item", 30)),
    ]
    items += [
        (3, None),
        (4, ""),
        (5, " ?! "),
        (6, "What is 17*23+5?"),
        (7, "哪条河最长？"),
        (8, "qj"),
    ]
    shouted = QUESTION.upper().replace(" ", " -\n")
    leaks = {
        (7, f"{random_text(1, 30_000)} {shouted}"): [(0, 1), (0, 2)],
        (None, QUESTION.replace("old", "new")): [(3, 1), (3, 2)],
        (9, random_text("item", 30)): [(0, None)],
        (10, "So what is 17*23+6? 请问哪条河最长？"): [(0, 7), (1, 6)],
        (11, f"{'z' * 3_000_000}QJ"): [(0, 8)],
    }
    lengths = {item: len(plain(text)) for item, text in items}
    expected = [
        (
            row[0],
            [
                {"distance": edits, "item_id": item, "length": lengths[item]}
                for edits, item in leaks.get(row, ())
            ],
        )
        for row in [*leaks, *edge_case_rows()]
    ]
    docs = frame(spark, [*leaks, *edge_case_rows()])
    assert_rows(find_contamination(docs, make_items_df(spark, items)), expected)
    assert_rows(
        drop_contaminated(docs, make_items_df(spark, items)),
        frame(spark, edge_case_rows()).collect(),
    )


def test_a_benchmark_of_many_shards_is_searched_for_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [(n, random_text(n, 20)) for n in range(30)]
    docs = (
        frame(spark, rows)
        .select("doc_id", "text")
        .mapInArrow(counted, "doc_id long, text string")
    )
    found = find_contamination(docs, make_items_df(spark, rows))
    assert rows_read.value == 30
    assert_rows(found.select("doc_id", "leaks.item_id"), [(n, [n]) for n in range(30)])


def test_no_documents_or_no_items(spark):
    assert (
        find_contamination(
            frame(spark, []), make_items_df(spark, [(1, QUESTION)])
        ).count()
        == 0
    )
    assert_rows(
        find_contamination(frame(spark, [(1, QUESTION)]), make_items_df(spark, [])),
        [(1, [])],
    )


def test_the_job_flags_the_documents_of_the_sample_that_quote_an_item(spark, data_dir):
    items = [
        plain(text)
        for _, text in read_parquet_rows(data_dir, "benchmark", ("item_id", "text"))
    ]
    counts = {
        doc_id: sum(map(plain(text).__contains__, items))
        for doc_id, text in read_parquet_rows(data_dir)
    }
    flags = jobs.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(flags, [(doc_id, count > 0, count) for doc_id, count in counts.items()])

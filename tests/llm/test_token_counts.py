"""Test token counts from the compiled transducers against the tokenizer library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from standin.llm import jobs, transducers
from standin.llm.token_counts import TokenCounter, count_tokens, resolve_tokenizer_path
from standin.llm.transducers import Transducer
from tests.llm.corpus import (
    assert_rows,
    frame,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)

FRAGMENTS = [
    *"'''stmdrvel  \n\t \x1c\x85aé漢😀1٣!=́\x00",
    "the",
    "<|endoftext|>",
    "<|",
    "  ",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(json.loads(Path(path).read_text(encoding="utf-8")))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_match_library_for_arbitrary_text(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_state_is_preserved_across_chunks_slabs_and_state_table_resets(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(transducers, "SLAB", 8192)
    monkeypatch.setattr(transducers, "MAX_STATES", 100)
    rng = random.Random(1)
    texts = [
        "a" * 20_001,
        "ab" * 5000,
        " " * 3000 + "x",
        "=" * 7777,
        "".join(rng.choices("acgt", k=9000)),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500)]
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_state_maps_compose_for_non_synchronizing_transducer():
    symbols = np.random.default_rng(1).integers(0, 3, 3000).astype(np.uint8)
    states = np.cumsum(symbols) % 5
    result = Transducer(0, lambda state, symbol: ((state + symbol) % 5,) * 2, 3).run(
        symbols
    )
    assert result.outputs.ravel()[:3000].tolist() == states.tolist()
    assert (
        result.total_before(np.arange(1, 3001)).tolist() == np.cumsum(states).tolist()
    )


def expected_counts(rows, library_count):
    counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    return [(*row, row[-1] > 1024) for row in counts]


def test_count_tokens_handles_edge_cases_and_token_limit_boundary(
    spark, path, library_count
):
    rows = [
        *edge_case_rows(),
        (10, " a" * 1024),
        (11, " a" * 1025),
        (12, random_text("longer than a block", 400_000)),
    ]
    assert_rows(
        count_tokens(frame(spark, rows), path), expected_counts(rows, library_count)
    )
    assert count_tokens(frame(spark, []), path).count() == 0


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(frame(spark, []), resolve_tokenizer_path(jobs.PACKING_TOKENIZER))


def test_token_counts_job_matches_library_on_sample_data(
    spark, data_dir, library_count
):
    assert_rows(
        jobs.token_counts(spark, data_dir),
        expected_counts(read_parquet_rows(data_dir), library_count),
    )

"""Test token pieces against the tokenizer library, and sequence packing against sequential best-fit-decreasing."""

import bisect
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from standin.llm import jobs
from standin.llm.packing import pack_pieces, assemble_sequences, min_sequences_needed
from standin.llm.token_counts import resolve_tokenizer_path
from standin.llm.token_pieces import Encoder, token_pieces
from standin.session import create_local_df
from tests.llm.corpus import (
    assert_rows,
    frame,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)


def reference_pieces(rows, name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes()


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def assert_well_packed(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * best_fit_decreasing([row.length for row in rows], capacity) + 1
    )


def make_pieces_df(spark, lengths):
    return create_local_df(spark, enumerate(lengths), "id long, length long")


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_token_pieces_handles_edge_cases_and_boundary_lengths(spark, name):
    rows = [
        *edge_case_rows(),
        *((count, " a" * count) for count in (62, 63, 64, 127)),
        (20, "e ́ 'S x<|endoftext|>"),
    ]
    assert_rows(
        token_pieces(frame(spark, rows), resolve_tokenizer_path(name), 64),
        reference_pieces(rows, name, 64),
    )


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("standin.llm.token_pieces.REMEMBERED_BYTES", 20_000)
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    rng = random.Random(1)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"''stlEΣİ  \n\v\u00a0\x1c\x85é漢1!.,)=<\u0301\u0338",
        "re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        [(_, ids, offsets)] = encoder.encode(pa.record_batch({"text": texts}))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        [random_text(1, 30_000), " " * 200_000, "", random_text(2, 30_000), "the end."],
    ],
)
def test_encoder_handles_blocks_with_and_without_words(texts):
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    blocks = encoder.encode(pa.record_batch({"text": pa.array(texts, pa.string())}))
    actual = [
        token_ids.tolist()
        for _, ids, offsets in blocks
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(100, int(random.Random(n).lognormvariate(3.3, 0.8)) + 1)
            for n in range(3000)
        ],
        [34] * 2000 + [random.Random(n).randint(1, 100) for n in range(1000)],
        [1] * 1234,
        [100] * 5,
    ],
    ids=["long tail", "one hot length", "all tiny", "all full"],
)
def test_packing_is_contiguous_and_as_efficient_as_sequential_best_fit(spark, lengths):
    pieces_df = make_pieces_df(spark, lengths).withColumns(
        dict.fromkeys(["piece_key", "offset", "size"], F.lit("mine"))
    )
    rows = pack_pieces(pieces_df, 100).collect()
    assert sorted((row.id, row.length) for row in rows) == list(enumerate(lengths))
    assert {(row.piece_key, row.size) for row in rows} == {("mine", "mine")}
    assert_well_packed(rows, 100)


@pytest.mark.parametrize(
    ("shortest", "longest"), [(600, 1100), (500, 1000), (200, 400), (300, 700)]
)
def test_medium_length_pieces_are_packed_efficiently(spark, shortest, longest):
    lengths = random.Random(1).choices(range(shortest, longest + 1), k=5000)
    rows = pack_pieces(make_pieces_df(spark, lengths), 2048).collect()
    assert_well_packed(rows, 2048)
    assert len(rows) == 5000 and len(
        {row.sequence_id for row in rows}
    ) <= 1.005 * best_fit_decreasing(lengths, 2048)


def test_min_sequences_needed_does_not_overallocate():
    def min_sequences(lengths, gaps=()):
        return min_sequences_needed(
            *(
                np.bincount(np.array(sizes, int), minlength=101)
                for sizes in (lengths, gaps)
            )
        )

    assert [
        min_sequences([51] * 3),
        min_sequences([34] * 5),
        min_sequences([50, 30, 20]),
        min_sequences([60, 41]),
    ] == [3, 3, 1, 2]
    assert [
        min_sequences([40, 40], [80]),
        min_sequences([40, 40], [79]),
        min_sequences([40], [39] * 9),
    ] == [0, 1, 1]


def test_packing_assigns_best_fit_gap_to_longer_piece_first(spark):
    packed_df = pack_pieces(make_pieces_df(spark, [55, 60, 70, 29, 28]), 100)
    lengths_df = (
        packed_df.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list("length")))
        .drop("sequence_id")
    )
    assert_rows(lengths_df, [([29, 70],), ([28, 60],), ([55],)])


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_plan(frame(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [0, 5, None, 101]), 100)


def test_assemble_sequences_places_each_piece_at_its_offset(spark):
    packed_df = pack_pieces(
        token_pieces(
            frame(spark, edge_case_rows(500)),
            resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
            256,
        ),
        256,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length for row in sequences.values())
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_packing_job_matches_reference_on_sample_data(spark, data_dir):
    packed_df = jobs.packed_pieces(spark, data_dir)
    expected = reference_pieces(
        read_parquet_rows(data_dir), jobs.PACKING_TOKENIZER, 2048
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert_well_packed(packed_df.collect(), 2048)

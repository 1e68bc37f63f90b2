"""Test the five pipeline stages on a small corpus with one case per stage. The insults and password are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from standin.llm.jobs import read_table
from standin.session import create_local_df, materialize
from tests.llm.corpus import assert_rows, frame, edge_case_rows, random_text

ITEM = "Which river flows through the old town of Exampleburg?"
CLEAN_ROWS = [(n, random_text(n, 60)) for n in range(100, 300)]
TOXIC_ROWS = [(n, f"{random_text(n, 60)} blockhead scoundrel") for n in range(300, 350)]
DUPLICATE_ROWS = [
    (400, random_text(100, 60)),
    (401, f"{random_text(101, 60)} more"),
    (7, random_text("repeated row")),
]
CONTAMINATED_ROWS = [(500, f"{random_text(500)} {ITEM}")]
SECRET_ROW = (600, f"{random_text(600)} password=madeup123 end")
EDGE_CASE_ROWS = list(dict.fromkeys(edge_case_rows(10_000)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS
    ]
    frame(
        spark,
        [
            *EDGE_CASE_ROWS,
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *DUPLICATE_ROWS,
            *CONTAMINATED_ROWS,
            SECRET_ROW,
        ],
    ).write.parquet(f"{path}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_cleans_its_target_rows_and_run_chains_all_stages(spark, folder):
    redacted_row = (600, f"{random_text(600)} [REDACTED] end")
    remaining_by_stage = [
        [*DUPLICATE_ROWS, *CONTAMINATED_ROWS, SECRET_ROW],
        [*CONTAMINATED_ROWS, SECRET_ROW],
        [SECRET_ROW],
        [redacted_row],
    ]
    docs_df = read_table(spark, folder)
    input_dtypes = docs_df.dtypes
    for (_, stage), remaining_rows in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df, _ = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        assert_rows(
            docs_df.select("doc_id", "text"),
            [*EDGE_CASE_ROWS, *CLEAN_ROWS, *remaining_rows],
        )
    assert_rows(
        docs_df.filter("n_chars IS NOT NULL").select("doc_id", "n_chars"),
        [(600, len(redacted_row[1]))],
    )

    packed_df = corpus_pipeline.run(spark, folder)
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        docs_df.select("doc_id").collect(),
    )
    assert packed_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 2048


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_output(spark, folder, stage):
    empty_df, _ = materialize(frame(spark, []))
    assert dict(corpus_pipeline.STAGES)[stage](spark, empty_df, folder).count() == 0

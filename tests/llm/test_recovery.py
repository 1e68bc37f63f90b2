"""Test that operators return the same rows when shuffle output is lost mid-run, as happens on executor loss."""

import pytest

from standin.llm import jobs
from tests.faults import losing_shuffle_output
from tests.llm.corpus import assert_rows
from tests.llm.test_packing import assert_well_packed


@pytest.mark.parametrize(
    "job",
    [
        jobs.duplicate_groups,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.source_mix,
        jobs.source_divergences,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, job):
    with losing_shuffle_output(spark) as lost_outputs:
        rows = job(spark, data_dir).collect()
    assert lost_outputs
    assert_rows(job(spark, data_dir), rows)


def test_each_piece_is_packed_exactly_once_after_shuffle_output_loss(spark, data_dir):
    with losing_shuffle_output(spark) as lost_outputs:
        rows = jobs.packed_pieces(spark, data_dir).collect()
    assert lost_outputs
    assert_well_packed(rows, jobs.SEQUENCE_TOKENS)
    assert_rows(
        jobs.packed_pieces(spark, data_dir).drop("sequence_id", "offset"),
        [row[:-2] for row in rows],
    )

"""Tests for streaming queries with restarts, mid-batch failures, and late or redelivered rows."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from standin import FolderDatabase, ForeignKey, StoredTable, Table, ValueRules
from standin.jobs.streams import stream_generate_children
from standin.operators.generate import generate_children
from standin.session import create_local_df
from standin.streaming.loading import append_children, load_chunks
from standin.streaming.monitoring import (
    category_shares,
    daily_drift,
    keep_summary,
    tally_violations,
    watch_drift,
)
from standin.streaming.replay import run_available_now, replay
from tests.support import (
    UUID4_PATTERN,
    SpyTable,
    assert_same_rows,
    assert_uniform,
    collect_columns,
    rows_of,
)

MONDAY = datetime(2024, 1, 1, 23, 59)
TUESDAY = datetime(2024, 1, 2)


class FlakyTable(StoredTable):
    """A table whose next commit fails when ``broken`` is set."""

    broken = False

    def swap(self, *args, **kwargs):
        if self.broken:
            self.broken = False
            raise OSError("planted failure")
        super().swap(*args, **kwargs)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends any given rows to the stream's source and processes all available data."""

    def run(consumer, schema, rows=(), stream="first"):
        source_dir, checkpoint_dir = (
            str(tmp_path / stream / name) for name in ("inbox", "progress")
        )
        if rows:
            create_local_df(spark, rows, schema).write.mode("append").parquet(
                source_dir
            )
        run_available_now(
            consumer(spark.readStream.schema(schema).parquet(source_dir)),
            checkpoint_dir,
        )

    return run


def test_records_load_exactly_once_despite_redelivery_and_crash(
    spark, tmp_path, deliver
):
    table = StoredTable(spark, tmp_path / "table")
    quarantine = FlakyTable(spark, tmp_path / "quarantine")
    table_def = Table.declare("t", {"id": "int4"})
    consumer = partial(
        load_chunks, declared=table_def, table=table, quarantine=quarantine
    )
    run_batch = partial(
        deliver, consumer, "chunk_id long, record_no int, csv_text string"
    )
    truncated_chunk = [(1, 0, "id"), (1, 1, "7"), (1, 2, "x")]
    run_batch(truncated_chunk)
    quarantine.broken = True
    with pytest.raises(StreamingQueryException, match="planted failure"):
        run_batch([*truncated_chunk, (1, 3, "7"), (1, 3, "7"), (2, 1, "y")])
    run_batch()
    assert rows_of(table.read()) == [(1, 1, 7), (1, 3, 7)]
    assert rows_of(quarantine.read().select("chunk_id", "record_no")) == [
        (1, 2),
        (2, 1),
    ]


def test_late_duplicates_are_counted_exactly_once_despite_crash(
    spark, tmp_path, deliver
):
    violation_counts = FlakyTable(spark, tmp_path / "tally")
    consumer = partial(
        tally_violations,
        arrived="at",
        key=["id"],
        not_null=["up"],
        link=ForeignKey("fk", "t", ["up"], "parent", ["id"]),
        parent=create_local_df(spark, [(1,), (1,)], "id int"),
        seen=StoredTable(spark, tmp_path / "seen"),
        tally=violation_counts,
    )
    run_batch = partial(deliver, consumer, "id int, up int, at timestamp_ntz")
    run_batch([(1, 1, MONDAY), (1, 1, MONDAY), (2, None, TUESDAY)])
    violation_counts.broken = True
    with pytest.raises(StreamingQueryException, match="planted failure"):
        run_batch([(1, 404, MONDAY), (1, 1, TUESDAY)])
    run_batch()
    assert rows_of(violation_counts.read()) == [
        (MONDAY.date(), 3, 2, 0, 1),
        (TUESDAY.date(), 2, 0, 1, 0),
    ]
    run_batch([(2, 1, TUESDAY)], stream="second")
    assert rows_of(violation_counts.read())[1] == (TUESDAY.date(), 3, 1, 1, 0)


def test_late_rows_update_daily_drift_exactly_once_despite_crash(
    spark, tmp_path, deliver
):
    baseline_df = category_shares(
        create_local_df(spark, zip(["a", "a", "a", "b", None]), "kind string"), "kind"
    )
    counts = StoredTable(spark, tmp_path / "counts")
    report = FlakyTable(spark, tmp_path / "report")
    consumer = partial(
        watch_drift,
        time="at",
        column="kind",
        baseline=baseline_df,
        counts=counts,
        report=report,
    )
    run_batch = partial(deliver, consumer, "at timestamp_ntz, kind string")
    run_batch([(MONDAY, "a"), (TUESDAY, None), (None, "b")])
    assert_same_rows(
        rows_of(report.read()),
        [(MONDAY.date(), 1, 0.0, 0, 0.25), (TUESDAY.date(), 1, 1.0, 0, None)],
    )
    report.broken = True
    with pytest.raises(StreamingQueryException, match="planted failure"):
        run_batch([(MONDAY, "")])
    run_batch()
    assert_same_rows(
        rows_of(report.read()),
        [(MONDAY.date(), 2, 0.0, 1, 0.5), (TUESDAY.date(), 1, 1.0, 0, None)],
    )


@pytest.mark.parametrize("job", ["chunks", "tally", "drift"])
def test_late_row_reads_only_affected_history_partition(spark, tmp_path, deliver, job):
    history = SpyTable(spark, tmp_path / "history")
    other_table = StoredTable(spark, tmp_path / "other")
    foreign_key = ForeignKey("fk", "t", ["chunk_id"], "parent", ["id"])
    parent_df = spark.range(9)
    consumers = {
        "chunks": lambda df: load_chunks(
            df, Table.declare("t", {"id": "int4"}), history, other_table
        ),
        "tally": lambda df: tally_violations(
            df, "at", ["record_no"], [], foreign_key, parent_df, history, other_table
        ),
        "drift": lambda df: watch_drift(
            df, "at", "chunk_id", category_shares(parent_df, "id"), history, other_table
        ),
    }
    run_batch = partial(
        deliver,
        consumers[job],
        "chunk_id long, record_no int, csv_text string, at timestamp_ntz",
    )
    for day in (1, 2, 3, 4):
        run_batch([(day, 1, "7", datetime(2024, 1, day))])
    affected_path, *unaffected_paths = history.paths()
    history.opened = frozenset()
    run_batch([(5, 1, "7", datetime(2024, 1, 5)), (1, 2, "7", datetime(2024, 1, 1))])
    assert affected_path in history.opened and len(unaffected_paths) == 3
    assert history.opened.isdisjoint(unaffected_paths) and set(unaffected_paths) <= set(
        history.paths()
    )


def test_drift_distance_is_null_for_empty_baseline(spark):
    counts_df = create_local_df(
        spark,
        [(date(2024, 1, 1), "a", 3)],
        "event_day date, category string, frequency long",
    )
    baseline_df = category_shares(
        create_local_df(spark, [(None,)], "kind string"), "kind"
    )
    assert rows_of(daily_drift(counts_df, baseline_df)) == [
        (date(2024, 1, 1), 3, 0.0, 3, None)
    ]


@pytest.mark.parametrize("rows", [0, 100])
def test_replay_saves_summary_after_each_micro_batch(spark, tmp_path, rows):
    summary_table = FolderDatabase(spark, tmp_path).table("summary")
    replay(
        spark.range(0, rows, 1, 2),
        ["id"],
        partial(keep_summary, name="t", saved=summary_table),
        str(tmp_path),
    )
    assert rows_of(summary_table.read().select("row_count", "mean_value")) == [
        (rows, 49.5 if rows else None)
    ]
    assert len(list((tmp_path / "summary").glob("load-*"))) == (3 if rows else 1)


def test_streamed_child_rows_match_batch_output(spark, tmp_path):
    child = Table.declare("child", {"id": "int8", "n": "int4", "note": "text"})
    options = {
        "child": child,
        "parent_key": ["id"],
        "counter": "n",
        "per_parent": 4,
        "rules": ValueRules(),
    }
    replay(
        spark.range(50),
        ["id"],
        partial(append_children, **options, path=str(tmp_path / "out")),
        str(tmp_path),
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == rows_of(
        generate_children(spark.range(50), **options)
    )


def test_generates_twenty_transactions_per_stored_account(spark, data_dir, sql):
    df = stream_generate_children(spark, data_dir)
    columns = collect_columns(df)
    expected = sql(
        "SELECT account_id, unnest(range(1, 21)) FROM bank_account ORDER BY ALL"
    )
    assert sorted(zip(columns["account_id"], columns["txn_no"])) == expected
    assert df.filter(df.txn_uid.rlike(f"^{UUID4_PATTERN}$")).select(
        "txn_uid"
    ).distinct().count() == len(expected)
    assert_uniform(columns["txn_amount"], 100, 5_000_000, decimals=2)
    assert_uniform(columns["date_time"], datetime(2010, 1, 1), datetime(2024, 1, 1))

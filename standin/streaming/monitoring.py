"""Incrementally update profiles, drift reports and key checks from a stream."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from standin.functions.sql import quoted
from standin.model.catalog import ForeignKey
from standin.operators.summaries import ALL_KINDS, summarize
from standin.session import checkpoint_with_metrics, union_all
from standin.sources.tables import StagedLoad, StoredTable
from standin.workflows.updates import upsert

_COUNT_COLS = ("row_count", "surplus_rows", "null_rows", "orphan_rows")


def keep_summary(
    stream: DataFrame, name: str, saved: StoredTable, kinds: Collection[str] = ALL_KINDS
) -> DataStreamWriter:
    """Save the cumulative ``summarize`` result after each micro-batch. The state is one row of running aggregates."""
    summary_df = summarize({name: stream}, kinds)
    return summary_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: saved.replace(batch_df)
    )


def watch_drift(
    stream: DataFrame,
    time: str,
    column: str,
    baseline: DataFrame,
    counts: StoredTable,
    report: StoredTable,
) -> DataStreamWriter:
    """Maintain a cumulative ``daily_drift`` report. Each micro-batch reads and recomputes only the days it affects.

    ``counts`` stores a count per day and value. Its loads are tagged with the batch ID, so retrying
    a batch after a crash is idempotent. Late data is never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(counts, batch_id)
        events_df = batch_df.selectExpr(
            f"to_date({quoted(time)}) AS event_day", f"{quoted(column)} AS category"
        )
        new_counts_df, _ = checkpoint_with_metrics(
            _sum_daily_counts(
                events_df.filter("event_day IS NOT NULL").withColumn(
                    "frequency", F.lit(1)
                )
            )
        )
        if not counts.has_seen(tag):
            candidate_paths = counts.paths_near(
                new_counts_df, "event_day", F.col("event_day")
            )
            merged_df = (
                _sum_daily_counts(
                    new_counts_df.unionByName(counts.read(candidate_paths))
                )
                if candidate_paths
                else new_counts_df
            )
            counts.swap(
                candidate_paths, _stage_daily_loads(counts, merged_df, "event_day"), tag
            )
        updated_counts_df, _ = checkpoint_with_metrics(counts.read(counts.paths(tag)))
        # A day's row count increases monotonically, so it serves as the version column for the upsert.
        upsert(
            report,
            daily_drift(updated_counts_df, baseline),
            ["event_day"],
            ["row_count"],
        )

    return stream.writeStream.foreachBatch(process_batch)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_day", "category").agg(
        F.sum("frequency").alias("frequency")
    )


def _stage_daily_loads(
    table: StoredTable, df: DataFrame, day_col: str
) -> list[StagedLoad]:
    """Stage one load per day. Salted range partitioning limits small files and spreads a large day across tasks."""
    salt = F.xxhash64(*map(quoted, df.columns))
    repartitioned_df = df.repartitionByRange(
        table.spark.sparkContext.defaultParallelism, day_col, salt
    )
    return table.stage_parts(repartitioned_df, day_col, F.unix_date(day_col))


def _batch_tag(table: StoredTable, batch_id: int) -> str:
    """Build a batch tag. The query ID is tied to the checkpoint, so a new stream's batches never look like retries."""
    return f"{table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def category_shares(df: DataFrame, column: str) -> DataFrame:
    """Compute a baseline distribution: each non-null value of the column as ``category``, with its ``share``."""
    non_null_df = df.selectExpr(f"{quoted(column)} AS category").filter(
        "category IS NOT NULL"
    )
    return non_null_df.groupBy("category").agg(
        (F.count("*") / non_null_df.count()).alias("share")
    )


def daily_drift(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the row count, null rate, unseen-category row count and distance from the baseline per ``event_day``.

    The metric is total variation distance: half the sum of the absolute differences between the day's
    shares and the baseline's. Since both sum to 1, this equals the sum of the positive differences,
    so categories absent from the day need no row.
    """
    total_exprs = (
        "sum(frequency) AS row_count",
        "sum(IF(category IS NULL, 0, frequency)) AS valued",
    )
    positive_diff_expr = (
        "greatest(frequency / valued - coalesce(share, 0), 0)"
        if not baseline.isEmpty()
        else "double(NULL)"
    )
    return (
        counts.join(baseline, "category", "left")
        .join(counts.groupBy("event_day").agg(*map(F.expr, total_exprs)), "event_day")
        .groupBy(
            "event_day",
            "row_count",
            F.expr("(row_count - valued) / row_count AS null_rate"),
        )
        .agg(
            F.expr(
                "sum(IF(category IS NOT NULL AND share IS NULL, frequency, 0)) AS unseen_rows"
            ),
            F.expr(
                f"sum(IF(category IS NULL, NULL, {positive_diff_expr})) AS distance"
            ),
        )
    )


def tally_violations(
    stream: DataFrame,
    arrived: str,
    key: Sequence[str],
    not_null: Sequence[str],
    link: ForeignKey,
    parent: DataFrame,
    seen: StoredTable,
    tally: StoredTable,
) -> DataStreamWriter:
    """Maintain counts of rows, same-day duplicate keys, null violations and orphan rows per ``load_day``.

    ``seen`` stores each day's distinct keys. It is a table rather than streaming state because keys can
    never be evicted, and each micro-batch reads only the days it affects. Both tables tag their loads
    with the batch ID, so retrying a batch after a crash is idempotent.
    """
    key_cols = list(map(quoted, key))
    fk_cols = list(map(quoted, link.columns))
    parent_keys_df = parent.select(*map(quoted, link.parent_columns)).toDF(
        *link.columns
    )
    has_null_expr = " OR ".join(
        ["false", *(f"{quoted(name)} IS NULL" for name in not_null)]
    )

    def select_deltas(df: DataFrame, **delta_exprs: str) -> DataFrame:
        return df.selectExpr(
            "load_day",
            *(f"bigint({delta_exprs.get(name, 0)}) AS {name}" for name in _COUNT_COLS),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(tally, batch_id)
        if tally.has_seen(tag):
            return
        df = batch_df.withColumn("load_day", F.to_date(quoted(arrived)))
        if not seen.has_seen(tag):
            new_keys_df = df.select("load_day", *key_cols).distinct()
            if candidate_paths := seen.paths_near(df, "load_day", F.col("load_day")):
                new_keys_df = new_keys_df.join(
                    seen.read(candidate_paths), ["load_day", *key], "left_anti"
                )
            seen.swap([], _stage_daily_loads(seen, new_keys_df, "load_day"), tag)
        # Pre-aggregate to avoid join skew: a hot parent key contributes only one row per day.
        fk_counts_df = (
            df.dropna(subset=fk_cols)
            .groupBy("load_day", *fk_cols)
            .agg(F.expr("count(*) AS _rows"))
        )
        count_dfs = [
            select_deltas(df, row_count="1", surplus_rows="1", null_rows=has_null_expr),
            select_deltas(seen.read(seen.paths(tag)), surplus_rows="-1"),
            select_deltas(
                fk_counts_df.join(parent_keys_df, list(link.columns), "left_anti"),
                orphan_rows="_rows",
            ),
            *([tally.read()] if tally.paths() else []),
        ]
        tally.replace(
            union_all(count_dfs)
            .groupBy("load_day")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLS)),
            tag,
        )

    return stream.writeStream.foreachBatch(process_batch)

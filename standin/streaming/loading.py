"""Load tables from streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from standin.functions.sql import quoted
from standin.model.catalog import Table
from standin.operators.generate import generate_children
from standin.operators.records import (
    RECORD_ID_COLS,
    accepted_rows,
    get_data_records,
    rejected_records,
    validate_records,
)
from standin.plans.rules import ValueRules
from standin.session import checkpoint_with_metrics, run_concurrently
from standin.sources.tables import StoredTable

CHUNKS_PER_PART = 1000


def load_chunks(
    chunks: DataFrame,
    declared: Table,
    table: StoredTable,
    quarantine: StoredTable,
    whole_seconds: bool = False,
) -> DataStreamWriter:
    """Load arriving CSV records exactly once, writing valid ones to ``table`` and the rest to ``quarantine``.

    Both outputs store each record's chunk ID and record number, which serve as the deduplication key.
    No streaming state accumulates, and resent files and replayed batches add no rows. The outputs are
    partitioned by chunk ID range, and a batch reads only the partitions it overlaps. Primary keys are not enforced.
    """
    partition_expr = F.expr(f"chunk_id div {CHUNKS_PER_PART}")

    def append_partitioned(output: StoredTable, df: DataFrame) -> None:
        output.swap([], output.stage_parts(df, "chunk_id", partition_expr))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = get_data_records(batch_df)
        for output in (table, quarantine):
            if overlapping_paths := output.paths_near(
                batch_df, "chunk_id", F.col("chunk_id")
            ):
                records_df = records_df.join(
                    output.read(overlapping_paths), RECORD_ID_COLS, "left_anti"
                )
        validated_df, _ = checkpoint_with_metrics(
            validate_records(records_df, declared, whole_seconds)
        )
        accepted_df = accepted_rows(validated_df, *RECORD_ID_COLS)
        rejected_df = rejected_records(validated_df)
        run_concurrently(
            table.spark,
            [
                partial(append_partitioned, table, accepted_df),
                partial(append_partitioned, quarantine, rejected_df),
            ],
        )

    return chunks.writeStream.foreachBatch(process_batch)


def append_children(
    parents: DataFrame,
    child: Table,
    parent_key: Sequence[str],
    counter: str,
    per_parent: int,
    rules: ValueRules,
    path: str,
) -> DataStreamWriter:
    """Append ``generate_children`` output for arriving parents to a Parquet directory, statelessly and exactly once."""
    # A small file of parent keys fans out into many more child rows, so repartition across the cluster first.
    key_cols = list(map(quoted, parent_key))
    parent_keys_df = parents.select(*key_cols).repartition(
        parents.sparkSession.sparkContext.defaultParallelism, *key_cols
    )
    children_df = generate_children(
        parent_keys_df, child, parent_key, counter, per_parent, rules
    )
    return children_df.writeStream.format("parquet").option("path", path)

"""Run streaming queries to completion and replay stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from standin.sources.deliveries import write_partitioned_by_label
from standin.sources.files import Folder

NUM_BATCHES = 3


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all available data and stop. The next call with the same ``checkpoint_path`` resumes from there."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    df: DataFrame,
    batch_by: Sequence[str],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    path: str,
) -> None:
    """Replay all rows of a stored table through a streaming job, for backfilling or testing.

    The rows are written under ``path`` in several batches; rows with equal ``batch_by`` values share a batch.
    The job stops before the last batch and then resumes from its checkpoint.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    batch_label = F.pmod(F.xxhash64(*batch_by), F.lit(NUM_BATCHES))
    batch_dirs = list(
        write_partitioned_by_label(df, batch_label, f"{path}/pending").values()
    )
    if not batch_dirs:
        df.write.parquet(f"{path}/pending/empty")
        batch_dirs = ["empty"]
    files_per_batch = len(Folder(spark, f"{path}/pending/{batch_dirs[0]}").names())
    reader = spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    for batch_group in filter(None, (batch_dirs[:-1], batch_dirs[-1:])):
        for name in batch_group:
            folder.move(f"pending/{name}", f"inbox/{name}")
        run_available_now(
            build_writer(reader.parquet(f"{path}/inbox")), f"{path}/progress"
        )

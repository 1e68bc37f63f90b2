"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 12

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods over 8,000 bytes, so they run about six times slower. A few
    # dozen generated columns reach that size. With this limit, Spark splits the code up instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "standin", master: str | None = None, **settings: Any
) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS`` and ``settings``. Other config comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(map=SESSION_DEFAULTS | settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or where that is unset, one in the warehouse.

    Raises:
        ValueError: The setting is missing on a cluster whose warehouse is on a local disk.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/checkpoints"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], None], **metric_exprs: Column
) -> dict[str, Any]:
    """Call ``write_fn`` on the DataFrame and return the named metrics observed during the write."""
    if not metric_exprs:
        write_fn(df)
        return {}
    observation = Observation()
    write_fn(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return observation.get


def materialize(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate lineage by writing Parquet to the shared directory, where the data survives executor loss.

    Returns the reloaded DataFrame and the named metrics observed during the write.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    metrics = write_with_metrics(
        df, lambda observed_df: observed_df.write.parquet(path), **metric_exprs
    )
    return spark.read.schema(df.schema).parquet(path), metrics


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate lineage with a reliable checkpoint, and return the checkpointed DataFrame and the named metrics.

    Like ``materialize``, this writes to the shared directory. With
    ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes the files once no DataFrame references them.
    """
    sc = df.sparkSession.sparkContext
    checkpointed_dfs = []
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    metrics = write_with_metrics(
        df,
        lambda observed_df: checkpointed_dfs.append(observed_df.checkpoint()),
        **metric_exprs,
    )
    return checkpointed_dfs[0], metrics


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of metadata rows. Uses Arrow so that the plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyses the whole plan on every union, so a balanced tree is much faster than a linear chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def short_error_message(error: BaseException) -> str:
    """Return the first line of an error message, without the JVM stack trace."""
    is_java = isinstance(error, Py4JJavaError)
    return (
        error.java_exception.toString()
        if is_java
        else f"{type(error).__name__}: {error}"
    ).splitlines()[0]


@contextmanager
def started(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> Iterator[list[Future]]:
    """Submit independent Spark actions to a thread pool and yield their futures. Pending ones are cancelled on exit."""
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently so small tables leave no cores idle. Results are in input order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]

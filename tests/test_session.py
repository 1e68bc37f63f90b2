"""Tests for scratch paths, lineage truncation and concurrent actions."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from standin.session import (
    checkpoint_with_metrics,
    run_concurrently,
    materialize,
    new_scratch_path,
)
from tests.support import get_physical_plan


def session_without_shared_folder(master, warehouse_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    df, metrics = materialize(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10} and df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert new_scratch_path(spark, "step") != new_scratch_path(spark, "step")


@pytest.mark.parametrize("count", [0, 5])
def test_checkpoint_truncates_lineage_and_collects_metrics_once(spark, count):
    df, metrics = checkpoint_with_metrics(
        spark.range(9).filter(f"id < {count}").distinct(), rows=F.count("*")
    )
    assert metrics == {"rows": count} and df.count() == count
    assert "Range" not in get_physical_plan(df)


def test_scratch_path_falls_back_to_shared_warehouse_dir():
    assert new_scratch_path(
        session_without_shared_folder("local[2]", "file:/house"), "a"
    ).startswith("file:/house/")
    assert new_scratch_path(
        session_without_shared_folder("yarn", "hdfs://house"), "a"
    ).startswith("hdfs://house/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session_without_shared_folder("yarn", "file:/house"), "a")


def test_concurrent_actions_preserve_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "testing")
    try:
        assert run_concurrently(
            spark, [spark.range(3).count, lambda: context.getLocalProperty("team")]
        ) == [3, "testing"]
    finally:
        context.setLocalProperty("team", None)

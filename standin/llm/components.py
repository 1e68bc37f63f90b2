"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.operators.joins import lookup_join
from standin.session import checkpoint_with_metrics


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every node connected to a smaller id.

    Each input row is an edge between two non-null ids. The number of iterations is logarithmic in the
    component size. Each is checkpointed, and none collects a high-degree node's edges in a single task.
    """
    endpoints = [pairs_df[index] for index in (0, 1)]
    edges_df = pairs_df.select(
        F.greatest(*endpoints).alias("child"), F.least(*endpoints).alias("parent")
    ).filter("child > parent")
    while True:
        edges_df, _ = checkpoint_with_metrics(edges_df.distinct())
        nodes_df = edges_df.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (id, parent)"
        ).groupBy("id")
        nodes_df = nodes_df.agg(
            F.min("parent").alias("component"), F.count("*").alias("degree")
        )
        nodes_df = nodes_df.filter("component IS NOT NULL")
        nodes_df, metrics = checkpoint_with_metrics(
            nodes_df, rows=F.count("*"), inner=F.count_if(F.col("degree") > 1)
        )
        if not metrics["inner"]:
            return nodes_df.drop("degree")

        # Large-star: reattach each child to its parent's minimum neighbour.
        large_star_df = lookup_join(
            edges_df,
            nodes_df.selectExpr("id AS parent", "component"),
            ["parent"],
            metrics["rows"],
        )
        large_star_df = large_star_df.selectExpr(
            "child", "coalesce(component, parent) AS parent"
        )
        # Small-star: attach each child and its other parents to its minimum parent.
        min_parent_df = large_star_df.groupBy("child").agg(
            F.min("parent").alias("least")
        )
        edges_df = lookup_join(large_star_df, min_parent_df, ["child"], metrics["rows"])
        edges_df = edges_df.selectExpr(
            "IF(parent = least, child, parent) AS child", "least AS parent"
        )

"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.corpus import broadcast_if_small
from cabstand.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each `vertex` of the materialized edges (`a`, `b`) with a representative vertex as its `component`.

    Each iteration draws a new random ordering and merges every vertex into the lowest-ranked vertex within two hops.
    Stars and cliques contract in one iteration, and long paths in a logarithmic number. Only minima are aggregated,
    so no task collects a vertex's adjacency list.
    """
    labels = edges.selectExpr("a AS vertex", "a AS component").limit(0)
    for iteration in count():
        if edges.isEmpty():
            return labels
        arcs = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (vertex, via)")
        leader = F.min_by("leader", F.xxhash64(F.lit(iteration), "leader")).alias(
            "leader"
        )
        one_hop = workspace.store(
            arcs.withColumnRenamed("via", "leader")
            .groupBy(F.col("vertex").alias("via"))
            .agg(leader)
        )
        leaders = workspace.store(
            arcs.join(broadcast_if_small(one_hop), "via").groupBy("vertex").agg(leader)
        )
        lookup_df = broadcast_if_small(leaders)
        labels = (
            relabel(labels, "component", lookup_df)
            if iteration
            else leaders.toDF("vertex", "component")
        )
        edges = workspace.store(
            relabel(relabel(edges, "a", lookup_df), "b", lookup_df).filter("a != b")
        )


def relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace values in `column` using the two-column (old, new) `mapping_df`. Unmatched values are unchanged."""
    joined_df = df.join(mapping_df.toDF(column, "replacement"), column, "left")
    return joined_df.withColumn(column, F.coalesce("replacement", column)).select(
        df.columns
    )

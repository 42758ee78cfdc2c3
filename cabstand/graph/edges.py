"""Shared graph helpers for building route edges and sizing their partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.schema import ROUTE

EDGES_PER_TASK = 200_000


def num_partitions_for_edges(edge_count: int) -> int:
    """Return the partition count for one iteration over `edge_count` edges.

    The session default is sized for trip data and would leave most tasks idle.
    """
    return edge_count // EDGES_PER_TASK + 1


def count_interzone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per route, keeping only routes between two different zones present in `zones`."""
    routes = (
        trips.filter("pulocationid != dolocationid")
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trips"))
    )
    for endpoint in ROUTE:
        routes = routes.join(
            zones.selectExpr(f"locationid AS {endpoint}"), endpoint, "left_semi"
        )
    return routes

"""Catchments: connected components of the graph formed by each zone's strongest outgoing link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.graph.edges import count_interzone_trips
from cabstand.scratch import Workspace, materialize


def find_strongest_links(routes: DataFrame) -> DataFrame:
    """Link each origin to the destination where its share of arrivals is highest, breaking ties by smallest ID."""
    return (
        routes.withColumn(
            "share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("dolocationid")),
        )
        .groupBy(F.col("pulocationid").alias("locationid"))
        .agg(F.expr("min_by(dolocationid, struct(-share, dolocationid)) AS linked_to"))
    )


def label_connected_components(links: DataFrame) -> DataFrame:
    """Label each zone with its connected component's smallest ID (`catchment`) and size (`catchment_zones`).

    Each zone has at most one outgoing link, and a missing link is treated as a self-loop, so each component
    has exactly one cycle. Pointer jumping doubles the distance covered per iteration until each zone's walk
    has reached and traversed that cycle. The cycle's smallest ID then identifies the component.
    """
    initial_walks = links.selectExpr(
        "*", "coalesce(linked_to, locationid) AS far_end", "locationid AS lowest"
    )
    jump_exprs = (
        "further AS far_end",
        "least(lowest, lowest_ahead) AS lowest",
        "lowest_ahead AS cycle",
    )
    with Workspace(links.sparkSession) as workspace:
        walks = workspace.advance("walks", initial_walks)
        while True:
            successors = walks.selectExpr(
                "locationid AS far_end", "far_end AS further", "lowest AS lowest_ahead"
            )
            walks = workspace.advance(
                "walks",
                walks.join(successors, "far_end").selectExpr(
                    *links.columns, *jump_exprs
                ),
            )
            neighbours = walks.selectExpr(
                "locationid AS linked_to", "cycle AS neighbours_cycle"
            )
            if (
                walks.join(neighbours, "linked_to")
                .filter("cycle != neighbours_cycle")
                .isEmpty()
            ):
                break
        walks = materialize(walks)
    components = walks.groupBy("cycle").agg(
        F.min("locationid").alias("catchment"), F.count("*").alias("catchment_zones")
    )
    return walks.join(components, "cycle").select(
        *links.columns, "catchment", "catchment_zones"
    )


def compute_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every zone with its strongest link (null if it has no outgoing trips) and its catchment."""
    links = find_strongest_links(count_interzone_trips(trips, zones))
    return label_connected_components(
        zones.select("locationid").join(links, "locationid", "left")
    )

"""Graph jobs over a directory of input tables. All are limited to pickups in `REPORT_PERIOD`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.graph.catchments import compute_catchments
from cabstand.graph.communities import detect_communities
from cabstand.graph.flow_rank import compute_flow_rank
from cabstand.graph.paths import find_fastest_paths, build_travel_time_edges
from cabstand.sources.tables import read_period, read_zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones using PageRank weighted by trip count."""
    return compute_flow_rank(read_period(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest travel times between zones, routing via others where direct trips are rare or slower."""
    return find_fastest_paths(build_travel_time_edges(read_period(spark, data_dir)))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchments connected by their strongest outgoing links."""
    return compute_catchments(read_period(spark, data_dir), read_zones(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas with modularity at least as high as grouping by borough."""
    return detect_communities(read_period(spark, data_dir), read_zones(spark, data_dir))

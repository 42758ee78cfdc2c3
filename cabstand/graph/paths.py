"""All-pairs shortest paths between zones, weighted by travel time."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import duration_seconds
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.quantiles import exact_quantiles
from cabstand.schema import ROUTE
from cabstand.scratch import Workspace, materialize

# Path cost is seconds * this factor + hop count, so the minimum is the fastest path, with ties broken by fewest hops.
_COST_UNITS_PER_SECOND = 2**20


def build_travel_time_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median `seconds` of each interzone route with at least `min_trips` trips of positive duration."""
    durations = trips.select(*ROUTE, duration_seconds().alias("duration"))
    durations = durations.filter("duration > 0 AND pulocationid != dolocationid")
    medians = exact_quantiles(durations, ROUTE, "duration", {"seconds": Fraction(1, 2)})
    return medians.filter(f"trip_count >= {min_trips}").drop("trip_count")


def find_fastest_paths(edges: DataFrame) -> DataFrame:
    """Return `best_seconds`, the fewest hops achieving it (`legs`), and `direct_seconds` per reachable zone pair.

    Every subpath of a shortest path is a shortest path. Once all shortest paths of up to n hops are known,
    longer ones of up to 2n hops must start with one of exactly n. Each iteration therefore extends only
    those prefixes and doubles the hop limit.
    """
    direct_paths = edges.selectExpr(
        *ROUTE,
        f"seconds * {_COST_UNITS_PER_SECOND} + 1 AS cost",
        "seconds AS direct_seconds",
    )
    with Workspace(edges.sparkSession) as workspace:
        return materialize(_extend_paths(direct_paths, workspace)).selectExpr(
            *ROUTE,
            f"cost div {_COST_UNITS_PER_SECOND} AS best_seconds",
            f"int(cost % {_COST_UNITS_PER_SECOND}) AS legs",
            "direct_seconds",
        )


def _extend_paths(direct_paths: DataFrame, workspace: Workspace) -> DataFrame:
    paths = workspace.advance("paths", direct_paths)
    max_hops = 1
    while not (
        frontier := paths.filter(f"cost % {_COST_UNITS_PER_SECOND} = {max_hops}")
    ).isEmpty():
        prefixes = broadcast_if_small(
            frontier.selectExpr("pulocationid", "dolocationid AS via", "cost AS head")
        )
        # The join fans out, so use more partitions than the input size suggests.
        extended_paths = (
            paths.repartition(
                paths.sparkSession.sparkContext.defaultParallelism, "dolocationid"
            )
            .selectExpr("pulocationid AS via", "dolocationid", "cost AS tail")
            .join(prefixes, "via")
            .filter("pulocationid != dolocationid")
            .selectExpr(*ROUTE, "head + tail AS cost", "NULL AS direct_seconds")
        )
        min_aggs = [
            F.min(col_name).alias(col_name) for col_name in ("cost", "direct_seconds")
        ]
        paths = workspace.advance(
            "paths", paths.union(extended_paths).groupBy(*ROUTE).agg(*min_aggs)
        )
        max_hops *= 2
    return paths

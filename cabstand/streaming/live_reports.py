"""Streaming aggregations over conformed trips. Late rows are always accepted, so there is no watermark.

Aggregates by day or route have low cardinality and are kept in Spark's streaming state. Aggregates by zone and
time have high cardinality, so their table serves as the state: each batch is merged into the affected months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.amounts import exact_sum
from cabstand.functions.times import epoch_seconds, from_epoch_seconds, month_key
from cabstand.operators.joins import deduplicate_zones, with_zone_columns
from cabstand.operators.spells import merge_sessions, build_partial_sessions
from cabstand.operators.top_rows import SortKey, top_n_rows
from cabstand.reports.facts import measures, to_facts
from cabstand.schema import PICKUP, ROUTE
from cabstand.streaming.sinks import merge_batch, start_stream
from cabstand.warehouse.catalog import Warehouse

MAX_SESSION_GAP_SECONDS = 900

_LEADERBOARD_COLUMNS = (
    "place int, pulocationid bigint, dolocationid bigint, pickup_zone string, dropoff_zone string, "
    "trip_count bigint, avg_fare double"
)


def track_daily_revenue(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the dates whose trip count, revenue or tips have changed into `live_daily_revenue`."""
    daily_totals = (
        to_facts(trips)
        .groupBy("trip_date")
        .agg(*measures("trip_count", "total_revenue", "total_tips"))
        .withColumn("year", F.year("trip_date"))
    )
    table = warehouse.table_for(
        "live_daily_revenue", daily_totals, partition_by=["year"], sort_by=["trip_date"]
    )

    def upsert(batch: DataFrame, name: str) -> None:
        merge_batch(
            table,
            batch,
            name,
            lambda existing, new: existing.join(
                new, "trip_date", "left_anti"
            ).unionByName(new),
        )

    return start_stream(
        warehouse, "daily_revenue", daily_totals, upsert, interval, "update"
    )


def track_top_routes(
    warehouse: Warehouse,
    trips: DataFrame,
    zones: DataFrame,
    places: int = 25,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite `live_top_routes` after every batch with the top routes by trip count and their zone names."""
    routes = to_facts(trips).groupBy(*ROUTE).agg(*measures("trip_count", "avg_fare"))
    zone_names = deduplicate_zones(zones.select("locationid", "zone_name"))
    table = warehouse.table_for(
        "live_top_routes", _LEADERBOARD_COLUMNS, sort_by=["place"]
    )

    def overwrite_leaderboard(all_routes: DataFrame, _: str) -> None:
        leaderboard = top_n_rows(
            all_routes,
            [SortKey("trip_count", descending=True), *map(SortKey, ROUTE)],
            places,
        )
        leaderboard = with_zone_columns(
            leaderboard, zone_names, "pulocationid", pickup_zone="zone_name"
        )
        leaderboard = with_zone_columns(
            leaderboard, zone_names, "dolocationid", dropoff_zone="zone_name"
        )
        table.replace_all(leaderboard)

    return start_stream(
        warehouse, "top_routes", routes, overwrite_leaderboard, interval, "complete"
    )


def track_zone_demand(
    warehouse: Warehouse,
    trips: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain trip counts and revenue per pickup zone and sliding window in `live_zone_demand`."""
    trips = trips.select(PICKUP, "pulocationid", "total_amount")
    keys = ["window_start", "pulocationid"]

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return (
            df.select(
                F.window(PICKUP, window_duration, slide_duration).start.alias(
                    "window_start"
                ),
                "pulocationid",
                "total_amount",
            )
            .groupBy(*keys)
            .agg(
                F.count("*").alias("trip_count"),
                exact_sum("total_amount").alias("total_revenue"),
            )
            .withColumn("month", month_key("window_start"))
        )

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy("month", *keys)
            .agg(
                F.sum("trip_count").alias("trip_count"),
                exact_sum("total_revenue").alias("total_revenue"),
            )
        )

    table = warehouse.table_for(
        "live_zone_demand",
        aggregate_windows(trips),
        partition_by=["month"],
        sort_by=keys,
    )
    return start_stream(
        warehouse,
        "zone_demand",
        trips,
        lambda batch, name: merge_batch(
            table, aggregate_windows(batch), name, merge_totals
        ),
        interval,
    )


def track_zone_sessions(
    warehouse: Warehouse,
    trips: DataFrame,
    max_gap: int = MAX_SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each zone's pickup sessions in `live_zone_spells`. A late row may merge two sessions.

    Stored sessions are split at month boundaries, so a batch rewrites only the affected months and no task holds
    more than one month of a zone. Read them with `busy_spells`.
    """
    trips = trips.select(PICKUP, "pulocationid")
    keys = ["month", "pulocationid"]

    def sessionize(df: DataFrame) -> DataFrame:
        return build_partial_sessions(
            df.withColumn("month", month_key()), keys, epoch_seconds(PICKUP), max_gap
        )

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return merge_sessions(existing.unionByName(incoming), keys, max_gap)

    table = warehouse.table_for(
        "live_zone_spells",
        sessionize(trips),
        ["month"],
        ["pulocationid", "first_second"],
    )
    return start_stream(
        warehouse,
        "busy_spells",
        trips,
        lambda batch, name: merge_batch(table, sessionize(batch), name, merge),
        interval,
    )


def busy_spells(
    warehouse: Warehouse, max_gap: int = MAX_SESSION_GAP_SECONDS
) -> DataFrame:
    """Return all sessions tracked so far, including open ones, merged across month boundaries."""
    return merge_sessions(
        warehouse.read("live_zone_spells"), ["pulocationid"], max_gap
    ).select(
        "pulocationid",
        from_epoch_seconds("first_second").alias("first_pickup"),
        from_epoch_seconds("last_second").alias("last_pickup"),
        F.col("events").alias("trip_count"),
    )

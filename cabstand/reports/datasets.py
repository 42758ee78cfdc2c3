"""The ten report datasets, each aggregated from the fact rows produced by `to_facts`."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.labels import fare_band_label
from cabstand.reports.facts import measures
from cabstand.schema import ROUTE


def monthly_trips(facts: DataFrame) -> DataFrame:
    """Return trip count, revenue, average fare and average distance by month."""
    agg_exprs = measures("trip_count", "total_revenue", "avg_fare", "avg_distance")
    return facts.groupBy("month").agg(*agg_exprs).orderBy("month")


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Return trip count, revenue and tips by day."""
    return (
        facts.groupBy("trip_date")
        .agg(*measures("trip_count", "total_revenue", "total_tips"))
        .orderBy("trip_date")
    )


def payment_type_monthly(facts: DataFrame) -> DataFrame:
    """Return trip count and revenue by month and payment method."""
    return (
        facts.groupBy("month", "payment_method")
        .agg(*measures("trip_count", "total_revenue"))
        .orderBy("month", "payment_method")
    )


def fare_distribution(facts: DataFrame) -> DataFrame:
    """Return trip count and average per-trip tip percentage by fare band, excluding implausible totals."""
    return (
        facts.filter("bucket_order IS NOT NULL")
        .groupBy("bucket_order")
        .agg(*measures("trip_count", "avg_tip_pct"))
        .select(fare_band_label(F.col("bucket_order")).alias("fare_bucket"), "*")
        .orderBy("bucket_order")
    )


def hourly_patterns(facts: DataFrame) -> DataFrame:
    """Return trip count, average fare and average tip by pickup hour and day of week."""
    return (
        facts.groupBy("pickup_hour", "day_of_week")
        .agg(*measures("trip_count", "avg_fare", "avg_tip"))
        .orderBy("day_of_week", "pickup_hour")
    )


def _top_by_trip_count(
    facts: DataFrame, keys: Iterable[str], limit: int, *extra_measures: str
) -> DataFrame:
    return (
        facts.groupBy(*keys)
        .agg(*measures("trip_count", *extra_measures))
        .orderBy(F.desc("trip_count"), *keys)
        .limit(limit)
    )


def top_pickup_locations(facts: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top pickup zones by trip count, breaking ties by ascending zone ID."""
    return _top_by_trip_count(
        facts, ["pulocationid"], limit, "avg_fare", "avg_distance", "total_revenue"
    )


def top_dropoff_locations(facts: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top dropoff zones by trip count, breaking ties by ascending zone ID."""
    return _top_by_trip_count(
        facts, ["dolocationid"], limit, "avg_fare", "total_revenue"
    )


def top_routes(facts: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top directed routes by trip count, including same-zone routes. Ties sort by ascending zone IDs."""
    return _top_by_trip_count(facts, ROUTE, limit, "avg_fare", "avg_distance")


def passenger_analysis(facts: DataFrame) -> DataFrame:
    """Return trip count and averages for each plausible passenger count. A missing count is treated as 0."""
    return (
        facts.filter("passengers IS NOT NULL")
        .groupBy("passengers")
        .agg(*measures("trip_count", "avg_distance", "avg_fare", "avg_tip"))
        .orderBy("passengers")
    )


def distance_vs_fare(facts: DataFrame) -> DataFrame:
    """Return average fare and tip by distance in whole miles, excluding implausible distances and totals."""
    return (
        facts.filter("distance_miles IS NOT NULL")
        .groupBy("distance_miles")
        .agg(*measures("avg_fare", "avg_tip", "trip_count"))
        .orderBy("distance_miles")
    )


@dataclass(frozen=True)
class Dataset:
    """A dataset's builder function and the dimensions it requires in its input facts."""

    build: Callable[[DataFrame], DataFrame]
    dimensions: tuple[str, ...]


DATASETS = {
    "monthly_trips": Dataset(monthly_trips, ("month",)),
    "daily_revenue": Dataset(daily_revenue, ("trip_date",)),
    "payment_type_monthly": Dataset(payment_type_monthly, ("month", "payment_method")),
    "fare_distribution": Dataset(fare_distribution, ("bucket_order",)),
    "hourly_patterns": Dataset(hourly_patterns, ("pickup_hour", "day_of_week")),
    "top_pickup_locations": Dataset(top_pickup_locations, ("pulocationid",)),
    "top_dropoff_locations": Dataset(top_dropoff_locations, ("dolocationid",)),
    "top_routes": Dataset(top_routes, ROUTE),
    "passenger_analysis": Dataset(passenger_analysis, ("passengers",)),
    "distance_vs_fare": Dataset(distance_vs_fare, ("distance_miles",)),
}

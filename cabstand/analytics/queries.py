"""Analytics jobs over a directory of input tables. All but the first are limited to pickups in `REPORT_PERIOD`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import places, trends
from cabstand.analytics.outliers import find_fare_outliers
from cabstand.schema import PICKUP, ROUTE
from cabstand.sources.tables import read_period, read_table, read_zones
from cabstand.warehouse.catalog import scratch_warehouse


def enrich_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all trips with pickup and dropoff borough and zone names, for consumers that cannot join."""
    trips = read_table(spark, data_dir, "trips_raw")
    zones = read_zones(spark, data_dir)
    table = places.store_with_zone_names(scratch_warehouse(spark), trips, zones)
    name_columns = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    return table.read().select(PICKUP, *ROUTE, "total_amount", *name_columns)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trip flows between boroughs."""
    return places.borough_flows(
        read_period(spark, data_dir), read_zones(spark, data_dir)
    )


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return places.top_destinations(
        read_period(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup zones to show how concentrated revenue is."""
    return places.revenue_ranking(read_period(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport and non-airport trips by month."""
    return places.airport_summary(
        read_period(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per zone and hour of day to show cab surpluses and shortages."""
    return places.net_flow(read_period(spark, data_dir))


def borough_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts and revenue per borough, including days with no trips."""
    return trends.borough_daily_series(
        read_period(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year trip growth for each pickup zone."""
    return trends.zone_monthly_growth(read_period(spark, data_dir))


def demand_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with missing data or an unusually low or high trip count for their weekday."""
    return trends.detect_demand_anomalies(read_period(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible overcharges by comparing each trip with others on the same route."""
    return find_fare_outliers(read_period(spark, data_dir))

"""Streaming jobs over a directory of input tables. Each streams all of `trips_raw` into a new warehouse, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.schema import conform_trips
from cabstand.sources.tables import read_zones, stream_table, conform_period_trips
from cabstand.streaming import ingest, live_reports
from cabstand.warehouse.catalog import scratch_warehouse
from cabstand.warehouse.inspection import control_totals


def _stream_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_period_trips(stream_table(spark, data_dir, "trips_raw"))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, updating earlier days as late rows arrive."""
    warehouse = scratch_warehouse(spark)
    live_reports.track_daily_revenue(
        warehouse, _stream_period_trips(spark, data_dir)
    ).awaitTermination()
    return warehouse.read("live_daily_revenue").drop("year")


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per pickup zone in one-hour windows that slide every 30 minutes."""
    warehouse = scratch_warehouse(spark)
    live_reports.track_zone_demand(
        warehouse, _stream_period_trips(spark, data_dir)
    ).awaitTermination()
    return warehouse.read("live_zone_demand").drop("month")


def stream_top_routes_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 routes by trip count, with zone names."""
    warehouse = scratch_warehouse(spark)
    trips = _stream_period_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    live_reports.track_top_routes(warehouse, trips, zones).awaitTermination()
    return warehouse.read("live_top_routes")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups with a maximum gap of 15 minutes."""
    warehouse = scratch_warehouse(spark)
    live_reports.track_zone_sessions(
        warehouse, _stream_period_trips(spark, data_dir)
    ).awaitTermination()
    return live_reports.busy_spells(warehouse)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and return control totals for the output."""
    warehouse = scratch_warehouse(spark)
    ingest.start_deduplication_stream(
        warehouse, stream_table(spark, data_dir, "trips_raw")
    ).awaitTermination()
    return control_totals(
        conform_trips(warehouse.read("unique_trips"), keep=["pickup_month"]),
        "pickup_month",
    )

"""Warehouse jobs over a directory of input tables. Each job runs in a new warehouse and reports what it stored."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.audits.validation import QUARANTINE_TABLE
from cabstand.functions.amounts import exact_sum
from cabstand.functions.times import Period, month_key
from cabstand.plans.maintenance import maintain
from cabstand.schema import DROPOFF, EPOCH, PICKUP, ROUTE
from cabstand.scratch import materialize
from cabstand.session import create_local_df
from cabstand.sources.tables import read_table, read_zones
from cabstand.warehouse import upkeep
from cabstand.warehouse.catalog import (
    DISTRICT_FEE_VERSION,
    Warehouse,
    open_warehouse,
    scratch_warehouse,
)
from cabstand.warehouse.inspection import (
    clustering_report,
    control_totals,
    table_health,
    monthly_control_totals,
)
from cabstand.warehouse.shards import shard_balance, write_shards

log = logging.getLogger(__name__)


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    warehouse.append_trips(read_table(spark, data_dir, "trips_raw"))
    return warehouse


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty warehouse, load it and initialize it again, reporting on both tables each time."""

    def collect_table_stats(warehouse: Warehouse, stage: str) -> list[tuple]:
        table_stats = table_health(warehouse).collect()
        log.info("Tables of %s at stage %s: %s", warehouse.database, stage, table_stats)
        return [
            (stage, row.table_name, row.total_rows, row.earliest_trip, row.latest_trip)
            for row in table_stats
        ]

    warehouse = scratch_warehouse(spark)
    empty_stats = collect_table_stats(warehouse, "empty")
    warehouse.append_trips(read_table(spark, data_dir, "trips_raw"))
    warehouse.zones.replace_all(read_zones(spark, data_dir))
    rerun_stats = collect_table_stats(
        open_warehouse(spark, str(warehouse.root), warehouse.database), "rerun"
    )
    time_ddl = "earliest_trip timestamp_ntz, latest_trip timestamp_ntz"
    return create_local_df(
        spark,
        empty_stats + rerun_stats,
        f"stage string, table_name string, total_rows bigint, {time_ddl}",
    )


def append_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the recent files to the trip table without filtering, and return the control totals."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    warehouse.append_trips(read_table(spark, data_dir, "trips_recent"))
    return monthly_control_totals(warehouse)


def write_clustered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips partitioned by pickup month and sorted by zone and time, then check the files' sort order."""
    return clustering_report(_create_loaded_warehouse(spark, data_dir))


def drop_pickup_month(
    spark: SparkSession, data_dir: str, month: int = 202301
) -> DataFrame:
    """Drop one pickup month from the trip table, and return control totals for the remaining months."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    upkeep.drop_pickup_month(warehouse, month)
    return monthly_control_totals(warehouse)


def scan_trip_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2021, 11, 15, 6),
    end: datetime = datetime(2022, 3, 1),
) -> DataFrame:
    """Return trips picked up from `start` (inclusive) to `end` (exclusive), using partition pruning."""
    trips = _create_loaded_warehouse(spark, data_dir).scan_trips(Period(start, end))
    return trips.select(
        "source_month", PICKUP, DROPOFF, *ROUTE, "trip_distance", "total_amount"
    )


def upsert_corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reissued trips into the trip table, and count unchanged, updated and inserted rows per month."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    merge_counts_df = upkeep.merge_corrections(
        warehouse, read_table(spark, data_dir, "trips_reissued")
    )
    kept_rows_expr = "row_count - updated_rows - inserted_rows AS kept_rows"
    return (
        control_totals(warehouse.trips.read(), "pickup_month")
        .join(merge_counts_df, "pickup_month", "left")
        .fillna(0, ["updated_rows", "inserted_rows"])
        .selectExpr(
            "pickup_month",
            kept_rows_expr,
            "updated_rows",
            "inserted_rows",
            "total_revenue",
        )
    )


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge reissued trips, deduplicate the table, and reconcile row counts per month."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    before_df = materialize(
        warehouse.trips.read()
        .groupBy("pickup_month")
        .agg(F.count("*").alias("rows_before"))
    )
    monthly_stats_df = maintain(
        warehouse, read_table(spark, data_dir, "trips_reissued")
    )
    quarantined = warehouse.read(QUARANTINE_TABLE).groupBy(
        month_key(f"coalesce({PICKUP}, {EPOCH})").alias("pickup_month")
    )
    count_cols = "rows_before", "quarantined_rows", "row_count", "source_files"
    return (
        monthly_stats_df.join(before_df, "pickup_month", "left")
        .join(
            quarantined.agg(F.count("*").alias("quarantined_rows")),
            "pickup_month",
            "left",
        )
        .join(
            control_totals(warehouse.trips.read(), "pickup_month").drop("row_count"),
            "pickup_month",
        )
        .fillna(0)
        .select("pickup_month", *count_cols, "row_share", "total_revenue")
    )


def evolve_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `district_fee` to the trip table, append the files that include it, and sum it per source month."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    warehouse = open_warehouse(
        spark, str(warehouse.root), warehouse.database, DISTRICT_FEE_VERSION
    )
    warehouse.append_trips(read_table(spark, data_dir, "trips_recent"))
    fee_aggs = [
        F.count("district_fee").alias("fee_rows"),
        exact_sum("district_fee").alias("fee_total"),
    ]
    return (
        warehouse.trips.read()
        .groupBy("source_month")
        .agg(F.count("*").alias("row_count"), *fee_aggs)
    )


def rebalance_shards(spark: SparkSession, data_dir: str, shards: int = 2) -> DataFrame:
    """Distribute all trips across `shards` partitions, and report total and busiest-zone row counts per shard."""
    table = write_shards(
        scratch_warehouse(spark), read_table(spark, data_dir, "trips_raw"), shards
    )
    return shard_balance(table, shards)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips and zones, and report each table's row count, data file count and size."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    warehouse.zones.replace_all(read_zones(spark, data_dir))
    return table_health(warehouse).select(
        "table_name", "total_rows", "active_parts", "total_bytes", "total_disk_size"
    )

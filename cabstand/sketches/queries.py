"""Summary and sampling jobs over a directory of input tables. All are limited to pickups in `REPORT_PERIOD`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.labels import payment_method
from cabstand.functions.times import month_start
from cabstand.operators.copies import count_duplicates, explode_duplicates
from cabstand.operators.sampling import stratified_sample
from cabstand.schema import PICKUP, TRIP_FIELDS, conform
from cabstand.sketches import summaries
from cabstand.sources.tables import read_period
from cabstand.warehouse.catalog import scratch_warehouse


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of trip totals, per month and overall."""
    return summaries.fare_quantiles(read_period(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly route sketches and use them to estimate distinct routes per month, per year and overall."""
    sketches = summaries.monthly_route_sketches(read_period(spark, data_dir))
    return summaries.estimate_distinct_routes(
        scratch_warehouse(spark).publish({"route_sketches": sketches})["route_sketches"]
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of a year's trips."""
    return summaries.heavy_hitter_routes(read_period(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a weighted 1% sample of trips, stratified by month and payment method, for quick report previews."""
    strata = ("month", "payment_method")
    value_columns = (PICKUP, "pulocationid", "total_amount")
    trips = read_period(spark, data_dir).select(
        month_start().alias("month"), payment_method().alias(strata[1]), *value_columns
    )
    # Identify each row by its values and duplicate index so the sample does not depend on the file layout.
    row_hash = F.xxhash64(*trips.columns, "copy")
    sample = stratified_sample(
        explode_duplicates(count_duplicates(trips)), strata, 100, row_hash, seed
    )
    return conform(
        sample,
        [field for field in TRIP_FIELDS if field.name in value_columns],
        keep=[*strata, "weight"],
    )

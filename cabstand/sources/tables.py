"""Readers for input tables stored in a single directory, each as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.filters import in_source_months
from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.operators.joins import join_lookup
from cabstand.operators.spreading import with_position
from cabstand.schema import DROPOFF, TRIP_FIELDS, ZONE_FIELDS, conform
from cabstand.sources.monthly_files import ANY_FILE_AGE, source_months

# One table per schema version of the monthly files, oldest first.
TRIP_TABLES = ("trips_legacy", "trips_raw", "trips_recent")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1024**4
) -> DataFrame:
    """Stream a table's existing and newly added files, about `batch_bytes` per micro-batch."""
    schema = read_table(spark, data_dir, name).schema
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **ANY_FILE_AGE)
        .parquet(pattern)
    )


def read_all_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trip tables of all schema versions without filling nulls. Missing columns are null."""
    tables = (read_table(spark, data_dir, name) for name in TRIP_TABLES)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def conform_period_trips(
    raw_trips: DataFrame, period: Period = REPORT_PERIOD, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter trips to `period` and conform them for analysis, leaving missing dropoff times null."""
    fields = [
        replace(field, fill=None) if field.name == DROPOFF else field
        for field in TRIP_FIELDS
    ]
    return conform(raw_trips.filter(period.holds_pickup()), fields, keep)


def read_period(
    spark: SparkSession, data_dir: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read the trips in `REPORT_PERIOD`, conformed by `conform_period_trips`.

    `predicate` is applied to the raw values so it can be pushed down to the scan.
    """
    return conform_period_trips(
        read_table(spark, data_dir, "trips_raw").filter(predicate)
    )


def read_latest_revisions(
    spark: SparkSession, data_dir: str, *, positions: bool = False
) -> DataFrame:
    """Read the rows of the latest revision of each reissued month.

    Set `positions` if the rows will be written, so that duplicates of a row can be distributed across tasks.
    """
    reissued = read_table(spark, data_dir, "trips_reissued")
    latest_revisions = reissued.groupBy("source_month").agg(
        F.max("revision").alias("revision")
    )
    trips = with_position(reissued) if positions else reissued
    return join_lookup(
        trips, latest_revisions, ["source_month", "revision"], "left_semi"
    )


def read_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `trips_raw`, replacing each reissued month with its latest revision."""
    reissues = read_latest_revisions(spark, data_dir).drop("revision")
    return (
        read_table(spark, data_dir, "trips_raw")
        .filter(~in_source_months(source_months(reissues)))
        .unionByName(reissues)
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform the zone lookup table."""
    return conform(read_table(spark, data_dir, "taxi_zones"), ZONE_FIELDS)

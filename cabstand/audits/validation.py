"""Pre-load validation: invalid rows are quarantined with a reason instead of being filled with defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.filters import in_source_months
from cabstand.operators.spreading import with_position
from cabstand.schema import (
    DROPOFF,
    PICKUP,
    TRIP_FIELDS,
    is_finite_sql,
    with_declared_types,
)
from cabstand.session import run_jobs_concurrently
from cabstand.sources.monthly_files import source_months
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.staging import stage_trips

ACCEPTED = "accepted"
QUARANTINE_TABLE = "quarantined_trips"

# Inclusive range of valid years for meter timestamps.
FIRST_YEAR, LAST_YEAR = 1970, 2105


def verdict() -> Column:
    """Return the first rule a raw trip fails ('non_finite', 'bad_time', 'missing_required'), or 'accepted'.

    Refunds, outliers and out-of-month rows are well-formed, so they are accepted.
    """
    non_finite = [
        f"NOT {is_finite_sql(field.name)}"
        for field in TRIP_FIELDS
        if field.type == "double"
    ]
    bad_time = [
        f"(year({name}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}) IS NOT TRUE"
        for name in (PICKUP, DROPOFF)
    ]
    missing = [
        f"{field.name} IS NULL" for field in TRIP_FIELDS if field.fill is not None
    ]
    rules = {
        "non_finite": non_finite,
        "bad_time": bad_time,
        "missing_required": missing,
    }
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{name}'"
        for name, conditions in rules.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{ACCEPTED}' END")


def with_validation_status(raw_trips: DataFrame) -> DataFrame:
    """Add a `verdict` column to raw trips of any source schema. Missing columns are treated as null."""
    return with_declared_types(with_position(raw_trips), TRIP_FIELDS).withColumn(
        "verdict", verdict()
    )


def quarantine_invalid_trips(warehouse: Warehouse, raw_trips: DataFrame) -> DataFrame:
    """Write invalid trips to `QUARANTINE_TABLE` and return the valid ones.

    `raw_trips` must contain complete files, as rows previously quarantined from those files are replaced.
    """
    validated = with_validation_status(raw_trips)
    is_accepted = F.col("verdict") == ACCEPTED
    warehouse.set_aside(
        QUARANTINE_TABLE, validated.filter(~is_accepted), source_months(raw_trips)
    )
    return validated.filter(is_accepted).drop("verdict")


def store_validated(warehouse: Warehouse, raw_trips: DataFrame) -> DataFrame:
    """Store the valid trips from complete files, and write the rest unchanged to `QUARANTINE_TABLE`.

    Both writes replace earlier rows from the same files. Returns the stored `row_count` per file and `verdict`.
    """
    validated = with_validation_status(raw_trips)
    is_accepted = F.col("verdict") == ACCEPTED
    months = source_months(raw_trips)

    def store_accepted() -> None:
        with warehouse.trips.change() as change:
            change.drop_files(months)
            stage_trips(change, warehouse.as_stored(validated.filter(is_accepted)))

    def store_rejected() -> DataFrame:
        return warehouse.set_aside(
            QUARANTINE_TABLE, validated.filter(~is_accepted), months
        )

    _, quarantined = run_jobs_concurrently(
        warehouse.spark, store_accepted, store_rejected
    )
    return (
        warehouse.trips.read()
        .select("source_month", F.lit(ACCEPTED).alias("verdict"))
        .union(quarantined.select("source_month", "verdict"))
        .filter(in_source_months(months))
        .groupBy("source_month", "verdict")
        .agg(F.count("*").alias("row_count"))
    )

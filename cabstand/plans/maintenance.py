"""Routine warehouse maintenance: validate and merge corrections, deduplicate, and report the row distribution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cabstand.audits.files import month_distribution
from cabstand.audits.validation import quarantine_invalid_trips
from cabstand.sources.monthly_files import Source, list_files, read_schema_groups
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.upkeep import merge_corrections, deduplicate_trips


def read_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Union every file and revision in `source` without filling defaults. Columns missing from a file are null."""
    if not (schema_groups := read_schema_groups(spark, list_files(spark, source))):
        raise FileNotFoundError(f"{source} has no monthly file.")
    dfs = (group.rows for group in schema_groups)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def maintain(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Quarantine invalid corrections, merge the valid ones, deduplicate trips, and return row counts per month.

    Each step is a single idempotent table change, so a failed run leaves the tables readable and can be
    completed by rerunning it.
    """
    merge_corrections(warehouse, quarantine_invalid_trips(warehouse, corrections))
    deduplicate_trips(warehouse)
    return month_distribution(warehouse.trips.read())

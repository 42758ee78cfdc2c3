"""Verify stored trips against their source files using row checksums, without shuffling trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.schema import TRIP_COLUMNS, TRIP_FIELDS


def _compute_control_totals(trips: DataFrame, prefix: str) -> DataFrame:
    """Compute each file's row count, total cents and an order-independent checksum that reflects duplicates."""
    # xxhash64 skips nulls, so hash null flags too, to detect a value shifted into an adjacent null column.
    null_flags = [F.isnull(field.name) for field in TRIP_FIELDS if field.fill is None]
    return trips.groupBy("source_month").agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(to_hundredths("total_amount")).alias(f"{prefix}_cents"),
        F.sum(F.xxhash64(*TRIP_COLUMNS, *null_flags).cast("decimal(28, 0)")).alias(
            f"{prefix}_checksum"
        ),
    )


def verify_files(source_trips: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Compare conformed `source_trips` with `stored_trips` on all declared columns, per source month.

    Returns `file_rows`, `stored_rows`, `revenue_gap` (file minus table) and a `finding`: 'ok', 'differs',
    'not_loaded' or 'no_file'.
    """
    finding_sql = (
        "CASE WHEN stored_rows IS NULL THEN 'not_loaded' WHEN file_rows IS NULL THEN 'no_file' "
        "WHEN file_rows = stored_rows AND file_checksum = stored_checksum THEN 'ok' ELSE 'differs' END"
    )
    return (
        _compute_control_totals(source_trips, "file")
        .join(_compute_control_totals(stored_trips, "stored"), "source_month", "full")
        .selectExpr(
            "source_month",
            "zeroifnull(file_rows) AS file_rows",
            "zeroifnull(stored_rows) AS stored_rows",
            "(zeroifnull(file_cents) - zeroifnull(stored_cents)) / 100 AS revenue_gap",
            f"{finding_sql} AS finding",
        )
        .orderBy("source_month")
    )

"""Audit jobs over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.audits import charges, copies, files, stability, zones
from cabstand.audits.validation import store_validated
from cabstand.audits.verification import verify_files
from cabstand.schema import conform_trips
from cabstand.sources.tables import (
    read_all_trip_tables,
    read_corrected,
    read_period,
    read_table,
    read_zones,
    conform_period_trips,
)
from cabstand.warehouse.catalog import scratch_warehouse


def month_row_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across pickup months and zones."""
    return files.month_distribution(
        conform_trips(read_table(spark, data_dir, "trips_raw"))
    )


def stray_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's out-of-month rows, which make overwriting by pickup month unsafe."""
    return files.stray_rows(read_all_trip_tables(spark, data_dir))


def reload_risk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that rerunning each month's drop-and-insert load would lose or duplicate, with the revenue impact."""
    return files.assess_reload_risk(
        conform_trips(read_table(spark, data_dir, "trips_raw"))
    )


def column_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, non-finite values and ranges for each measure and code column per file."""
    return files.profile_columns(read_all_trip_tables(spark, data_dir))


def file_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure file-to-file distribution shift in payment method, passenger count, price, hour and zone."""
    return stability.compute_distribution_shift(
        conform_trips(read_all_trip_tables(spark, data_dir))
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how early- and late-arriving rows in other files restated each reporting month's trips and revenue."""
    return stability.compute_restatements(
        conform_period_trips(
            read_table(spark, data_dir, "trips_raw"), keep=["source_month"]
        )
    )


def verify_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files and verify the table against the current ones, including corrected and recent files."""
    warehouse = scratch_warehouse(spark)
    warehouse.append_trips(read_table(spark, data_dir, "trips_raw"))
    corrected = read_corrected(spark, data_dir)
    recent = read_table(spark, data_dir, "trips_recent")
    return verify_files(
        conform_trips(corrected).union(conform_trips(recent)), warehouse.trips.read()
    )


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid trips, quarantine the rest, and count rows per file and validation status."""
    return store_validated(
        scratch_warehouse(spark), read_table(spark, data_dir, "trips_raw")
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated trips and report cross-file and within-file duplicate counts per file."""
    return copies.deduplicate(
        scratch_warehouse(spark), read_table(spark, data_dir, "trips_raw")
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each corrected file against its previous version."""
    return copies.diff_reissued_files(
        read_table(spark, data_dir, "trips_raw"),
        read_table(spark, data_dir, "trips_reissued"),
    )


def filter_impact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what the plausibility filters exclude per reporting month, to explain discrepancies between reports."""
    return charges.summarize_filter_impact(read_period(spark, data_dir))


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with their component charges per vendor and reporting month."""
    return charges.reconcile_fares(read_period(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips net of refunds for each reporting month."""
    return charges.match_refunds(read_period(spark, data_dir))


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag location IDs missing from the lookup and zones that no trip references."""
    return zones.check_zone_coverage(
        read_all_trip_tables(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each lookup version and the number of trips they would relabel."""
    trips = read_table(spark, data_dir, "trips_raw")
    csv_lines = read_table(spark, data_dir, "zone_csv_lines")
    return zones.assess_refresh_impact(trips, read_zones(spark, data_dir), csv_lines)

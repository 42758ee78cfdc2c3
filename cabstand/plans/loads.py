"""Load strategies for monthly trip files.

`load_month` and `catch_up` overwrite by pickup month. Files also contain out-of-month rows, which
these two functions can lose or duplicate when a month is reloaded. The other loads overwrite by
source month (the month of the file a row came from) and are idempotent.

A load fails before modifying any stored rows if a file is unreadable. Loads by source month also fail if the
staged row counts do not match the source files. In `catch_up`, failures are isolated per month. All loads
record their months in the run log, which `resume` uses to find the pending ones.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.filters import in_source_months
from cabstand.functions.times import month_of, month_range
from cabstand.operators.spreading import POSITION
from cabstand.plans.attempts import (
    RetryPolicy,
    load_months_with_retries,
    record_success,
)
from cabstand.session import run_jobs_concurrently, create_local_df
from cabstand.sources.monthly_files import (
    MonthlyFile,
    Source,
    list_latest_files,
    file_name,
    file_fingerprints,
    read_files,
    source_months,
)
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.inspection import monthly_row_counts, control_totals
from cabstand.warehouse.staging import (
    is_out_of_month,
    stage_side_table,
    stage_except,
    stage_trips,
    with_pickup_month,
)
from cabstand.warehouse.upkeep import pickup_partitions

log = logging.getLogger(__name__)

# The table where `backfill` writes rows dated outside their source month.
OUT_OF_MONTH_TABLE = "stray_trips"

_SYNCED_COLUMNS = "source_month int, stamp bigint, row_count bigint"


class RowCountError(RuntimeError):
    """The staged row counts do not match the source files."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts per loaded YYYYMM month, months with no file, skipped months, and errors per failed month."""

    rows: dict[int, int]
    missing: list[int] = field(default_factory=list)
    skipped: list[int] = field(default_factory=list)
    failed: dict[int, Exception] = field(default_factory=dict)


def validate_row_counts(expected: Mapping[int, int], staged_df: DataFrame) -> None:
    """Raise `RowCountError` unless `staged_df` has the `expected` row count for each source month."""
    actual = monthly_row_counts(staged_df, "source_month", expected)
    if mismatches := {
        month: (count, expected[month])
        for month, count in actual.items()
        if count != expected[month]
    }:
        raise RowCountError(
            f"Rows written and rows expected differ for these months: {mismatches}"
        )


def _read(
    warehouse: Warehouse, files: Sequence[MonthlyFile]
) -> tuple[DataFrame, list[int]]:
    """Read `files` with the trip table's schema, and return the DataFrame and the sorted source months."""
    trips = read_files(warehouse.spark, files, warehouse.trip_fields(), keep=[POSITION])
    return with_pickup_month(trips), sorted({file.month for file in files})


def _find_missing_months(
    requested_months: Sequence[int], found_months: Sequence[int]
) -> list[int]:
    if missing_months := sorted(set(requested_months) - set(found_months)):
        log.warning("These months have no file: %s", missing_months)
    return missing_months


def catch_up(
    warehouse: Warehouse,
    source: Source,
    first_month: int,
    last_month: int,
    retries: RetryPolicy = RetryPolicy(),
) -> LoadReport:
    """For each month from `first_month` to `last_month`, drop its pickup partitions and insert its whole file.

    The result matches loading the months sequentially in ascending order. That would delete exactly the rows whose
    pickup month is loaded after their source month, so batched loads filter those rows out before writing.
    A month with a missing or unreadable file changes nothing and does not block the others. The report contains the
    stored row count of each loaded pickup month.
    """

    def drop_and_insert(files: Sequence[MonthlyFile]) -> None:
        trips, months = _read(warehouse, files)
        is_overwritten_later = F.col("pickup_month").isin(months) & (
            F.col("pickup_month") > F.col("source_month")
        )
        with warehouse.trips.change() as change:
            change.drop(pickup_partitions(warehouse, months))
            stage_trips(change, trips.filter(~is_overwritten_later))

    requested_months = month_range(first_month, last_month)
    errors = load_months_with_retries(
        warehouse, source, requested_months, drop_and_insert, retries, "scheduled"
    )
    stored_counts = monthly_row_counts(
        warehouse.trips.read(), "pickup_month", set(requested_months) - errors.keys()
    )
    log.info(
        "Replaced these pickup months of %s, which now hold: %s",
        warehouse.trips.name,
        stored_counts,
    )
    failed = {
        month: error
        for month, error in errors.items()
        if not isinstance(error, FileNotFoundError)
    }
    return LoadReport(
        stored_counts,
        _find_missing_months(requested_months, [*stored_counts, *failed]),
        failed=failed,
    )


def load_month(
    warehouse: Warehouse,
    source: Source,
    interval_start: date,
    retries: RetryPolicy = RetryPolicy(),
) -> int:
    """Load the month containing a scheduled run's `interval_start`, and return that pickup month's row count."""
    month = month_of(interval_start)
    report = catch_up(warehouse, source, month, month, retries)
    if month not in report.rows:
        raise report.failed.get(
            month, FileNotFoundError(f"{source} has no {file_name(month)}.")
        )
    return report.rows[month]


def reload_files(warehouse: Warehouse, files: Sequence[MonthlyFile]) -> LoadReport:
    """Run `replace_files` and record the loaded months in the run log."""
    started_at = datetime.now()
    report = replace_files(warehouse, files)
    if report.rows:
        record_success(warehouse, report.rows, started_at)
    return report


def replace_files(warehouse: Warehouse, files: Sequence[MonthlyFile]) -> LoadReport:
    """Load `files` in full, replacing all rows from their earlier revisions, and report the row count per file."""
    trips, months = _read(warehouse, files)
    # This count reads no data columns, so it is answered from the Parquet footers.
    row_counts = monthly_row_counts(trips, "source_month", months)
    if months:
        with warehouse.trips.change() as change:
            change.drop_files(months)
            stage_trips(change, trips)
            validate_row_counts(row_counts, change.staged())
        log.info(
            "Stored these files and rows in %s: %s", warehouse.trips.name, row_counts
        )
    return LoadReport(row_counts)


def stored_source_months(warehouse: Warehouse) -> set[int]:
    """Return the source months in the trip table, without a scan if it is partitioned by source month."""
    trips_table = warehouse.trips
    if "source_month" in trips_table.partition_by:
        return set(trips_table.partition_values("source_month"))
    return set(source_months(trips_table.read()))


def load_new_months(warehouse: Warehouse, source: Source) -> LoadReport:
    """Load the source months that have no rows in the table yet. Other files are not opened, even if modified."""
    warehouse.trips.recover()
    source_files = list_latest_files(warehouse.spark, source)
    stored_months = stored_source_months(warehouse)
    report = reload_files(
        warehouse, [file for file in source_files if file.month not in stored_months]
    )
    return LoadReport(
        report.rows,
        skipped=sorted(stored_months & {file.month for file in source_files}),
    )


def sync_files(warehouse: Warehouse, source: Source) -> LoadReport:
    """Incrementally load the latest revision of every month in `source`, opening only the files to be loaded.

    A month is skipped if both its file fingerprint and its row count in the table are unchanged since the
    last sync. A monthly run therefore loads only one month, regardless of how much history there is.
    """
    spark = warehouse.spark
    state_table = warehouse.table_for("synced_files", _SYNCED_COLUMNS)
    for table in (warehouse.trips, state_table):
        table.recover()
    files = list_latest_files(spark, source)
    fingerprints = file_fingerprints(spark, files)
    sync_state = {
        month: (fingerprint, count)
        for month, fingerprint, count in state_table.read().collect()
    }
    stored_counts = monthly_row_counts(
        warehouse.trips.read(), "source_month", sync_state.keys() & fingerprints.keys()
    )
    unchanged_months = [
        month
        for month, count in stored_counts.items()
        if sync_state[month] == (fingerprints[month], count)
    ]

    loaded_counts = reload_files(
        warehouse, [file for file in files if file.month not in unchanged_months]
    ).rows
    if loaded_counts:
        # Write the sync state after the data: if the job stops in between, the next run reloads the same months.
        sync_state |= {
            month: (fingerprints[month], count)
            for month, count in loaded_counts.items()
        }
        state_df = create_local_df(
            spark,
            ((month, *state) for month, state in sync_state.items()),
            _SYNCED_COLUMNS,
        )
        state_table.replace_all(state_df.coalesce(1))
    return LoadReport(loaded_counts, skipped=unchanged_months)


def backfill(
    warehouse: Warehouse, source: Source, first_month: int, last_month: int
) -> LoadReport:
    """Load the files from `first_month` to `last_month`, keeping only trips picked up in their source month.

    Out-of-month rows go to `OUT_OF_MONTH_TABLE`. Neither table changes unless the combined row counts match
    each source file. The report contains the source row counts.
    """
    started_at = datetime.now()
    requested_months = month_range(first_month, last_month)
    trips, months = _read(
        warehouse, list_latest_files(warehouse.spark, source, requested_months)
    )
    with warehouse.trips.change() as change:
        change.drop_files(months)
        row_counts, out_of_month_df = run_jobs_concurrently(
            warehouse.spark,
            lambda: monthly_row_counts(trips, "source_month", months),
            lambda: stage_except(change, trips, is_out_of_month()),
        )
        with warehouse.side_table(
            OUT_OF_MONTH_TABLE, out_of_month_df
        ).change() as side_table_change:
            run_jobs_concurrently(
                warehouse.spark,
                lambda: validate_row_counts(
                    row_counts, change.staged().unionByName(out_of_month_df)
                ),
                lambda: stage_side_table(side_table_change, out_of_month_df, months),
            )
    record_success(warehouse, months, started_at)
    log.info(
        "Backfilled these files and rows into %s: %s", warehouse.trips.name, row_counts
    )
    return LoadReport(row_counts, _find_missing_months(requested_months, months))


def backfill_summary(warehouse: Warehouse, report: LoadReport) -> DataFrame:
    """Return the rows read, rows stored, out-of-month rows and stored revenue for each backfilled file."""
    source_counts_df = create_local_df(
        warehouse.spark, report.rows.items(), "source_month int, rows_read bigint"
    )
    month_filter = in_source_months(report.rows)
    stored_totals_df = control_totals(
        warehouse.trips.read().filter(month_filter), "source_month"
    )
    out_of_month_counts_df = (
        warehouse.read(OUT_OF_MONTH_TABLE)
        .filter(month_filter)
        .groupBy("source_month")
        .count()
    )
    return (
        source_counts_df.join(stored_totals_df, "source_month", "left")
        .join(out_of_month_counts_df, "source_month", "left")
        .selectExpr(
            "source_month",
            "rows_read",
            "row_count AS rows_stored",
            "count AS stray_rows",
            "total_revenue",
        )
        .fillna(0)
    )

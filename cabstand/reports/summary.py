"""The report summary: facts pre-aggregated, in a single scan of the trips, to the grains the datasets need.

Its size scales with the number of days and zones rather than trips. A warehouse stores it per pickup month,
so after a load only the months whose files have changed are rescanned.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import REPORT_PERIOD, Period, month_of
from cabstand.reports.datasets import DATASETS
from cabstand.reports.facts import ADDITIVE_COLUMNS, to_facts
from cabstand.schema import ROUTE
from cabstand.scratch import materialize
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.table import StoredTable

log = logging.getLogger(__name__)

SUMMARY_TABLE = "report_summary"

# The grouping set for each grain. All dimensions of a dataset must belong to a single grain.
GRAINS = {
    "time": ("month", "trip_date", "day_of_week", "pickup_hour", "payment_method"),
    "route": ROUTE,
    "size": ("passengers", "bucket_order", "distance_miles"),
}


def summarize(
    trips: DataFrame,
    names: Collection[str] = tuple(DATASETS),
    by: Sequence[str] = (),
    sums: Collection[str] = ADDITIVE_COLUMNS,
) -> DataFrame:
    """Aggregate conformed trips to each `grain` the named datasets need, also grouping by the `by` columns.

    Measures not listed in `sums` are null, so their source columns are pruned from the scan.
    """
    agg_exprs = (
        (F.sum(name) if name in sums else F.lit(None).cast("double")).alias(name)
        for name in ADDITIVE_COLUMNS
    )
    required_dims = {
        dimension for name in names for dimension in DATASETS[name].dimensions
    }
    grains = {
        grain: [name for name in dimensions if name in required_dims]
        for grain, dimensions in GRAINS.items()
    }
    grains = {grain: dimensions for grain, dimensions in grains.items() if dimensions}
    grain_label = F.coalesce(
        *(
            F.when(F.grouping(dimensions[0]) == 0, grain)
            for grain, dimensions in grains.items()
        )
    )
    return (
        to_facts(trips, *by)
        .groupingSets(
            [[*by, *dimensions] for dimensions in grains.values()],
            *by,
            *chain(*grains.values()),
        )
        .agg(grain_label.alias("grain"), *agg_exprs)
    )


def datasets_from_summary(
    summary: DataFrame, names: Collection[str] = tuple(DATASETS)
) -> dict[str, DataFrame]:
    """Build each named dataset from the matching grain of a summary."""

    def build_dataset(name: str) -> DataFrame:
        (grain,) = (
            grain
            for grain, dimensions in GRAINS.items()
            if set(DATASETS[name].dimensions) <= set(dimensions)
        )
        return DATASETS[name].build(summary.filter(f"grain = '{grain}'"))

    return {name: build_dataset(name) for name in names}


def build_datasets(
    trips: DataFrame,
    names: Collection[str] = tuple(DATASETS),
    sums: Collection[str] = ADDITIVE_COLUMNS,
) -> dict[str, DataFrame]:
    """Build the named datasets (all ten by default) from a single scan of conformed trips."""
    return datasets_from_summary(materialize(summarize(trips, names, sums=sums)), names)


@dataclass(frozen=True)
class MonthlySummary:
    """A warehouse's summary, the pickup months `scanned` for it, and those whose stored aggregates were `outdated`."""

    rows: DataFrame
    scanned: list[int]
    outdated: list[int]


def _month_fingerprints(warehouse: Warehouse, period: Period) -> dict[int, int]:
    """Map each stored month in the period to a hash of its file paths, file sizes and any period boundary in it."""
    month = F.col("pickup_month")
    start_bound = F.when(month == month_of(period.first_day), f"from {period.start}")
    end_bound = F.when(month == month_of(period.end), f"until {period.end}")
    fingerprint = F.bit_xor(F.xxhash64("path", "length", start_bound, end_bound))
    files = warehouse.trips.data_files().filter(period.holds_month("pickup_month"))
    return dict(files.groupBy(month).agg(fingerprint).collect())


def _get_summary_table(warehouse: Warehouse) -> StoredTable:
    schema_df = summarize(warehouse.trips.read(), by=["pickup_month"]).selectExpr(
        "*", "0L AS stamp"
    )
    return warehouse.table_for(SUMMARY_TABLE, schema_df, sort_by=["grain"])


def _build_incremental_summary(
    sums: StoredTable, warehouse: Warehouse, period: Period
) -> MonthlySummary:
    """Reuse the stored aggregates that are still valid and recompute the other months in the period.

    Each month's aggregates are stored with a fingerprint of their source files, so changes are detected
    regardless of which job modified the trips.
    """
    trips = warehouse.scan_trips(period)
    fingerprints = _month_fingerprints(warehouse, period)
    month = F.col("pickup_month")
    stored_fingerprints = dict(sums.read().select(month, "stamp").distinct().collect())
    valid_months = sorted(
        key for key, _ in stored_fingerprints.items() & fingerprints.items()
    )
    months_to_scan = sorted(fingerprints.keys() - valid_months)
    stale_months = sorted(stored_fingerprints.keys() - valid_months)

    fingerprint = F.map_from_arrays(
        F.lit(list(fingerprints)), F.lit(list(fingerprints.values()))
    ).cast("map<int, bigint>")[month]
    recomputed = summarize(
        trips.filter(month.isin(months_to_scan)), by=["pickup_month"]
    ).withColumn("stamp", fingerprint)
    return MonthlySummary(
        sums.read().filter(month.isin(valid_months)).unionByName(recomputed),
        months_to_scan,
        stale_months,
    )


def current_summary(
    warehouse: Warehouse, period: Period = REPORT_PERIOD
) -> MonthlySummary:
    """Return an up-to-date summary of the period's trips, scanning only months changed since the last refresh."""
    summary_table = _get_summary_table(warehouse)
    summary_table.require_complete()
    return _build_incremental_summary(summary_table, warehouse, period)


def refresh_summary(
    warehouse: Warehouse, period: Period = REPORT_PERIOD
) -> MonthlySummary:
    """Like `current_summary`, but also write the result to `SUMMARY_TABLE` to avoid rescanning the same months."""
    summary_table = _get_summary_table(warehouse)
    summary_table.recover()
    summary = _build_incremental_summary(summary_table, warehouse, period)
    if summary.scanned or summary.outdated:
        summary_table.replace_all(summary.rows)
    log.info("Summed these pickup months anew: %s", summary.scanned)
    return replace(summary, rows=summary_table.read())

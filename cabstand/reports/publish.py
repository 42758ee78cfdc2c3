"""Publish datasets and chart tables to a warehouse, so that serving a report never scans trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.reports.charts import (
    REPORTS,
    build_charts,
    build_report,
    get_report_charts,
)
from cabstand.reports.datasets import DATASETS, monthly_trips
from cabstand.reports.facts import additive_sums, to_facts
from cabstand.reports.summary import (
    build_datasets,
    datasets_from_summary,
    refresh_summary,
)
from cabstand.scratch import materialize
from cabstand.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class PublishResult:
    """The published table names and the pickup months (YYYYMM) scanned to build them."""

    tables: list[str]
    scanned: list[int]


def publish_datasets(warehouse: Warehouse, trips: DataFrame) -> dict[str, DataFrame]:
    """Build all ten datasets from `trips` and publish each as a table of the same name."""
    return warehouse.publish(build_datasets(trips))


def publish_charts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build and publish the charts of all reports from the already published datasets."""
    datasets = {name: warehouse.published(name) for name in DATASETS}
    return warehouse.publish(build_charts(get_report_charts(*REPORTS), datasets))


def publish_report(
    warehouse: Warehouse, trips: DataFrame, report: str
) -> dict[str, DataFrame]:
    """Build one report's charts from `trips` and publish each as a table of the same name."""
    return warehouse.publish(build_report(trips, report))


def publish_all(warehouse: Warehouse, period: Period = REPORT_PERIOD) -> PublishResult:
    """Publish all datasets and charts from the stored trips, scanning only months changed since the last refresh."""
    summary = refresh_summary(warehouse, period)
    datasets = warehouse.publish(datasets_from_summary(summary.rows))
    return PublishResult([*datasets, *publish_charts(warehouse)], summary.scanned)


def refresh_monthly_trips(
    warehouse: Warehouse, trips: DataFrame, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Incrementally refresh `current_monthly_trips` from the conformed trips of complete source files.

    Partial aggregates per file and month are stored in a separate table. A corrected file replaces its partials,
    and only the months affected by either version are recomputed, without reading any other trips. Returns the
    stored dataset with a `refreshed` column that flags those months.
    """
    # Keep out-of-period trips under a null month, so a file with only such trips still replaces its partials.
    new_partials = materialize(
        to_facts(
            trips.withColumn("reported", period.holds_pickup()),
            "source_month",
            "reported",
        )
        .groupBy(
            "source_month", F.when(F.col("reported"), F.col("month")).alias("month")
        )
        .agg(*additive_sums("trips", "revenue_cents", "distance_hundredths"))
    )
    partials_table = warehouse.table_for("monthly_trips_by_file", new_partials)
    monthly_table = warehouse.table_for(
        "current_monthly_trips", monthly_trips(new_partials)
    )
    for table in (monthly_table, partials_table):
        table.recover()

    stale_partials = partials_table.read().join(
        new_partials, "source_month", "left_semi"
    )
    months = [
        month
        for (month,) in stale_partials.unionByName(new_partials)
        .select("month")
        .dropna()
        .distinct()
        .collect()
    ]
    is_affected = F.col("month").isin(months)
    merged_partials = (
        partials_table.read()
        .join(new_partials, "source_month", "left_anti")
        .unionByName(new_partials)
    )
    recomputed = monthly_trips(merged_partials.filter(is_affected))

    # Write the partials last, so a retry after a failure between the two writes finds the same affected months.
    monthly_table.replace_all(
        monthly_table.read()
        .filter(~is_affected)
        .unionByName(recomputed)
        .orderBy("month")
    )
    partials_table.replace_all(merged_partials)
    return monthly_table.read().withColumn("refreshed", is_affected)

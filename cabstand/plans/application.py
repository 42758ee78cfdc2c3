"""The end-to-end pipeline, from a directory of source files to published reports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.plans.loads import LoadReport, sync_files
from cabstand.plans.zones import ZoneReport, refresh_zones
from cabstand.reports.publish import PublishResult, publish_all
from cabstand.sources.monthly_files import Source
from cabstand.warehouse.catalog import Warehouse, open_warehouse


@dataclass(frozen=True)
class RunReport:
    """The load and publish results of a pipeline run."""

    warehouse: Warehouse = field(repr=False)
    zones: ZoneReport
    trips: LoadReport
    published: PublishResult


def run_pipeline(
    spark: SparkSession,
    source: Source,
    root: str,
    period: Period = REPORT_PERIOD,
    **options,
) -> RunReport:
    """Set up the warehouse at `root`, load the `source` directory into it, and publish datasets and charts.

    The latest revision of each month is loaded and its row count validated against the source file. Runs are
    idempotent and incremental: later runs load and scan only what has changed. With multiple source directories,
    the zone lookup is read from the first. `options` are passed to `open_warehouse`.
    """
    warehouse = open_warehouse(spark, root, **options)
    zone_report = refresh_zones(
        warehouse, source if isinstance(source, str) else source[0]
    )
    load_report = sync_files(warehouse, source)
    return RunReport(
        warehouse, zone_report, load_report, publish_all(warehouse, period)
    )

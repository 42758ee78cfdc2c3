"""Statistics for stored tables: row counts, revenue, time range, files and sort order."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.amounts import exact_sum
from cabstand.functions.labels import format_bytes
from cabstand.schema import PICKUP
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.table import StoredTable


def monthly_row_counts(
    df: DataFrame, month_col: str, months: Collection[int]
) -> dict[int, int]:
    """Count rows by `month_col` for the given YYYYMM `months`, returning zero for months with no rows."""
    counts = (
        dict(
            df.filter(F.col(month_col).isin(*months))
            .groupBy(month_col)
            .count()
            .collect()
        )
        if months
        else {}
    )
    return {month: counts.get(month, 0) for month in sorted(months)}


def control_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals (`row_count` and `total_revenue`) for conformed trips, grouped by `keys`."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def monthly_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the trip table's control totals by source month and pickup month."""
    return control_totals(warehouse.trips.read(), "source_month", "pickup_month")


def pickup_range(warehouse: Warehouse) -> DataFrame:
    """Return `earliest_trip` and `latest_trip` (null for an empty table), scanning only the first and last month."""
    months = warehouse.trips.partition_values("pickup_month")
    boundary_months_df = warehouse.trips.read().filter(
        F.col("pickup_month").isin(months[:1] + months[-1:])
    )
    return boundary_months_df.agg(
        F.min(PICKUP).alias("earliest_trip"), F.max(PICKUP).alias("latest_trip")
    )


def table_health(warehouse: Warehouse) -> DataFrame:
    """Report row count, time range, monthly skew, file count and disk usage for the trip and zone tables.

    Row counts come from Parquet footers and sizes from the file listing, so this is cheap at any table size.
    """

    def get_disk_usage(table: StoredTable) -> DataFrame:
        return table.data_files().selectExpr(
            "count(*) AS files", "sum(length) AS bytes"
        )

    trips = warehouse.trips
    zones = warehouse.zones
    row_count = F.count("*").alias("rows")
    metrics = {
        "trips": [
            trips.read().groupBy("pickup_month").agg(row_count),
            pickup_range(warehouse),
            get_disk_usage(trips),
        ],
        "taxi_zones": [zones.read().agg(row_count), get_disk_usage(zones)],
    }
    labeled_dfs = (
        df.withColumn("table_name", F.lit(name))
        for name, dfs in metrics.items()
        for df in dfs
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
        )
        .groupBy("table_name")
        .agg(
            F.expr("coalesce(sum(rows), 0) AS total_rows"),
            F.min("earliest_trip").alias("earliest_trip"),
            F.max("latest_trip").alias("latest_trip"),
            F.count("pickup_month").alias("pickup_months"),
            F.expr(
                "max(rows) FILTER (WHERE pickup_month IS NOT NULL) AS largest_month_rows"
            ),
            F.sum("files").alias("active_parts"),
            F.expr("coalesce(sum(bytes), 0) AS total_bytes"),
        )
        .withColumn("total_disk_size", format_bytes(F.col("total_bytes")))
    )


def _find_sorted_runs(stored_trips: DataFrame) -> DataFrame:
    """Collapse a file's consecutive rows with the same zone and non-decreasing pickups into runs during the scan.

    Each run has its `file`, starting `row_index`, row count (`rows`), and `first` and `last` pickup times.
    """

    def collapse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_id, row_index, zone, pickup = (
                column.to_numpy() for column in batch.columns[:4]
            )
            is_adjacent = (file_id[1:] == file_id[:-1]) & (
                row_index[1:] == row_index[:-1] + 1
            )
            continues_run = (
                is_adjacent & (zone[1:] == zone[:-1]) & (pickup[1:] >= pickup[:-1])
            )
            starts = np.flatnonzero(np.r_[True, ~continues_run])
            ends = np.r_[starts[1:], len(batch)]
            runs = batch.take(starts).append_column(
                "last", batch["first"].take(ends - 1)
            )
            yield runs.append_column("rows", pa.array(ends - starts))

    indexed_df = stored_trips.selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.row_index",
        "pulocationid",
        f"{PICKUP} AS first",
        "pickup_month",
    )
    return indexed_df.mapInArrow(
        collapse_runs, f"{indexed_df.schema.toDDL()}, last timestamp_ntz, rows bigint"
    )


def clustering_report(warehouse: Warehouse) -> DataFrame:
    """Report row, zone and file counts, time range and within-file sort order violations per pickup month.

    Only the first row of a run can be out of order, so this shuffles and compares runs instead of individual trips.
    """
    file_window = Window.partitionBy("pickup_month", "file").orderBy("row_index")
    previous_run_end = F.lag(F.expr("struct(pulocationid, last AS pickup)")).over(
        file_window
    )
    return (
        _find_sorted_runs(warehouse.trips.read())
        .withColumn(
            "misplaced",
            F.expr("struct(pulocationid, first AS pickup)") < previous_run_end,
        )
        .groupBy("pickup_month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("pulocationid").alias("zone_count"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
            F.count_if("misplaced").alias("out_of_order"),
            F.count_distinct("file").alias("file_count"),
        )
    )

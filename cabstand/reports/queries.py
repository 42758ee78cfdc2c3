"""Report jobs that read from a directory of input tables. All cover pickups within `REPORT_PERIOD`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.filters import is_plausible_distance, is_plausible_total
from cabstand.operators.top_rows import SortKey
from cabstand.reports import datasets, rollups
from cabstand.reports.adhoc import register_views, run_sql
from cabstand.reports.chart_queries import Metric, TimeAxis, metric_query, table_query
from cabstand.reports.dashboards import evaluate_dashboard, save_dashboard
from cabstand.reports.facts import to_facts
from cabstand.reports.publish import (
    publish_datasets,
    publish_report,
    refresh_monthly_trips,
)
from cabstand.reports.summary import datasets_from_summary, refresh_summary
from cabstand.schema import PICKUP, ROUTE, conform_trips
from cabstand.sources.monthly_files import source_months
from cabstand.sources.tables import (
    read_latest_revisions,
    read_period,
    read_table,
    read_zones,
    conform_period_trips,
)
from cabstand.warehouse.catalog import open_warehouse, scratch_warehouse

PAYMENT_SHARE_IN_BUSIEST_ZONES = """
    WITH paid AS (
        SELECT pulocationid, count(*) AS trips FROM report_trips WHERE payment_type = :payment_type GROUP BY ALL
    )
    SELECT pulocationid,
           coalesce(zone_name, '') AS zone_name,
           trip_count,
           coalesce(paid.trips, 0) AS paid_trips,
           coalesce(paid.trips, 0) / trip_count AS paid_share
    FROM top_pickup_locations
    LEFT JOIN paid USING (pulocationid)
    LEFT JOIN taxi_zones ON locationid = pulocationid
    ORDER BY trip_count DESC, pulocationid
"""

# An example of a user-defined dashboard.
TOLLS_DASHBOARD = {
    "datasets": {"daily_tolls": """
            SELECT day, coalesce(borough, '') AS borough, sum(trips) AS trips, sum(cents) / 100 AS tolls
            FROM (
                SELECT date(tpep_pickup_datetime) AS day, pulocationid,
                       count(*) AS trips, sum(rint(tolls_amount * 100)) AS cents
                FROM trips GROUP BY ALL
            )
            LEFT JOIN taxi_zones ON locationid = pulocationid
            GROUP BY ALL
        """},
    "charts": {
        "peak_daily_trips": {
            "dataset": "daily_tolls",
            "dimensions": [{"column": "day", "grain": "month"}, "borough"],
            "metrics": [{"column": "trips", "aggregate": "max"}],
        },
        "avg_daily_tolls": {
            "dataset": "daily_tolls",
            "dimensions": [{"column": "day", "grain": "year"}, "borough"],
            "metrics": [{"column": "tolls", "aggregate": "avg"}],
        },
        "top_toll_days": {
            "dataset": "daily_tolls",
            "columns": ["day", "borough", "tolls"],
            "order_by": [
                {"name": "tolls", "descending": True},
                {"name": "day"},
                {"name": "borough"},
            ],
            "row_limit": 25,
        },
    },
}


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_facts(read_period(spark, data_dir))


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, average fare and average distance by month."""
    return datasets.monthly_trips(_read_facts(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and tips by day."""
    return datasets.daily_revenue(_read_facts(spark, data_dir))


def payment_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by month and payment method."""
    return datasets.payment_type_monthly(_read_facts(spark, data_dir))


def fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and average tip percentage across the eight fare bands."""
    return datasets.fare_distribution(
        to_facts(read_period(spark, data_dir, is_plausible_total()))
    )


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average fare and average tip by pickup hour and day of week."""
    return datasets.hourly_patterns(_read_facts(spark, data_dir))


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 pickup zones by trip count."""
    return datasets.top_pickup_locations(_read_facts(spark, data_dir))


def top_dropoff_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 dropoff zones by trip count."""
    return datasets.top_dropoff_locations(_read_facts(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 routes by trip count."""
    return datasets.top_routes(_read_facts(spark, data_dir))


def passenger_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and average distance, fare and tip by passenger count."""
    return datasets.passenger_analysis(_read_facts(spark, data_dir))


def distance_vs_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average fare and tip by distance in whole miles."""
    return datasets.distance_vs_fare(
        to_facts(
            read_period(spark, data_dir, is_plausible_total() & is_plausible_distance())
        )
    )


def metric_query_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 weeks by peak daily trip count, with their average daily revenue."""
    metrics = [
        Metric("trip_count", "max", "peak_daily_trips"),
        Metric("total_revenue", "avg", "avg_daily_revenue"),
    ]
    dimensions = [TimeAxis("trip_date", "week", "week_start")]
    return metric_query(
        daily_revenue(spark, data_dir), dimensions, metrics, row_limit=100
    ).drop("place")


def costliest_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual trips by descending total amount, up to the result row limit."""
    tiebreakers = [PICKUP, *ROUTE, "trip_distance"]
    sort_keys = [SortKey("total_amount", descending=True), *map(SortKey, tiebreakers)]
    return table_query(
        read_period(spark, data_dir), ["total_amount", *tiebreakers], sort_keys
    )


def payment_methods_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts pivoted by payment method."""
    return rollups.payment_methods_wide(_read_facts(spark, data_dir))


def volume_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts as a 24 x 7 matrix of pickup hour by day of week."""
    return rollups.volume_heatmap_matrix(_read_facts(spark, data_dir))


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute aggregates for every combination of the year, borough and payment method filters."""
    return rollups.filter_cube(
        _read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def hourly_fare_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly fare chart's average of averages with the trip-weighted average."""
    return rollups.hourly_fare_weighted(_read_facts(spark, data_dir))


def adhoc_sql_over_datasets(
    spark: SparkSession, data_dir: str, payment_type: int = 2
) -> DataFrame:
    """Run an ad hoc SQL query for the share of one payment type (cash by default) in the top pickup zones."""
    raw_trips = read_table(spark, data_dir, "trips_raw")
    register_views(
        conform_trips(raw_trips),
        conform_period_trips(raw_trips),
        read_zones(spark, data_dir),
    )
    return run_sql(
        spark, PAYMENT_SHARE_IN_BUSIEST_ZONES, {"payment_type": payment_type}
    )


def materialize_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten datasets and return the row count and total trip count of each."""
    published = publish_datasets(scratch_warehouse(spark), read_period(spark, data_dir))
    agg_exprs = ["count(*) AS row_count", "coalesce(sum(trip_count), 0) AS trip_total"]
    return _union_with_label("dataset", published, dict.fromkeys(published, agg_exprs))


def refresh_monthly_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly dataset, then refresh only the months affected by corrected files."""
    warehouse = scratch_warehouse(spark)
    refresh_monthly_trips(
        warehouse, conform_trips(read_table(spark, data_dir, "trips_raw"))
    )
    return refresh_monthly_trips(
        warehouse, conform_trips(read_latest_revisions(spark, data_dir))
    )


def refresh_routes_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and summarize the trips, apply the corrected files, and rank routes by rescanning only changed months."""
    warehouse = scratch_warehouse(spark)
    revised_trips = read_latest_revisions(spark, data_dir, positions=True)
    warehouse.append_trips(read_table(spark, data_dir, "trips_raw"))
    refresh_summary(warehouse)
    warehouse.replace_trips(revised_trips, source_months(revised_trips))
    return datasets_from_summary(refresh_summary(warehouse).rows, ["top_routes"])[
        "top_routes"
    ]


def trip_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four charts on trip volume, revenue and payment methods, and return their data points."""

    def build_point_exprs(x: str, y: str, series: str = "''") -> list[str]:
        return [
            f"CAST({x} AS STRING) AS x",
            f"{series} AS series",
            f"CAST({y} AS DOUBLE) AS y",
        ]

    columns = {
        "monthly_trip_count": build_point_exprs("month", "trip_count"),
        "monthly_revenue_trend": build_point_exprs("month", "total_revenue"),
        "daily_trip_count": build_point_exprs("trip_date", "trip_count"),
        "payment_methods_over_time": build_point_exprs(
            "month", "trip_count", "payment_method"
        ),
    }
    return _union_with_label(
        "chart", _publish_scratch_report(spark, data_dir, "trip_volume"), columns
    )


def fare_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four charts on fares and tips, and return their data points."""

    def build_point_exprs(x: str, y: str) -> list[str]:
        return [f"CAST({x} AS STRING) AS x", f"CAST({y} AS DOUBLE) AS y"]

    columns = {
        "fare_amount_distribution": build_point_exprs("fare_bucket", "trip_count"),
        "tip_pct_by_fare_bucket": build_point_exprs("fare_bucket", "avg_tip_pct"),
        "avg_fare_by_hour": build_point_exprs("pickup_hour", "avg_fare"),
        "avg_fare_over_time": build_point_exprs("month", "avg_fare"),
    }
    return _union_with_label(
        "chart", _publish_scratch_report(spark, data_dir, "fare_analysis"), columns
    )


def geographic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four zone and route rankings, and return their ranked rows."""
    charts = _publish_scratch_report(spark, data_dir, "geographic")
    rankings = _union_with_label("chart", charts, dict.fromkeys(charts, ["*"]))
    return rankings.select(
        "chart",
        "place",
        *ROUTE,
        "trip_count",
        "avg_fare",
        "avg_distance",
        "total_revenue",
    )


def passenger_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four charts on passenger count, distance and weekly demand patterns, and return their data points."""

    def build_point_exprs(x: str, y: str, series: str = "''") -> list[str]:
        return [
            f"CAST({x} AS INT) AS x",
            f"CAST({series} AS STRING) AS series",
            f"CAST({y} AS DOUBLE) AS y",
        ]

    map_entries = ", ".join(
        f"'{name}', {name}"
        for name in ("trip_count", "avg_distance", "avg_fare", "avg_tip")
    )
    columns = {
        "trips_by_passengers": build_point_exprs("passengers", "trip_count"),
        "fare_vs_distance": build_point_exprs("distance_miles", "avg_fare"),
        "volume_heatmap": build_point_exprs("pickup_hour", "trip_count", "day_of_week"),
        "passenger_summary": [
            "passengers AS x",
            f"explode(map({map_entries})) AS (series, y)",
        ],
    }
    return _union_with_label(
        "chart", _publish_scratch_report(spark, data_dir, "passenger_distance"), columns
    )


def _publish_scratch_report(
    spark: SparkSession, data_dir: str, report: str
) -> dict[str, DataFrame]:
    return publish_report(
        scratch_warehouse(spark), read_period(spark, data_dir), report
    )


def _union_with_label(
    label: str, tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Union the selected columns of each table, with the source table's name in the `label` column."""
    labeled_dfs = (
        tables[name].select(F.lit(name).alias(label), *map(F.expr, exprs))
        for name, exprs in columns.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def saved_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a dashboard of tolls by borough, load more trips, and evaluate the dashboard by name."""
    warehouse = scratch_warehouse(spark)
    warehouse.append_trips(read_table(spark, data_dir, "trips_raw"))
    warehouse.zones.replace_all(read_zones(spark, data_dir))
    save_dashboard(warehouse, "tolls", TOLLS_DASHBOARD)
    warehouse.append_trips(read_table(spark, data_dir, "trips_recent"))

    # Reopen the warehouse under a different database name so that only state persisted in its directory is used.
    charts = evaluate_dashboard(
        open_warehouse(spark, str(warehouse.root), f"{warehouse.database}_later"),
        "tolls",
    )
    point_dfs = (
        chart.drop("place")
        .toDF("x", "series", "y")
        .selectExpr(f"'{name}' AS chart", "x", "series", "double(y) AS y")
        for name, chart in charts.items()
    )
    return reduce(DataFrame.union, point_dfs)

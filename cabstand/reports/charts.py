"""Chart definitions and chart data for the four reports. To add a report, add an entry to `REPORTS`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cabstand.operators.top_rows import SortKey
from cabstand.reports.chart_queries import (
    Metric,
    TimeAxis,
    metric_query,
    regroup,
    table_query,
)
from cabstand.reports.facts import required_sum_columns
from cabstand.reports.summary import build_datasets


@dataclass(frozen=True)
class SeriesChart:
    """A chart of one metric, grouped and sorted by its dimensions. Includes every point unless `row_limit` is set."""

    dataset: str
    dimensions: Sequence[str | TimeAxis]
    metric: Metric
    row_limit: int | None = None

    @property
    def measures(self) -> Sequence[str]:
        return [self.metric.column]

    def build(self, dataset: DataFrame) -> DataFrame:
        if self.row_limit is None:
            series_df = regroup(dataset, self.dimensions, [self.metric])
        else:
            series_df = metric_query(
                dataset, self.dimensions, [self.metric], self.row_limit
            ).drop("place")
        return series_df.orderBy(*series_df.columns[: len(self.dimensions)])


@dataclass(frozen=True)
class RankingChart:
    """A chart of the top N values of a dimension, ranked by a metric."""

    dataset: str
    dimension: str
    metric: Metric
    row_limit: int

    @property
    def measures(self) -> Sequence[str]:
        return [self.metric.column]

    def build(self, dataset: DataFrame) -> DataFrame:
        return metric_query(dataset, [self.dimension], [self.metric], self.row_limit)


@dataclass(frozen=True)
class TableChart:
    """A sorted, numbered table of dataset rows with all their `measures`, without further aggregation."""

    dataset: str
    order_by: Sequence[SortKey]
    row_limit: int
    measures: Sequence[str]

    def build(self, dataset: DataFrame) -> DataFrame:
        return table_query(dataset, dataset.columns, self.order_by, self.row_limit)


Chart = SeriesChart | RankingChart | TableChart

_TRIP_COUNT_METRIC = Metric("trip_count")
_COUNT_AND_AVG_MEASURES = ("trip_count", "avg_fare", "avg_distance")
_FARE_BUCKET_COLUMNS = ("bucket_order", "fare_bucket")
_BUSIEST_FIRST = (
    SortKey("trip_count", descending=True),
    SortKey("pulocationid"),
    SortKey("dolocationid"),
)

# Charts by report. Each specifies a dataset, dimensions, a metric and, for top-N charts, a row limit.
REPORTS: dict[str, dict[str, Chart]] = {
    "trip_volume": {
        "monthly_trip_count": SeriesChart(
            "monthly_trips", [TimeAxis("month", "month")], _TRIP_COUNT_METRIC
        ),
        "monthly_revenue_trend": SeriesChart(
            "monthly_trips", ["month"], Metric("total_revenue")
        ),
        "daily_trip_count": SeriesChart(
            "daily_revenue", ["trip_date"], _TRIP_COUNT_METRIC
        ),
        "payment_methods_over_time": SeriesChart(
            "payment_type_monthly", ["month", "payment_method"], _TRIP_COUNT_METRIC
        ),
    },
    "fare_analysis": {
        "fare_amount_distribution": SeriesChart(
            "fare_distribution", _FARE_BUCKET_COLUMNS, _TRIP_COUNT_METRIC
        ),
        "tip_pct_by_fare_bucket": SeriesChart(
            "fare_distribution", _FARE_BUCKET_COLUMNS, Metric("avg_tip_pct")
        ),
        # Unweighted average of the day-of-week averages: each day counts equally, regardless of trip volume.
        "avg_fare_by_hour": SeriesChart(
            "hourly_patterns", ["pickup_hour"], Metric("avg_fare", "avg")
        ),
        "avg_fare_over_time": SeriesChart(
            "monthly_trips", ["month"], Metric("avg_fare")
        ),
    },
    "geographic": {
        "top_pickups_by_count": RankingChart(
            "top_pickup_locations", "pulocationid", _TRIP_COUNT_METRIC, 30
        ),
        "top_dropoffs_by_count": RankingChart(
            "top_dropoff_locations", "dolocationid", _TRIP_COUNT_METRIC, 30
        ),
        "busiest_routes": TableChart(
            "top_routes", _BUSIEST_FIRST, 25, _COUNT_AND_AVG_MEASURES
        ),
        # Ranks only the top zones by trip count, so low-volume zones with high fares are excluded.
        "revenue_by_pickup": RankingChart(
            "top_pickup_locations", "pulocationid", Metric("total_revenue"), 15
        ),
    },
    "passenger_distance": {
        "trips_by_passengers": SeriesChart(
            "passenger_analysis", ["passengers"], _TRIP_COUNT_METRIC
        ),
        "fare_vs_distance": SeriesChart(
            "distance_vs_fare", ["distance_miles"], Metric("avg_fare"), 50
        ),
        "volume_heatmap": SeriesChart(
            "hourly_patterns", ["pickup_hour", "day_of_week"], _TRIP_COUNT_METRIC
        ),
        "passenger_summary": TableChart(
            "passenger_analysis",
            [SortKey("passengers")],
            10,
            (*_COUNT_AND_AVG_MEASURES, "avg_tip"),
        ),
    },
}


def get_report_charts(*report_names: str) -> dict[str, Chart]:
    """Return the charts of the given reports, keyed by chart name."""
    return {
        name: chart
        for report_name in report_names
        for name, chart in REPORTS[report_name].items()
    }


def build_charts(
    charts: Mapping[str, Chart], datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build each chart's DataFrame using only `datasets`."""
    return {
        name: chart.build(datasets[chart.dataset]) for name, chart in charts.items()
    }


def build_report(trips: DataFrame, report_name: str) -> dict[str, DataFrame]:
    """Build a report's charts from a single scan of conformed trips. To filter the report, filter `trips` first."""
    charts = get_report_charts(report_name)
    # Always include trip_count: top-N datasets are ranked by it, whichever metric the chart shows.
    sum_columns = required_sum_columns(
        {"trip_count"}.union(*(chart.measures for chart in charts.values()))
    )
    return build_charts(
        charts,
        build_datasets(
            trips, {chart.dataset for chart in charts.values()}, sum_columns
        ),
    )

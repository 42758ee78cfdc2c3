"""Additional report aggregations: pivot tables, subtotals and a weighted hourly fare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.functions.labels import OTHER_PAYMENT, PAYMENT_METHODS
from cabstand.operators.joins import with_zone_columns
from cabstand.reports.chart_queries import pivot_series
from cabstand.reports.datasets import hourly_patterns, payment_type_monthly
from cabstand.reports.facts import additive_sums, measures

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def payment_methods_wide(facts: DataFrame) -> DataFrame:
    """Pivot monthly trip counts to one column per payment method, for use in a stacked chart."""
    columns = {
        name: name.lower().replace(" ", "_")
        for name in (*PAYMENT_METHODS.values(), OTHER_PAYMENT)
    }
    return pivot_series(
        payment_type_monthly(facts), "month", "payment_method", "trip_count", columns
    )


def volume_heatmap_matrix(facts: DataFrame) -> DataFrame:
    """Pivot trip counts to one row per pickup hour and one column per day of week."""
    columns = dict(enumerate(WEEKDAYS, start=1))
    return pivot_series(
        hourly_patterns(facts), "pickup_hour", "day_of_week", "trip_count", columns
    )


def filter_cube(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count and revenue by year, pickup borough and payment method, with all subtotals.

    Rolled-up dimensions show 'ALL'. `rolled_up` is the grouping ID, with bit values 4, 2 and 1 in dimension order.
    Trips are pre-aggregated by zone, so neither the join nor the cube's eight grouping sets process individual trips.
    """
    dimensions = ("pickup_year", "borough", "payment_method")
    grouped_by_zone = facts.groupBy(
        F.year("trip_date").alias("pickup_year"), "pulocationid", "payment_method"
    )
    measure_names = ("trip_count", "total_revenue", "avg_fare")
    return (
        with_zone_columns(
            grouped_by_zone.agg(*additive_sums()),
            zones,
            "pulocationid",
            borough="borough",
        )
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *measures(*measure_names))
        .selectExpr(
            "rolled_up",
            *(
                f"coalesce(CAST({name} AS STRING), 'ALL') AS {name}"
                for name in dimensions
            ),
            *measure_names,
        )
    )


def hourly_fare_weighted(facts: DataFrame) -> DataFrame:
    """Return each hour's trip-weighted average total and the chart's unweighted average of day-of-week averages."""
    return (
        facts.groupBy("pickup_hour", "day_of_week")
        .agg(*additive_sums(), *measures("avg_fare"))
        .groupBy("pickup_hour")
        .agg(
            *measures("trip_count"),
            F.expr("sum(revenue_cents) / (sum(trips) * 100) AS weighted_fare"),
            (F.sum(to_hundredths("avg_fare")) / (F.count("*") * 100)).alias(
                "chart_fare"
            ),
        )
        .orderBy("pickup_hour")
    )

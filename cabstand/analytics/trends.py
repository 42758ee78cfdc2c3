"""Time series for trips that must fall within `period`. Windows run only over daily or monthly aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.functions.times import REPORT_PERIOD, Period, day_of_week, month_start
from cabstand.operators.calendar import fill_days
from cabstand.operators.joins import broadcast_if_small, with_zone_columns
from cabstand.schema import PICKUP


def borough_daily_series(
    trips: DataFrame, zones: DataFrame, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute daily trips and revenue per pickup borough, with a seven-day trip average and year-to-date revenue."""
    daily_totals = (
        with_zone_columns(
            trips,
            broadcast_if_small(zones.select("locationid", "borough")),
            "pulocationid",
            borough="borough",
        )
        .groupBy("borough", F.to_date(PICKUP).alias("trip_date"))
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(to_hundredths("total_amount")).alias("cents"),
        )
    )
    trailing_7d = Window.partitionBy("borough").orderBy("trip_date").rowsBetween(-6, 0)
    year_to_date = Window.partitionBy("borough", F.year("trip_date")).orderBy(
        "trip_date"
    )
    return fill_days(daily_totals, ["borough"], period).select(
        "borough",
        "trip_date",
        "trip_count",
        F.expr("cents / 100 AS total_revenue"),
        F.avg("trip_count").over(trailing_7d).alias("trips_7d"),
        (F.sum("cents").over(year_to_date) / 100).alias("revenue_ytd"),
    )


def zone_monthly_growth(trips: DataFrame, period: Period = REPORT_PERIOD) -> DataFrame:
    """Compute month-on-month and year-on-year trip growth for each pickup zone.

    A prior count is 0 if the zone had no trips that month, and null if that month precedes `period`.
    """
    by_month = Window.partitionBy("pulocationid").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )

    def lag_trip_count(months: int) -> Column:
        is_in_period = F.add_months("month", -months) >= period.first_day.replace(day=1)
        return F.when(
            is_in_period,
            F.zeroifnull(
                F.sum("trip_count").over(by_month.rangeBetween(-months, -months))
            ),
        )

    return (
        trips.groupBy("pulocationid", month_start().alias("month"))
        .agg(F.count("*").alias("trip_count"))
        .withColumns(
            {
                "prior_month_trips": lag_trip_count(1),
                "prior_year_trips": lag_trip_count(12),
            }
        )
        .selectExpr(
            "*",
            "try_divide(trip_count - prior_month_trips, prior_month_trips) AS month_growth",
            "try_divide(trip_count - prior_year_trips, prior_year_trips) AS year_growth",
        )
    )


def detect_demand_anomalies(
    trips: DataFrame, period: Period = REPORT_PERIOD, weeks: int = 4
) -> DataFrame:
    """Return days flagged as 'missing' (no trips), 'slump' (under half the expected count) or 'spike' (over double).

    The expected count is the median for the same weekday over `weeks` weeks on either side.
    """
    daily_counts = trips.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(
        F.count("*").alias("trip_count")
    )
    weekday_window = Window.partitionBy(day_of_week("trip_date")).orderBy("trip_date")
    preceding_counts = F.collect_list("trip_count").over(
        weekday_window.rowsBetween(-weeks, -1)
    )
    following_counts = F.collect_list("trip_count").over(
        weekday_window.rowsBetween(1, weeks)
    )
    median_sql = "(get(nearby, int((size(nearby) - 1) / 2)) + get(nearby, int(size(nearby) / 2))) / 2"
    finding_sql = (
        "CASE WHEN trip_count = 0 THEN 'missing' WHEN trip_count < expected_trips / 2 THEN 'slump' "
        "WHEN trip_count > expected_trips * 2 THEN 'spike' END"
    )
    return (
        fill_days(daily_counts, [], period)
        .withColumn(
            "nearby", F.sort_array(F.concat(preceding_counts, following_counts))
        )
        .selectExpr(
            "trip_date",
            "trip_count",
            f"{median_sql} AS expected_trips",
            f"{finding_sql} AS finding",
        )
        .filter("expected_trips > 0 AND finding IS NOT NULL")
    )

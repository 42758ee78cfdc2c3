"""Single-scan summaries of conformed trips: quantiles, distinct route counts and heavy-hitter routes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.functions.filters import is_plausible_total
from cabstand.functions.times import month_start
from cabstand.operators.quantiles import histogram_quantiles
from cabstand.schema import PICKUP, ROUTE

# Log2 of the number of hashes a sketch retains: at most 128 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14

_MONTH_SPAN = "left(string(month), 7)"
_YEAR_SPAN = "left(string(month), 4)"
_WHOLE_SPAN = "'ALL'"


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Return the p50, p90 and p99 of plausible totals per month ('YYYY-MM') and overall ('ALL').

    Uses a histogram with one-cent bins, so there are at most 50,000 bins per month. Histograms are merged
    by summing frequencies, and the error is always less than one cent.
    """
    histogram = (
        trips.filter(is_plausible_total())
        .groupBy(
            month_start().alias("month"), to_hundredths("total_amount").alias("bin")
        )
        .agg(F.count("*").alias("frequency"), F.min("total_amount").alias("total"))
        .withColumn("span", F.expr(f"explode(array({_MONTH_SPAN}, {_WHOLE_SPAN}))"))
        .groupBy("span", "bin")
        .agg(F.sum("frequency").alias("frequency"), F.min("total").alias("total"))
    )
    return histogram_quantiles(
        histogram, ["span"], "total", {f"p{q}": Fraction(q, 100) for q in (50, 90, 99)}
    )


def monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Return each month's `trip_count` and a theta sketch of its `routes`.

    A theta sketch retains the smallest hashes, so it is unaffected by row order and duplicates.
    """
    return (
        trips.groupBy(month_start().alias("month"), *ROUTE)
        .count()
        .groupBy("month")
        .agg(
            F.sum("count").alias("trip_count"),
            F.theta_sketch_agg(F.xxhash64(*ROUTE), SKETCH_BITS).alias("routes"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into trip counts and distinct route estimates per month, per year and overall."""
    return (
        sketches.withColumn(
            "span",
            F.expr(f"explode(array({_MONTH_SPAN}, {_YEAR_SPAN}, {_WHOLE_SPAN}))"),
        )
        .groupBy("span")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.theta_sketch_estimate(F.theta_union_agg("routes", SKETCH_BITS)).alias(
                "route_count"
            ),
        )
    )


def heavy_hitter_routes(
    trips: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return, for each year, the routes that account for at least `min_share` of its trips.

    `approx_trips` is exact, because one counter per zone pair takes no more space than a frequency
    sketch of useful accuracy.
    """
    return (
        trips.groupBy(F.year(PICKUP).alias("pickup_year"), *ROUTE)
        .agg(F.count("*").alias("approx_trips"))
        .withColumn(
            "year_trips", F.sum("approx_trips").over(Window.partitionBy("pickup_year"))
        )
        .filter(
            f"approx_trips * {min_share.denominator} >= year_trips * {min_share.numerator}"
        )
        .select("pickup_year", *ROUTE, "year_trips", "approx_trips")
    )

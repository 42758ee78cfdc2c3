"""Model trips as fact rows with report dimensions and additive measures.

Because the measures are additive, facts can be re-aggregated. A dataset gives the same results whether it is
built from individual trips, from a summary shared by several datasets, or from stored partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths, rounded_mean
from cabstand.functions.filters import (
    is_plausible_distance,
    is_plausible_passenger_count,
    is_plausible_total,
)
from cabstand.functions.labels import fare_band, payment_method
from cabstand.functions.times import day_of_week, month_start
from cabstand.schema import PICKUP, ROUTE

ADDITIVE_COLUMNS = (
    "trips",
    "revenue_cents",
    "tip_cents",
    "distance_hundredths",
    "tip_ratio",
    "tip_ratio_trips",
)


def to_facts(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one fact row per conformed trip. A dimension is null if the trip fails its plausibility check."""
    return trips.select(
        *passthrough_columns,
        month_start().alias("month"),
        F.to_date(PICKUP).alias("trip_date"),
        day_of_week().alias("day_of_week"),
        F.hour(PICKUP).alias("pickup_hour"),
        payment_method().alias("payment_method"),
        *ROUTE,
        F.when(
            is_plausible_passenger_count(),
            F.expr("CAST(coalesce(passenger_count, 0) AS INT)"),
        ).alias("passengers"),
        F.when(is_plausible_total(), fare_band()).alias("bucket_order"),
        F.when(
            is_plausible_total() & is_plausible_distance(), F.rint("trip_distance")
        ).alias("distance_miles"),
        F.expr("1L AS trips"),
        to_hundredths("total_amount").alias("revenue_cents"),
        to_hundredths("tip_amount").alias("tip_cents"),
        to_hundredths("trip_distance").alias("distance_hundredths"),
        F.expr("try_divide(tip_amount, fare_amount) AS tip_ratio"),
        F.expr("CAST(fare_amount != 0 AS BIGINT) AS tip_ratio_trips"),
    )


def additive_sums(*columns: str) -> list[Column]:
    """Return sum expressions that roll up the given additive columns, or all of them by default."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns or ADDITIVE_COLUMNS]


class _Measure(NamedTuple):
    formula: Callable[..., Column]
    sums: tuple[str, ...]


def _tip_percentage(ratios: Column, trips: Column) -> Column:
    # Summing ratios accumulates floating-point error. Round it off first so halfway values round consistently.
    pct_tenths = F.round(F.try_divide(ratios, trips) * 1000, 8)
    return F.rint(pct_tenths) / 10 + 0.0


# In reports, "fare" means the total amount. Only the tip percentage is based on the metered fare.
_MEASURES = {
    "trip_count": _Measure(lambda trips: trips, ("trips",)),
    "total_revenue": _Measure(lambda cents: cents / 100, ("revenue_cents",)),
    "total_tips": _Measure(lambda cents: cents / 100, ("tip_cents",)),
    "avg_fare": _Measure(rounded_mean, ("revenue_cents", "trips")),
    "avg_tip": _Measure(rounded_mean, ("tip_cents", "trips")),
    "avg_distance": _Measure(rounded_mean, ("distance_hundredths", "trips")),
    "avg_tip_pct": _Measure(_tip_percentage, ("tip_ratio", "tip_ratio_trips")),
}


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named report measures from facts."""
    return [
        _MEASURES[name].formula(*map(F.sum, _MEASURES[name].sums)).alias(name)
        for name in names
    ]


def required_sum_columns(measure_names: Iterable[str]) -> set[str]:
    """Return the subset of `ADDITIVE_COLUMNS` needed to compute the named report measures."""
    return {column for name in measure_names for column in _MEASURES[name].sums}

"""Per-route fare outlier detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from cabstand.functions.amounts import to_hundredths
from cabstand.operators.joins import join_lookup
from cabstand.operators.quantiles import exact_quantiles
from cabstand.schema import PICKUP, ROUTE


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose total exceeds their route's upper Tukey fence, Q3 + `iqr_multiplier` * IQR.

    Only trips with a positive total are considered, and only on routes with at least `min_trips` such trips.
    """
    paid_trips = trips.filter("total_amount > 0").withColumn(
        "cents", to_hundredths("total_amount")
    )
    fences = (
        exact_quantiles(
            paid_trips, ROUTE, "cents", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
        )
        .filter(f"trip_count >= {min_trips}")
        .selectExpr(
            *ROUTE,
            "trip_count AS route_trips",
            f"q3 + {iqr_multiplier} * (q3 - q1) AS fence_cents",
        )
    )
    return (
        join_lookup(paid_trips, fences, ROUTE)
        .filter("cents > fence_cents")
        .selectExpr(
            PICKUP, *ROUTE, "total_amount", "route_trips", "fence_cents / 100 AS fence"
        )
    )

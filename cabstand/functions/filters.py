"""Filter predicates for conformed trips.

Loads keep every row. Each report applies only the plausibility checks it needs, so refunds and outliers
still count towards revenue.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_source_months(months: Iterable[int]) -> Column:
    """Match rows from the given YYYYMM source months. Uses literals so that scans can prune other files."""
    return F.col("source_month").isin(list(months))


def is_plausible_total(upper_bound: float = 500) -> Column:
    """Match trips with a positive total under `upper_bound` dollars."""
    return F.expr(f"total_amount > 0 AND total_amount < {upper_bound}")


def is_plausible_distance(upper_bound: float = 50) -> Column:
    """Match trips with a positive distance under `upper_bound` miles."""
    return F.expr(f"trip_distance > 0 AND trip_distance < {upper_bound}")


def is_plausible_passenger_count(max_passengers: int = 9) -> Column:
    """Match trips whose passenger count is null or between 0 and `max_passengers` inclusive."""
    return F.expr(f"coalesce(passenger_count, 0) BETWEEN 0 AND {max_passengers}")

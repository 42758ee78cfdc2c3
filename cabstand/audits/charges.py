"""Audits of monetary amounts in conformed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.functions.filters import (
    is_plausible_distance,
    is_plausible_passenger_count,
    is_plausible_total,
)
from cabstand.functions.times import month_start
from cabstand.operators.joins import join_lookup
from cabstand.schema import TRIP_KEY

# The charges that should add up to the total amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def summarize_filter_impact(trips: DataFrame) -> DataFrame:
    """Count the trips excluded by each plausibility filter per month, and sum the excluded revenue."""
    is_plausible = (
        is_plausible_total() & is_plausible_distance() & is_plausible_passenger_count()
    )
    return trips.groupBy(month_start().alias("month")).agg(
        F.count("*").alias("trip_count"),
        F.count_if(~is_plausible_total()).alias("bad_total"),
        F.count_if(~is_plausible_distance()).alias("bad_distance"),
        F.count_if(~is_plausible_passenger_count()).alias("bad_passengers"),
        F.count_if(is_plausible).alias("plausible_trips"),
        (
            F.sum(F.when(is_plausible, 0).otherwise(to_hundredths("total_amount")))
            / 100
        ).alias("excluded_revenue"),
    )


def reconcile_fares(trips: DataFrame) -> DataFrame:
    """Count totals equal to, above and below their summed charges per month and vendor, with the net difference."""
    diff_cents = to_hundredths("total_amount") - sum(
        to_hundredths(f"coalesce({name}, 0)") for name in CHARGE_COLUMNS
    )
    return (
        trips.select(month_start().alias("month"), "vendorid", diff_cents.alias("gap"))
        .groupBy("month", "vendorid")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count_if(gap = 0) AS balanced_trips"),
            F.expr("count_if(gap > 0) AS over_trips"),
            F.expr("count_if(gap < 0) AS under_trips"),
            F.expr("sum(gap) / 100 AS net_gap"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds to trips with the same key and opposite total, and report matches and net trips per month.

    For each key and absolute amount, the match count is the smaller of the positive and negative row counts,
    so no pairwise join is needed. Only rows whose key has a refund are shuffled; the rest are just counted.
    """
    keyed = trips.withColumn("key", F.xxhash64(*TRIP_KEY))
    refunded = join_lookup(
        keyed,
        keyed.filter("total_amount < 0").select("key").distinct(),
        ["key"],
        "left_semi",
    )
    monthly_matches = (
        refunded.groupBy(*TRIP_KEY, F.abs(to_hundredths("total_amount")).alias("cents"))
        .agg(
            F.expr(
                "least(count_if(total_amount < 0), count_if(total_amount > 0)) AS pairs"
            )
        )
        .groupBy(month_start().alias("month"))
        .agg(
            F.sum("pairs").alias("matched_pairs"),
            F.expr("sum(pairs * cents) / 100 AS cancelled_amount"),
        )
    )
    return (
        trips.groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count_if(total_amount < 0) AS refund_rows"),
        )
        .join(monthly_matches, "month", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (cancelled_amount)",
            "refund_rows - matched_pairs AS unmatched_refunds",
            "cancelled_amount",
            "trip_count - refund_rows - matched_pairs AS net_trips",
        )
    )

"""Restatements and distribution shift introduced by each new monthly file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.reports.facts import additive_sums, to_facts

# Report dimensions monitored for distribution shift between files.
MONITORED_DIMENSIONS = (
    "payment_method",
    "passengers",
    "bucket_order",
    "pickup_hour",
    "pulocationid",
)


def compute_restatements(trips: DataFrame) -> DataFrame:
    """Compute each pickup month's cumulative trips and revenue as of each file that contributed to it.

    `completeness` is the share of the month's final trip count received by then, which indicates how long to wait
    before closing a month.
    """
    by_source_month = Window.partitionBy("month").orderBy("source_month")
    cumulative_trips = F.sum("trips").over(by_source_month)
    total_trips = F.sum("trips").over(
        by_source_month.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        to_facts(trips, "source_month")
        .groupBy("month", "source_month")
        .agg(*additive_sums("trips", "revenue_cents"))
        .select(
            "month",
            "source_month",
            F.col("trips").alias("trips_added"),
            cumulative_trips.alias("trip_count"),
            (F.sum("revenue_cents").over(by_source_month) / 100).alias("total_revenue"),
            (cumulative_trips / total_trips).alias("completeness"),
        )
    )


def compute_distribution_shift(
    trips: DataFrame, dimensions: Sequence[str] = MONITORED_DIMENSIONS
) -> DataFrame:
    """Compute each dimension's cardinality (`members`) per file and its distribution `shift` from the previous file.

    The shift is the total variation distance: 0 for identical distributions, 1 for disjoint ones, null for the first
    file. It reveals changes that schema checks cannot, such as recoded payment types or a new tariff.
    """
    member_hashes = F.array(*map(F.xxhash64, dimensions))
    dimension_window = Window.partitionBy("dimension").orderBy("source_month")
    member_window = Window.partitionBy("dimension", "member").orderBy("file_number")
    return (
        to_facts(trips, "source_month")
        .select(
            "source_month", F.posexplode(member_hashes).alias("dimension", "member")
        )
        .groupBy("source_month", "dimension", "member")
        .count()
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(dimension_window.rangeBetween(0, 0)),
        )
        .withColumn("file_number", F.dense_rank().over(dimension_window))
        .withColumn(
            "share_before",
            F.zeroifnull(F.max("share").over(member_window.rangeBetween(-1, -1))),
        )
        .groupBy("source_month", "dimension")
        .agg(
            F.count("*").alias("members"),
            F.expr(
                "sum(greatest(share - share_before, 0)) FILTER (WHERE file_number > 1) AS shift"
            ),
        )
        .withColumn("dimension", F.get(F.lit(list(dimensions)), "dimension"))
    )

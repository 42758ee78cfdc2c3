"""Audits of trips against the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.sources.zone_lookup import parse_editions


def _aggregate_zone_usage(trips: DataFrame) -> DataFrame:
    """Count `pickups`, `dropoffs` and `trips` (either end) per location ID, with its first and last source month."""
    endpoints_sql = (
        "inline(array(struct(origin AS locationid, 1 AS pickups, 0 AS dropoffs, 1 AS trips), "
        "struct(destination AS locationid, 0 AS pickups, 1 AS dropoffs, int(origin != destination) AS trips)))"
    )
    return (
        trips.selectExpr(
            "source_month",
            "coalesce(pulocationid, 0) origin",
            "coalesce(dolocationid, 0) destination",
        )
        .selectExpr("source_month", endpoints_sql)
        .groupBy("locationid")
        .agg(
            *(F.sum(name).alias(name) for name in ("pickups", "dropoffs", "trips")),
            F.min("source_month").alias("first_source_month"),
            F.max("source_month").alias("last_source_month"),
        )
    )


def check_zone_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each location ID in the lookup or trips, with its usage and a `finding`: 'unlisted', 'unused' or 'ok'."""
    lookup_ids = zones.selectExpr("locationid", "true AS listed").distinct()
    finding_sql = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN trips IS NULL THEN 'unused' ELSE 'ok' END AS finding"
    return (
        _aggregate_zone_usage(trips)
        .join(lookup_ids, "locationid", "full")
        .selectExpr("* EXCEPT (trips, listed)", finding_sql)
        .fillna(0, ["pickups", "dropoffs"])
    )


def diff_lookup_versions(zones: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return the zones that each lookup version adds, removes, moves to another borough or renames.

    `zones` is the baseline for the first version. If an ID is duplicated within a version, its last line is used.
    """
    by_version = Window.orderBy("edition")
    versions = (
        csv_lines.select("edition")
        .distinct()
        .withColumn("previous", F.lag("edition").over(by_version))
    )
    current_zones = (
        parse_editions(csv_lines)
        .filter("accepted AND locationid IS NOT NULL")
        .groupBy("edition", "locationid")
        .agg(F.expr("max_by(struct(borough, zone_name), line_id) AS new"))
    )
    previous_zones = (
        current_zones.selectExpr("edition AS listed_in", "locationid", "new AS old")
        .union(zones.selectExpr("NULL", "locationid", "struct(borough, zone_name)"))
        .join(versions, F.col("listed_in").eqNullSafe(F.col("previous")))
        .select("edition", "locationid", "old")
    )
    change_type_sql = (
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
        "WHEN old.borough != new.borough THEN 'moved' ELSE 'renamed' END AS change_type"
    )
    return (
        current_zones.join(previous_zones, ["edition", "locationid"], "full")
        .filter("NOT old <=> new")
        .selectExpr("edition", "locationid", change_type_sql)
    )


def assess_refresh_impact(
    trips: DataFrame, zones: DataFrame, csv_lines: DataFrame
) -> DataFrame:
    """Return each change from `diff_lookup_versions` with the number of trips that start or end in its zone."""
    return (
        diff_lookup_versions(zones, csv_lines)
        .join(_aggregate_zone_usage(trips), "locationid", "left")
        .selectExpr(
            "edition",
            "locationid",
            "change_type",
            "coalesce(trips, 0) AS trips_affected",
        )
    )

"""Deduplicate and diff rows on the raw values of all declared columns. Null equals null and NaN equals NaN.

Duplicates are counted rather than self-joined or ranked, so partial aggregation collapses even
heavily duplicated rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.functions.filters import in_source_months
from cabstand.operators.joins import broadcast_if_small
from cabstand.schema import TRIP_COLUMNS, is_finite_sql
from cabstand.scratch import materialize
from cabstand.sources.monthly_files import source_months
from cabstand.warehouse.catalog import Warehouse


def get_earliest_records(trips: DataFrame) -> DataFrame:
    """Return each distinct row with its earliest `source_month`, its `last_month` and its number of `copies`."""
    month_bounds = F.min("source_month").alias("source_month"), F.max(
        "source_month"
    ).alias("last_month")
    return trips.groupBy(*TRIP_COLUMNS).agg(*month_bounds, F.count("*").alias("copies"))


def deduplicate(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write each row's first occurrence to `deduplicated_trips` and return retained and duplicate counts per file."""
    deduplicated = get_earliest_records(trips)
    table = warehouse.table_for(
        "deduplicated_trips", deduplicated, sort_by=["source_month"]
    )
    table.replace_all(deduplicated)
    stored_counts = (
        table.read().groupBy("source_month").agg(F.count("*").alias("rows_kept"))
    )

    # Join back only the few rows duplicated across files, to find which files resent them.
    row = F.struct(*TRIP_COLUMNS).alias("row")
    duplicates = broadcast_if_small(
        materialize(table.read().filter("last_month > source_month"))
    )
    occurrences = trips.select("source_month", row).join(
        duplicates.select(row, F.expr("source_month AS first")), "row"
    )
    resent = (
        occurrences.filter("source_month > first")
        .groupBy("source_month")
        .agg(F.count("*").alias("resent_rows"))
    )
    return (
        trips.groupBy("source_month")
        .agg(F.count("*").alias("rows_in"))
        .join(stored_counts, "source_month", "left")
        .join(resent, "source_month", "left")
        .fillna(0)
        .selectExpr("*", "rows_in - rows_kept - resent_rows AS repeats_in_file")
    )


def diff_reissued_files(originals: DataFrame, reissued: DataFrame) -> DataFrame:
    """Diff each reissued file against its previous version: unchanged, added and removed rows, and revenue change.

    A month's first revision is compared with that month's rows in `originals`. Duplicates are counted separately.
    """
    by_revision = Window.partitionBy("source_month").orderBy("revision")
    versions = broadcast_if_small(
        materialize(
            reissued.select("source_month", "revision")
            .distinct()
            .withColumn("previous", F.lag("revision").over(by_revision))
            .withColumn("next", F.lead("revision").over(by_revision))
        )
    )
    first_revisions = versions.filter("previous IS NULL")
    revisions = reissued.join(versions, ["source_month", "revision"])
    replaced = originals.filter(in_source_months(source_months(first_revisions))).join(
        first_revisions, "source_month"
    )

    def tag_diff_side(df: DataFrame, revision_column: str, is_new: bool) -> DataFrame:
        return df.selectExpr(
            "source_month",
            f"{revision_column} AS revision",
            *TRIP_COLUMNS,
            f"{is_new} AS is_new",
        )

    cents = F.when(
        F.expr(is_finite_sql("total_amount")), to_hundredths("total_amount")
    ).otherwise(0)
    return (
        tag_diff_side(revisions, "revision", True)
        .union(tag_diff_side(revisions.filter("next IS NOT NULL"), "next", False))
        .union(tag_diff_side(replaced, "revision", False))
        .groupBy("source_month", "revision", *TRIP_COLUMNS)
        .agg(F.expr("count_if(is_new) AS new"), F.expr("count_if(NOT is_new) AS old"))
        .groupBy("source_month", "revision")
        .agg(
            F.expr("sum(least(old, new)) AS unchanged_rows"),
            F.expr("sum(greatest(new - old, 0)) AS added_rows"),
            F.expr("sum(greatest(old - new, 0)) AS removed_rows"),
            (F.sum(F.expr("new - old") * cents) / 100).alias("revenue_change"),
        )
    )

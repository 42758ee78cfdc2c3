"""Sessionization: group events into sessions in which consecutive events are at most a given gap apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], timestamp_seconds: Column, max_gap: int
) -> DataFrame:
    """Aggregate events into partial sessions (`first_second`, `last_second`, `events`), each within one session.

    Events in the same time bucket of `max_gap` seconds cannot be more than `max_gap` apart. Even a hot key therefore
    produces only one row per bucket, and most of the aggregation happens before the shuffle.
    """
    return (
        events.select(*keys, timestamp_seconds.alias("second"))
        .groupBy(*keys, F.expr(f"floor(second / {max(max_gap, 1)}) AS slot"))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge partial sessions that overlap or are within `max_gap` of each other. The result can be merged again."""
    time_window = Window.partitionBy(*keys).orderBy("first_second")
    max_previous_end = F.max("last_second").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", F.col("first_second") > max_previous_end + max_gap
        )
        .withColumn("spell", F.count_if("opens").over(time_window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("events").alias("events"),
        )
        .drop("spell")
    )

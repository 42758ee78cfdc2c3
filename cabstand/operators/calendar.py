"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.times import Period


def fill_days(daily_df: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Return one row per key and `trip_date` in the period, filling the value columns with 0 on missing dates.

    `daily_df` must have at most one row per key and date, all within the period. Each row is exploded to cover the
    missing dates up to the next row, so no calendar join is needed and `daily_df` is computed only once.
    """
    date_window = Window.partitionBy(*keys).orderBy("trip_date")
    start = F.when(
        F.row_number().over(date_window) == 1, F.lit(period.first_day)
    ).otherwise(F.col("trip_date"))
    end = F.coalesce(F.lead("trip_date").over(date_window) - 1, F.lit(period.last_day))
    value_cols = [name for name in daily_df.columns if name not in (*keys, "trip_date")]
    return (
        daily_df.withColumn("days", F.sequence(start, end))
        .withColumn("day", F.explode("days"))
        .selectExpr(
            *keys,
            "day AS trip_date",
            *(f"if(day = trip_date, {name}, 0) AS {name}" for name in value_cols),
        )
    )

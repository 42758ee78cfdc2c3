"""Day-ahead pickup forecasts per zone, based on calendar features and historical counts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.operators.calendar import fill_days
from cabstand.schema import PICKUP
from cabstand.scratch import materialize

_LOOKBACK_DAYS = (1, 7, 28, 364)


def _with_trailing_means(
    daily_df: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Add `<prefix>_<n>`, the mean trip count over the previous n days, computed by differencing a running total."""
    date_window = Window.partitionBy(*keys).orderBy("trip_date")

    def trailing_mean(days: int) -> Column:
        return (F.col("so_far") - F.lag("so_far", days, 0).over(date_window)) / F.expr(
            f"greatest(least(age, {days}), 1)"
        )

    running_cols = {
        "so_far": F.sum("trips").over(date_window) - F.col("trips"),
        "age": F.row_number().over(date_window) - 1,
    }
    return (
        daily_df.withColumns(running_cols)
        .withColumns(
            {f"{prefix}_{days}": trailing_mean(days) for days in _LOOKBACK_DAYS}
        )
        .drop(*running_cols)
    )


def zone_days(
    trips: DataFrame, cutoff_date: date, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return one row per zone and day of the period, for zones with a pickup before `cutoff_date`.

    Each row has `actual_trips` plus lag features: `last_week_trips` and zone-level and citywide trailing means.
    The lag features use only earlier days, which avoids target leakage.
    """
    counts_df = materialize(
        trips.groupBy("pulocationid", F.to_date(PICKUP).alias("trip_date")).agg(
            F.count("*").alias("trips")
        )
    )
    city_df = fill_days(
        counts_df.groupBy("trip_date").agg(F.sum("trips").alias("trips")), [], period
    )
    zone_window = Window.partitionBy("pulocationid").orderBy("trip_date")
    known_zones_df = (
        # Filling missing days multiplies the row count, so use more partitions than the input size suggests.
        counts_df.repartition(
            trips.sparkSession.sparkContext.defaultParallelism, "pulocationid"
        )
        .withColumn("since", F.min("trip_date").over(zone_window))
        .filter(F.col("since") < cutoff_date)
        .drop("since")
    )
    return materialize(
        _with_trailing_means(
            fill_days(known_zones_df, ["pulocationid"], period),
            ["pulocationid"],
            "zone",
        )
        .withColumn("last_week_trips", F.lag("trips", 7, 0).over(zone_window))
        .withColumnRenamed("trips", "actual_trips")
        .join(_with_trailing_means(city_df, [], "city").drop("trips"), "trip_date")
    )


def _with_features(daily_df: DataFrame) -> DataFrame:
    # A low-volume zone's 28-day mean is mostly noise; its long-run share of city demand is more stable. Clip the
    # long-run estimate to the noise margin around the 28-day mean so that a past surge does not inflate it.
    long_run_level = "coalesce(try_divide(zone_364, city_364), 0) * city_28"
    noise_margin = "3 * sqrt((zone_28 + 0.1) / 28)"
    zone_share = "coalesce(try_divide(level, city_28), 0)"
    lag_features = ["level", "zone_1", "zone_7", "zone_28", f"{zone_share} * city_1"]
    weekday_features = [
        f"if(weekday(trip_date) = {weekday}, {zone_share} * city_7, 0)"
        for weekday in range(7)
    ]
    daily_df = daily_df.withColumn(
        "level",
        F.expr(
            f"least(greatest({long_run_level}, zone_28 - {noise_margin}), zone_28 + {noise_margin})"
        ),
    )
    return daily_df.withColumn(
        "features",
        array_to_vector(F.array(*map(F.expr, lag_features + weekday_features))),
    )


def train(
    daily_df: DataFrame, path: str, surge_factor: float = 4, surge_allowance: float = 10
) -> None:
    """Fit and save a single linear model for all zones on the output of `zone_days`.

    Rows are weighted by inverse expected variance, and labels are capped at `surge_factor` times the zone's
    baseline level plus `surge_allowance` trips, so that neither the busiest zone nor an outlier day dominates the fit.
    """
    if daily_df.isEmpty():
        raise ValueError("There are no days to learn from.")
    train_df = _with_features(daily_df).selectExpr(
        "features",
        f"least(actual_trips, double('{surge_allowance}') + {surge_factor} * level) AS label",
        "1 / (1 + level + pow(greatest(level, zone_1, zone_7) / 10, 2)) AS weight",
    )
    LinearRegression(weightCol="weight", regParam=1e-4, solver="normal").fit(
        train_df
    ).save(path)


def predict(daily_df: DataFrame, path: str) -> DataFrame:
    """Add a non-negative `forecast_trips` to the output of `zone_days`."""
    scored_df = LinearRegressionModel.load(path).transform(_with_features(daily_df))
    return scored_df.selectExpr(
        *daily_df.columns, "greatest(prediction, 0) AS forecast_trips"
    )

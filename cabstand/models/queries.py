"""Modelling jobs over a directory of input tables. Each job trains a model, saves it and scores with the saved model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import REPORT_PERIOD
from cabstand.models import anomalies, demand, durations, fares, profiles, tips
from cabstand.models.features import filter_revenue_trips, split_by_day
from cabstand.schema import PICKUP, ROUTE
from cabstand.scratch import scratch_path
from cabstand.sources.tables import read_period, read_zones


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual fares for the holdout set (every fifth day)."""
    train_df, test_df = split_by_day(filter_revenue_trips(read_period(spark, data_dir)))
    path = scratch_path(spark, "fare-model")
    fares.train(train_df, path)
    return fares.predict(test_df, path).select(
        PICKUP, *ROUTE, "trip_distance", "fare_amount", "predicted_fare"
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for the holdout set (every fifth day)."""
    train_df, test_df = split_by_day(
        durations.filter_plausible_durations(read_period(spark, data_dir))
    )
    zones = read_zones(spark, data_dir)
    path = scratch_path(spark, "duration-model")
    durations.train(train_df, zones, path)
    return durations.predict(test_df, zones, path).select(
        PICKUP, *ROUTE, "duration_seconds", "predicted_seconds"
    )


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a generous tip and the actual outcome for held-out card trips (every fifth day)."""
    train_df, test_df = split_by_day(tips.card_trips(read_period(spark, data_dir)))
    path = scratch_path(spark, "tip-model")
    tips.train(train_df, path)
    return tips.predict(test_df, path).select(PICKUP, *ROUTE, "generous", "probability")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts for the last report year, trained on earlier years, with actual and prior-week counts."""
    first_test_day = date(REPORT_PERIOD.last_day.year, 1, 1)
    daily_df = demand.zone_days(read_period(spark, data_dir), first_test_day)
    path = scratch_path(spark, "demand-model")
    demand.train(daily_df.filter(F.col("trip_date") < first_test_day), path)
    forecast_df = demand.predict(
        daily_df.filter(F.col("trip_date") >= first_test_day), path
    )
    return forecast_df.select(
        "pulocationid", "trip_date", "actual_trips", "last_week_trips", "forecast_trips"
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand, such as commuter and nightlife zones."""
    profiles_df = profiles.hourly_profiles(read_period(spark, data_dir))
    path = scratch_path(spark, "cluster-profiles")
    profiles.train(profiles_df, path)
    return profiles.predict(profiles_df, path).drop("profile")


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip in the report period with its anomaly score and, for anomalies, the reason."""
    trips = read_period(spark, data_dir)
    path = scratch_path(spark, "anomaly-model")
    anomalies.train(trips, path)
    measure_cols = (
        "trip_distance",
        "duration_seconds",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return anomalies.predict(trips, path).select(
        PICKUP, *ROUTE, *measure_cols, "anomaly_score", "is_anomaly", "reason"
    )

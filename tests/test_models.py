"""Test the models for holdout accuracy, required input columns and data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.functions.times import Period
from cabstand.models import anomalies, demand, durations, fares, profiles, queries, tips
from cabstand.models.features import filter_revenue_trips, split_by_day
from cabstand.schema import DROPOFF, PICKUP, ROUTE
from cabstand.sources.tables import read_period, read_zones
from tests.support import make_trip, make_trips_df, collect_tuples


def to_pandas(df):
    return df.toArrow().to_pandas()


def mae_relative_to_median_baseline(scored, trips_df, label_col, prediction_col):
    train_df, holdout_df = split_by_day(trips_df)
    assert len(scored) == holdout_df.count() and (scored[PICKUP].dt.day % 5 == 0).all()
    assert (
        np.isfinite(scored[prediction_col]).all() and (scored[prediction_col] > 0).all()
    )
    (median,) = train_df.agg(F.median(label_col)).first()
    return (scored[prediction_col] - scored[label_col]).abs().mean() / (
        scored[label_col] - median
    ).abs().mean()


def test_fare_model_halves_mae_of_median_baseline(spark, medium_dir):
    scored = to_pandas(queries.fare_estimate_model(spark, medium_dir))
    trips_df = filter_revenue_trips(read_period(spark, medium_dir))
    assert (
        mae_relative_to_median_baseline(
            scored, trips_df, "fare_amount", "predicted_fare"
        )
        < 0.5
    )


def test_duration_model_beats_median_baseline(spark, medium_dir):
    scored = to_pandas(queries.trip_duration_model(spark, medium_dir))
    trips_df = durations.filter_plausible_durations(read_period(spark, medium_dir))
    assert (
        mae_relative_to_median_baseline(
            scored, trips_df, "duration_seconds", "predicted_seconds"
        )
        < 0.7
    )


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    scored = to_pandas(queries.generous_tip_model(spark, medium_dir))
    n_positive = scored.generous.sum()
    n_negative = (~scored.generous).sum()
    rank_sum = scored.probability.rank()[scored.generous].sum()
    roc_auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert roc_auc > 0.68 and scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.generous.mean(), abs=0.03)


def test_fare_model_predicts_without_amount_columns_using_latest_tariff(
    spark, tmp_path
):
    history = [
        make_trip(
            f"2021-0{month}-01",
            trip_distance=miles,
            total=multiplier * (3 + 2.5 * miles),
        )
        for month, multiplier in [(1, 1.0), (2, 1.5)]
        for miles in range(1, 12)
    ]
    fares.train(make_trips_df(spark, history * 20), str(tmp_path))
    unseen_df = make_trips_df(
        spark,
        [
            make_trip(
                "2030-06-01 03:00", route=(77, 78), trip_distance=4.0, ratecodeid=None
            )
        ],
    )
    scored_df = fares.predict(
        unseen_df.select(PICKUP, *ROUTE, "trip_distance", "ratecodeid"), str(tmp_path)
    )
    assert scored_df.first().predicted_fare == pytest.approx(19.5, rel=0.03)


def test_duration_and_tip_models_score_unseen_edge_cases_without_labels(
    spark, awkward_dir, tmp_path
):
    trips_df = read_period(spark, awkward_dir)
    zones_df = read_zones(spark, awkward_dir)
    unseen_df = make_trips_df(
        spark,
        [make_trip("2030-06-01 04:00", route=(77, 78), vendorid=9, ratecodeid=None)],
    )
    durations.train(
        durations.filter_plausible_durations(trips_df),
        zones_df,
        f"{tmp_path}/durations",
    )
    assert (
        60
        < durations.predict(
            unseen_df.select(PICKUP, *ROUTE), zones_df, f"{tmp_path}/durations"
        ).first()[-1]
        < 10_800
    )
    tips.train(tips.card_trips(trips_df), f"{tmp_path}/tips")
    assert (
        0
        < tips.predict(unseen_df.drop("tip_amount", "total_amount"), f"{tmp_path}/tips")
        .first()
        .probability
        < 1
    )


def test_training_on_empty_input_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no trips"):
        fares.train(make_trips_df(spark, []), str(tmp_path))


def test_demand_forecast_beats_previous_week_baseline(spark, small_dir):
    scored = to_pandas(queries.zone_demand_forecast(spark, small_dir))
    trips = to_pandas(read_period(spark, small_dir))
    zones = set(trips.pulocationid[trips[PICKUP] < "2023"])
    counts = trips.groupby(["pulocationid", trips[PICKUP].dt.date]).size()
    assert set(scored.pulocationid) == zones and len(scored) == 365 * len(zones)
    for column, lag_days in [("actual_trips", 0), ("last_week_trips", 7)]:
        zone_dates = list(
            zip(
                scored.pulocationid, scored.trip_date - timedelta(lag_days), strict=True
            )
        )
        assert (
            scored[column] == counts.reindex(zone_dates, fill_value=0).to_numpy()
        ).all()

    def rmse(column):
        return np.sqrt(((scored[column] - scored.actual_trips) ** 2).mean())

    assert (scored.forecast_trips >= 0).all() and rmse("forecast_trips") < 0.8 * rmse(
        "last_week_trips"
    )


def test_forecast_features_do_not_leak_same_day_or_future_data(spark):
    period = Period(datetime(2021, 1, 1), datetime(2021, 2, 1))
    cutoff_date = date(2021, 1, 20)
    past = [make_trip(f"2021-01-{day}", route=(day % 2, 1)) for day in range(10, 20)]
    future = [
        make_trip("2021-01-20"),
        make_trip("2021-01-20", route=(5, 1)),
        make_trip("2021-01-25"),
    ]

    def collect_features(trips):
        features_df = demand.zone_days(make_trips_df(spark, trips), cutoff_date, period)
        return sorted(
            collect_tuples(
                features_df.where(F.col("trip_date") <= cutoff_date).drop(
                    "actual_trips"
                )
            )
        )

    assert collect_features(past + future) == collect_features(past)


def test_zones_are_assigned_to_nearest_centroid(spark, medium_dir):
    actual = (
        to_pandas(queries.zone_profile_clusters(spark, medium_dir))
        .set_index("pulocationid")
        .sort_index()
    )
    trips = to_pandas(read_period(spark, medium_dir))
    hourly_counts = (
        trips.groupby(["pulocationid", trips[PICKUP].dt.hour])
        .size()
        .unstack(fill_value=0)
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 24]
    assert actual.trip_count.to_dict() == hourly_counts.sum(axis=1).to_dict()

    shares = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    centroids = shares.groupby(actual.cluster_id).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index)
        == sorted(actual.reset_index().groupby("cluster_id").pulocationid.min())
        and len(centroids) == 4
    )
    assert (centroids.index[distances.argmin(axis=1)] == actual.cluster_id).all()
    assert actual.squared_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (
        actual.squared_distance.sum()
        < 0.8 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([8, 8], [0, 0]), ([8, 20, 8, 23, 20], [0, 1, 0, 3, 1])]
)
def test_cluster_count_does_not_exceed_distinct_profile_count(
    spark, tmp_path, hours, clusters
):
    trips = [
        make_trip(datetime(2021, 1, 1, hour), route=(zone, 1))
        for zone, hour in enumerate(hours)
    ]
    profiles_df = profiles.hourly_profiles(make_trips_df(spark, trips), min_trips=1)
    model_path = f"{tmp_path}/profiles"
    profiles.train(profiles_df, model_path, restarts=2)
    assert [
        row.cluster_id
        for row in profiles.predict(profiles_df, model_path)
        .orderBy("pulocationid")
        .collect()
    ] == clusters


def test_injected_anomalies_are_detected_with_correct_reason(spark, tmp_path):
    noise = random.Random(4).uniform

    def make_noisy_trip(zone, **overrides):
        miles = zone * noise(0.85, 1.15)
        fare = 3 + 2.5 * miles + noise(0, 1)
        tip = fare * noise(0, 0.25)
        columns = {
            "trip_distance": miles,
            "fare_amount": fare,
            "tip_amount": tip,
        } | overrides
        total = columns["fare_amount"] + columns["tip_amount"] + noise(0, 3)
        return make_trip(
            seconds=miles * 240 * noise(0.8, 1.2),
            route=(zone, 1),
            total=total,
            **columns,
        )

    injected = {
        "fare": make_noisy_trip(1, fare_amount=60.0),
        "tip": make_noisy_trip(2, tip_amount=300.0),
        "duration": make_noisy_trip(3, **{DROPOFF: datetime(2021, 1, 17)}),
        "extras": make_noisy_trip(4, total_amount=400.0),
        "distance": make_noisy_trip(20, pulocationid=1),
    }
    trips = [make_noisy_trip(zone) for zone in range(1, 21) for _ in range(50)] + [
        make_noisy_trip(5, **{DROPOFF: None})
    ]
    trips_df = make_trips_df(
        spark,
        trips
        + [row | {"store_and_fwd_flag": reason} for reason, row in injected.items()],
    )
    anomalies.train(trips_df, str(tmp_path))
    scored = to_pandas(anomalies.predict(trips_df, str(tmp_path)))
    flagged = scored[scored.is_anomaly]
    assert (
        len(scored) == len(trips) + len(injected)
        and np.isfinite(scored.anomaly_score).all()
    )
    assert (
        sorted(flagged.reason) == sorted(injected)
        and (flagged.reason == flagged.store_and_fwd_flag).all()
    )


def test_anomaly_rate_is_low_overall_and_high_for_refunds(spark, medium_dir):
    scored = to_pandas(queries.trip_anomaly_scores(spark, medium_dir))
    assert (
        len(scored) == read_period(spark, medium_dir).count()
        and np.isfinite(scored.anomaly_score).all()
    )
    assert (
        scored.is_anomaly.mean() < 0.05
        and scored.is_anomaly[scored.fare_amount < 0].mean() > 0.95
    )

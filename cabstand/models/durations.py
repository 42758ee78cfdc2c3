"""Trip duration prediction from features known at pickup: the time, both zones and their boroughs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import duration_seconds
from cabstand.models import route_regression
from cabstand.models.features import IS_WEEKEND_EXPR
from cabstand.operators.joins import broadcast_if_small, with_zone_columns
from cabstand.schema import PICKUP, ROUTE

_CATEGORICAL_FEATURES = (*ROUTE, "boroughs", "traffic_hour")
_NUMERIC_FEATURES = ("same_zone",)


def filter_plausible_durations(
    trips: DataFrame, min_seconds: int = 60, max_seconds: int = 10_800
) -> DataFrame:
    """Add `duration_seconds` and keep trips whose duration is within the inclusive bounds."""
    durations_df = trips.withColumn("duration_seconds", duration_seconds())
    return durations_df.filter(
        f"duration_seconds BETWEEN {min_seconds} AND {max_seconds}"
    )


def _with_traffic_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "traffic_hour", F.expr(f"hour({PICKUP}) + if({IS_WEEKEND_EXPR}, 24, 0)")
    )


def _with_geography(routes: DataFrame, zones: DataFrame) -> DataFrame:
    routes = with_zone_columns(routes, zones, "pulocationid", origin="borough")
    routes = with_zone_columns(routes, zones, "dolocationid", destination="borough")
    return routes.selectExpr(
        "*",
        "concat(origin, ' to ', destination) AS boroughs",
        "double(pulocationid = dolocationid) AS same_zone",
    )


def train(trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit and save a `duration_seconds` model on the output of `filter_plausible_durations`."""
    grouped_trips = _with_traffic_hour(trips).groupBy(*ROUTE, "traffic_hour")
    train_df = grouped_trips.agg(
        F.expr("avg(log(duration_seconds)) AS label"), F.count("*").alias("trips")
    )
    route_regression.train(
        _with_geography(train_df, zones),
        _CATEGORICAL_FEATURES,
        _NUMERIC_FEATURES,
        route_prior=0.5,
        path=path,
    )


def predict(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add `predicted_seconds`."""
    features_df = _with_geography(
        _with_traffic_hour(trips),
        broadcast_if_small(zones.select("locationid", "borough")),
    )
    scored_df = route_regression.predict(
        features_df, route_regression.load(path), path, "predicted_seconds"
    )
    return scored_df.select(*trips.columns, "predicted_seconds")

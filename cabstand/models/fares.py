"""Metered fare prediction from distance, tariff, time and route. No monetary amount is used as a feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import month_key
from cabstand.models import route_regression
from cabstand.models.features import TARIFF_EXPR
from cabstand.schema import PICKUP

_CATEGORICAL_FEATURES = ("tariff_month", "tariff", "pickup_hour")
_NUMERIC_FEATURES = ("metered_length", "metered_length_squared", "negotiated_length")


def _with_features(trips: DataFrame) -> DataFrame:
    log_distance = "log1p(rint(greatest(trip_distance, 0) * 10) / 10)"
    return trips.withColumn("tariff_month", month_key()).selectExpr(
        "*",
        f"{TARIFF_EXPR} AS tariff",
        f"hour({PICKUP}) AS pickup_hour",
        f"if(tariff = 'metered', {log_distance}, 0) AS metered_length",
        "metered_length * metered_length AS metered_length_squared",
        f"if(tariff = 'negotiated', {log_distance}, 0) AS negotiated_length",
    )


def train(trips: DataFrame, path: str) -> None:
    """Fit and save a model of `fare_amount`, which must be positive. Each month gets its own price level."""
    train_df = _with_features(trips).selectExpr(
        "*", "log(fare_amount) AS label", "1 AS trips"
    )
    route_regression.train(
        train_df, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES, route_prior=30, path=path
    )


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Add `predicted_fare`. Trips after the last training month use that month's price level."""
    model = route_regression.load(path)
    last_month = max(
        map(
            int,
            model.stages[0].labelsArray[_CATEGORICAL_FEATURES.index("tariff_month")],
        )
    )
    features_df = _with_features(trips).withColumn(
        "tariff_month", F.least("tariff_month", F.lit(last_month))
    )
    return route_regression.predict(features_df, model, path, "predicted_fare").select(
        *trips.columns, "predicted_fare"
    )

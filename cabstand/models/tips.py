"""Classifier for generous tips on card trips. Neither the tip nor the total is used as a feature."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.amounts import to_hundredths
from cabstand.models.features import (
    TARIFF_EXPR,
    IS_WEEKEND_EXPR,
    encoding_stages,
    filter_revenue_trips,
    total_training_weight,
)
from cabstand.schema import PICKUP
from cabstand.scratch import materialize

_CATEGORIES = ("vendorid", "tariff", "pickup_hour", "pulocationid")
_NUMBERS = ("length", "weekend")


def card_trips(trips: DataFrame) -> DataFrame:
    """Keep card-paid revenue trips, the only ones with recorded tips. `generous` flags tips of at least 20% of the fare."""
    is_generous = 5 * to_hundredths("tip_amount") >= to_hundredths("fare_amount")
    return (
        filter_revenue_trips(trips)
        .filter("payment_type = 1")
        .withColumn("generous", is_generous)
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        f"{TARIFF_EXPR} AS tariff",
        f"hour({PICKUP}) AS pickup_hour",
        "rint(log1p(greatest(trip_distance, 0)) * 5) / 5 AS length",
        f"double({IS_WEEKEND_EXPR}) AS weekend",
    )


def train(trips: DataFrame, path: str) -> None:
    """Fit and save a logistic regression on `card_trips`, iterating over weighted aggregates instead of individual trips."""
    aggregated_df = materialize(
        _with_features(trips)
        .groupBy(*_CATEGORIES, *_NUMBERS, F.expr("double(generous) AS label"))
        .agg(F.count("*").alias("trips"))
    )
    reg_param = 5 / total_training_weight(aggregated_df)
    classifier = LogisticRegression(
        weightCol="trips", regParam=reg_param, standardization=False, tol=1e-4
    )
    Pipeline(stages=[*encoding_stages(_CATEGORIES, _NUMBERS), classifier]).fit(
        aggregated_df
    ).save(path)


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Add the `probability` of a generous tip."""
    scored_df = PipelineModel.load(path).transform(_with_features(trips))
    return scored_df.select(
        *trips.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )

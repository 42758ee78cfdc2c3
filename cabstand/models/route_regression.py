"""Ridge regression on the log of a positive target, with a per-route correction.

On the log scale, tariff changes and traffic are multiplicative effects, and a few extreme outliers barely affect
the fit. A route's correction is its mean residual, shrunk towards zero for routes with few trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.models.features import encoding_stages, total_training_weight
from cabstand.operators.joins import broadcast_if_small
from cabstand.schema import ROUTE
from cabstand.scratch import materialize
from cabstand.session import map_concurrently


def train(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    route_prior: float,
    path: str,
) -> None:
    """Fit and save the model. In each input row, `trips` is the trip count and `label` is the mean log target.

    Rows with identical features are aggregated into one weighted row. This gives the same least-squares fit on data
    that does not grow with the trip count. A route with `route_prior` trips has its correction shrunk by half.
    """
    feature_cols = [*categorical_cols, *numeric_cols]
    mean_label = F.expr("sum(label * trips) / sum(trips) AS label")
    aggregated_df = materialize(
        train_df.groupBy(*feature_cols).agg(mean_label, F.sum("trips").alias("trips"))
    )
    ridge = LinearRegression(
        weightCol="trips",
        regParam=0.5 / total_training_weight(aggregated_df),
        standardization=False,
    )
    model = Pipeline(
        stages=[*encoding_stages(categorical_cols, numeric_cols), ridge]
    ).fit(aggregated_df)

    # Adding the route to the grouping would barely reduce the row count, so score the input directly in that case.
    scoring_df = aggregated_df if set(ROUTE) <= set(feature_cols) else train_df
    correction = F.expr(
        f"sum((label - prediction) * trips) / (sum(trips) + {route_prior}) AS correction"
    )
    corrections_df = model.transform(scoring_df).groupBy(*ROUTE).agg(correction)
    writers = {
        "regression": model.write(),
        "routes": corrections_df.write.format("parquet"),
    }
    map_concurrently(
        train_df.sparkSession,
        lambda name: writers[name].save(f"{path}/{name}"),
        writers,
    )


def load(path: str) -> PipelineModel:
    """Load the saved regression model, without its route corrections."""
    return PipelineModel.load(f"{path}/regression")


def predict(
    features_df: DataFrame, model: PipelineModel, path: str, output_col: str
) -> DataFrame:
    """Add the route-corrected prediction as `output_col`. The input must contain the feature columns."""
    corrections_df = broadcast_if_small(
        features_df.sparkSession.read.parquet(f"{path}/routes")
    )
    scored_df = model.transform(features_df).join(corrections_df, list(ROUTE), "left")
    return scored_df.selectExpr(
        *features_df.columns,
        f"exp(prediction + coalesce(correction, 0)) AS {output_col}",
    )

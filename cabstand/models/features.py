"""Shared helpers for the trip models: train/test split, common features and training on weighted aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.filters import is_plausible_distance, is_plausible_total
from cabstand.schema import PICKUP

# Rate code 2 is the flat airport fare and 5 is a negotiated fare. All others, including unknown codes, are metered.
TARIFF_EXPR = (
    "CASE ratecodeid WHEN 2 THEN 'flat' WHEN 5 THEN 'negotiated' ELSE 'metered' END"
)
IS_WEEKEND_EXPR = f"weekday({PICKUP}) >= 5"


def split_by_day(
    trips: DataFrame, holdout_interval: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and test sets. Whole days are held out, so duplicates cannot leak across the split."""
    is_holdout = F.dayofmonth(PICKUP) % holdout_interval == 0
    return trips.filter(~is_holdout), trips.filter(is_holdout)


def filter_revenue_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a plausible distance and total and a positive fare."""
    return trips.filter(
        is_plausible_distance() & is_plausible_total() & (F.col("fare_amount") > 0)
    )


def encoding_stages(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> list[Estimator | Transformer]:
    """Return the stages that build the `features` vector. Null or unseen categories do not affect the prediction."""
    index_cols = [f"{name}_index" for name in categorical_cols]
    vector_cols = [f"{name}_vector" for name in categorical_cols]
    return [
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, *numeric_cols], outputCol="features"),
    ]


def total_training_weight(aggregated_df: DataFrame) -> int:
    """Return the sum of the `trips` weight column. Raise `ValueError` if there are no trips."""
    (total_trips,) = aggregated_df.agg(F.sum("trips")).first()
    if not total_trips:
        raise ValueError("There are no trips to learn from.")
    return total_trips

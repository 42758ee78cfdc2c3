"""Trip anomaly detection based on distance, duration, route and charges.

Each measure of a normal trip can be predicted from another: distance from route, duration and fare from
distance, and so on. A linear regression is fitted to each such pair, per tariff. The anomaly score combines
the standardized residuals of all the regressions, so a long, slow, expensive trip is normal while a short
trip at the same price is not. The regressions are then refitted without the outliers of the initial fit,
which would otherwise inflate the residual variance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import duration_seconds
from cabstand.models.features import TARIFF_EXPR
from cabstand.operators.joins import broadcast_if_small
from cabstand.schema import ROUTE
from cabstand.scratch import materialize

ANOMALY_THRESHOLD = 7.0

# Maps each scored measure to its predictor.
PREDICTORS = {
    "distance": "route",
    "duration": "distance",
    "fare": "distance",
    "tip": "fare",
    "extras": "fare",
}

_TRIM_DEVIATIONS = 4
# Added to every variance so that a constant measure, such as a flat fare, tolerates small deviations.
_VARIANCE_FLOOR = 0.05**2


def _log_scale_expr(value: str) -> str:
    """Return SQL for a signed log transform, which is defined for the zero and negative values we need to detect."""
    return f"signum({value}) * log1p(abs({value}))"


def _with_scaled_measures(trips: DataFrame, path: str) -> DataFrame:
    """Add the log-scaled measures. `route` is the mean log-scaled distance of the trip's route."""
    measures = {
        "distance": "trip_distance",
        "duration": "duration_seconds / 60",
        "fare": "fare_amount",
        "tip": "tip_amount / 5",
        "extras": "(total_amount - fare_amount - tip_amount) / 5",
    }
    return (
        trips.withColumn("duration_seconds", duration_seconds())
        .join(
            broadcast_if_small(trips.sparkSession.read.parquet(f"{path}/routes")),
            list(ROUTE),
            "left",
        )
        .selectExpr(
            "*",
            f"{TARIFF_EXPR} AS tariff",
            *(f"{_log_scale_expr(expr)} AS {name}" for name, expr in measures.items()),
        )
    )


def _standardized_residual_expr(name: str) -> str:
    """Return SQL for the absolute standardized residual, or 0 if the measure, predictor or coefficients are null."""
    return f"coalesce(abs({name} - {name}_base - {name}_slope * {PREDICTORS[name]}) * {name}_scale, 0)"


def _fit_linear_models(measures_df: DataFrame, trim: bool) -> DataFrame:
    """Fit `_base` (intercept), `_slope` and `_scale` (inverse residual standard deviation) per tariff and measure.

    All regressions are fitted by least squares in one aggregation, from the means of x, y and their products.
    """
    point_exprs = []
    moment_exprs = []
    coefficient_exprs = []
    for name, predictor in PREDICTORS.items():
        x, y, xx, xy, yy, slope = (
            f"{name}_{term}" for term in ("x", "y", "xx", "xy", "yy", "slope")
        )
        is_valid = f"{predictor} IS NOT NULL" + (
            f" AND {_standardized_residual_expr(name)} < {_TRIM_DEVIATIONS}"
            if trim
            else ""
        )
        point_exprs += [
            f"if({is_valid}, {name}, NULL) AS {y}",
            f"if({y} IS NULL, NULL, {predictor}) AS {x}",
        ]
        terms = {x: x, y: y, xx: f"{x} * {x}", xy: f"{x} * {y}", yy: f"{y} * {y}"}
        moment_exprs += [
            F.expr(f"avg({expr}) AS {term}") for term, expr in terms.items()
        ]
        covariance = f"({xy} - {x} * {y})"
        coefficient_exprs += [
            f"{covariance} / ({xx} - {x} * {x} + 1e-9) AS {slope}",
            f"{y} - {slope} * {x} AS {name}_base",
            f"1 / sqrt({yy} - {y} * {y} - {slope} * {covariance} + {_VARIANCE_FLOOR}D) AS {name}_scale",
        ]
    return (
        measures_df.selectExpr("tariff", *point_exprs)
        .groupBy("tariff")
        .agg(*moment_exprs)
        .selectExpr("tariff", *coefficient_exprs)
    )


def train(trips: DataFrame, path: str, max_miles: float = 100) -> None:
    """Compute and save the baseline distance per route and the regression coefficients per tariff.

    Distances of `max_miles` or more are treated as meter faults and excluded from the route baseline; pass
    infinity to include them. These trips are still scored like any other.
    """
    valid_distance_df = trips.filter(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_miles)
    )
    valid_distance_df.groupBy(*ROUTE).agg(
        F.expr(f"avg({_log_scale_expr('trip_distance')}) AS route")
    ).write.parquet(f"{path}/routes")
    measures_df = _with_scaled_measures(trips, path)
    initial_fit_df = broadcast_if_small(
        materialize(_fit_linear_models(measures_df, trim=False))
    )
    _fit_linear_models(
        measures_df.join(initial_fit_df, "tariff"), trim=True
    ).write.parquet(f"{path}/lines")


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Add `duration_seconds`, `anomaly_score`, `is_anomaly` and `reason`.

    `reason` is the measure with the largest standardized residual, set only for anomalies. Normal trips score about 2.
    """
    coefficients_df = broadcast_if_small(
        trips.sparkSession.read.parquet(f"{path}/lines")
    )
    residual_cols = [f"{name}_off" for name in PREDICTORS]
    reason_cases = " ".join(
        f"WHEN {name}_off = worst THEN '{name}'" for name in PREDICTORS
    )
    return (
        _with_scaled_measures(trips, path)
        .join(coefficients_df, "tariff", "left")
        .selectExpr(
            *trips.columns,
            "duration_seconds",
            *(
                f"{_standardized_residual_expr(name)} AS {name}_off"
                for name in PREDICTORS
            ),
        )
        .selectExpr(
            "*",
            f"sqrt({' + '.join(f'{residual} * {residual}' for residual in residual_cols)}) AS anomaly_score",
            f"greatest({', '.join(residual_cols)}) AS worst",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)
        .withColumn(
            "reason", F.expr(f"CASE WHEN NOT is_anomaly THEN NULL {reason_cases} END")
        )
        .drop("worst", *residual_cols)
    )

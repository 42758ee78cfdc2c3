"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

A group's estimate is the mean and covariance of the `support` fraction of its points whose covariance has the
smallest determinant. It is approximated by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two
initialisations, the medians and the sample moments, continuing with the better one. Each step is one aggregation:
points are summed in narrow bins (shells) of Mahalanobis distance, and bins are selected nearest first. A group is
therefore never sorted or collected, whatever its size, and integer sums make the result independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.joins import is_small
from cabstand.scratch import Workspace, materialize

# Distance bins per unit of ln(1 + squared distance), so that each is about 3% wide.
_SHELLS = 32

# Number of C-steps run for every initialisation before the best one is selected.
_TRIAL_STEPS = 2

# Convergence tolerance: stop when no group's log-determinant decreases by more than this.
_TOLERANCE = 0.01


class MinCovDetEstimator:
    """Fits and applies MCD estimates for points with a `scope` and an integer column for each key of `std_floors`.

    The square of each floor is added to its feature's variance. This regularisation keeps near-constant features
    usable and prevents a cluster of near-duplicates from making the covariance singular.
    """

    def __init__(
        self,
        std_floors: Mapping[str, float],
        support: float = 0.75,
        max_steps: int = 20,
    ):
        if not 0.5 <= support < 1 or min(std_floors.values()) <= 0:
            raise ValueError(
                "The support must be at least 0.5 and below 1, and every floor positive."
            )
        self._features = list(std_floors)
        self._floors = list(std_floors.values())
        self._support = support
        self._max_steps = max_steps
        self._axes = range(len(std_floors))
        self._cells = list(combinations_with_replacement(self._axes, 2))

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit materialized `points` and materialize one row per scope: `mean_i`, precision `p_i_j` and `log_det`."""
        with Workspace(points.sparkSession) as workspace:
            model = workspace.advance("model", self._inverted(self._starts(points)))
            join_hint = "broadcast" if is_small(model) else "merge"
            for step in range(1, _TRIAL_STEPS + self._max_steps + 1):
                updated = self._inverted(
                    self._concentrate(points, model.hint(join_hint))
                )
                model = workspace.advance(
                    "model",
                    (
                        _select_best_initialization(updated)
                        if step == _TRIAL_STEPS
                        else updated
                    ),
                )
                if (
                    step >= _TRIAL_STEPS
                    and model.filter(f"previous - log_det > {_TOLERANCE}").isEmpty()
                ):
                    break
            return materialize(model.drop("start", "previous")).hint(join_hint)

    def squared_distance(self) -> str:
        """Return SQL for the squared Mahalanobis distance of a point joined with a row from `fit`."""
        deviations = [f"({name} - mean_{i})" for i, name in enumerate(self._features)]
        terms = (
            f"{1 if i == j else 2} * p_{i}_{j} * {deviations[i]} * {deviations[j]}"
            for i, j in self._cells
        )
        return f"abs({' + '.join(terms)})"

    def _sums(self) -> dict[str, str]:
        """Return SQL for each point's contribution to the sufficient statistics."""
        names = self._features
        products = {
            f"s_{i}_{j}": f"CAST({names[i]} AS long) * {names[j]}"
            for i, j in self._cells
        }
        return {"n": "1", **{f"s_{i}": names[i] for i in self._axes}, **products}

    def _moments(self, scale: float) -> list[str]:
        means = [f"s_{i} / n AS mean_{i}" for i in self._axes]
        return means + [
            f"{scale}D * (s_{i}_{j} / n - s_{i} / n * s_{j} / n) AS p_{i}_{j}"
            for i, j in self._cells
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build both initial estimates. Exact medians keep a count per distinct value; integer features have few."""
        sums = [f"sum({term}) AS {name}" for name, term in self._sums().items()]
        medians = [
            f"median({name}) AS median_{i}" for i, name in enumerate(self._features)
        ]
        totals = points.groupBy("scope").agg(*map(F.expr, sums + medians))
        median_init = [f"median_{i} AS mean_{i}" for i in self._axes] + [
            f"0D AS p_{i}_{j}" for i, j in self._cells
        ]
        init_structs = (
            f"struct({k} AS start, {', '.join(fields)})"
            for k, fields in enumerate([median_init, self._moments(1)])
        )
        return totals.selectExpr("scope", f"inline(array({', '.join(init_structs)}))")

    def _concentrate(self, points: DataFrame, model: DataFrame) -> DataFrame:
        """Compute the moments of the points nearest each estimate. The last selected bin may have fractional weight."""
        distance_bin = F.expr(
            f"floor({_SHELLS} * log1p({self.squared_distance()})) AS shell"
        )
        sums = (F.expr(f"sum({term}) AS {name}") for name, term in self._sums().items())
        bins = (
            points.join(model, "scope")
            .groupBy("scope", "start", "log_det", distance_bin)
            .agg(*sums)
        )

        window = "OVER (PARTITION BY scope, start ORDER BY shell)"
        remaining = f"ceil({self._support}D * sum(n) OVER (PARTITION BY scope, start)) - (sum(n) {window} - n)"
        support_bins = bins.selectExpr("*", f"{remaining} AS wanted").filter(
            "wanted > 0"
        )
        running_sums = (
            f"sum({name} * least(1, wanted / n)) {window} AS {name}"
            for name in self._sums()
        )
        totals = support_bins.selectExpr(
            "scope",
            "start",
            "log_det AS previous",
            "wanted <= n AS outermost",
            *running_sums,
        )

        # Consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
        dimensions = len(self._features)
        scale = self._support / chi_square_cdf(
            chi_square_quantile(self._support, dimensions), dimensions + 2
        )
        return totals.filter("outermost").selectExpr(
            "scope", "start", "previous", *self._moments(scale)
        )

    def _inverted(self, moments: DataFrame) -> DataFrame:
        """Regularise the covariances `p_i_j` with the floors, invert them by the sweep operator, and add `log_det`."""

        def cell_name(i: int, j: int) -> str:
            return f"p_{min(i, j)}_{max(i, j)}"

        def sweep_cell(i: int, j: int, k: int) -> str:
            if i == j == k:
                return f"-1 / {cell_name(k, k)}"
            if k in (i, j):
                return f"{cell_name(i, j)} / {cell_name(k, k)}"
            return f"{cell_name(i, j)} - {cell_name(i, k)} * {cell_name(j, k)} / {cell_name(k, k)}"

        steps = [
            {
                cell_name(i, i): f"{cell_name(i, i)} + {self._floors[i] ** 2}D"
                for i in self._axes
            }
            | {"log_det": "0D"}
        ]
        for k in self._axes:
            cells = {cell_name(i, j): sweep_cell(i, j, k) for i, j in self._cells}
            steps.append(cells | {"log_det": f"log_det + ln({cell_name(k, k)})"})
        steps.append({cell_name(i, j): f"-{cell_name(i, j)}" for i, j in self._cells})
        for step in steps:
            moments = moments.withColumns(
                {name: F.expr(sql) for name, sql in step.items()}
            )
        return moments


def _select_best_initialization(model: DataFrame) -> DataFrame:
    ranked = model.selectExpr(
        "*", "row_number() OVER (PARTITION BY scope ORDER BY log_det, start) AS place"
    )
    return ranked.filter("place = 1").drop("place")


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the regularised incomplete gamma function."""
    half, shape = value / 2, degrees_of_freedom / 2
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(100 + int(value))
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high

"""Exact quantiles of integer values per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `trip_count` n and, for each quantile q, the value at ascending rank ceil(q * n).

    Values are aggregated into a histogram before the shuffle, so each group sorts only its distinct values
    (seconds or cents), whose cardinality levels off long before the trip count does.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    return histogram_quantiles(histogram_df, keys, value_col, quantiles)


def histogram_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Like `exact_quantiles`, but for pre-aggregated rows where `frequency` is the count of each value."""
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile_exprs = (
        F.expr(
            f"min({value_col}) FILTER (WHERE reached * {q.denominator} >= size * {q.numerator}) AS {name}"
        )
        for name, q in quantiles.items()
    )
    return (
        histogram_df.withColumns(
            {
                "reached": F.sum("frequency").over(cumulative_window),
                "size": F.sum("frequency").over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(F.sum("frequency").alias("trip_count"), *quantile_exprs)
    )

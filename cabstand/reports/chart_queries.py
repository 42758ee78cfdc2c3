"""The three generic chart query types: aggregate, table and pivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.top_rows import (
    SortKey,
    top_n_candidates,
    top_n_rows,
    with_global_row_number,
)

# Row cap for ad-hoc query results and single-task row numbering. Also the default limit of `table_query`.
MAX_RESULT_ROWS = 100_000

# Up to this limit, merging each partition's top rows is cheaper than searching for the cutoff value.
_SHORT_LIST_ROWS = 100

TIME_GRAINS = ("day", "week", "month", "quarter", "year")

# Sums and averages use decimals, so the results do not depend on summation order.
_AGGREGATES = {
    "max": "max(`{}`)",
    "min": "min(`{}`)",
    "count": "count(`{}`)",
    "sum": "CAST(sum(CAST(`{}` AS DECIMAL(38, 10))) AS DOUBLE)",
    "avg": "CAST(sum(CAST(`{0}` AS DECIMAL(38, 10))) AS DOUBLE) / count(`{0}`)",
}


@dataclass(frozen=True)
class Metric:
    """An aggregate of a dataset column, aliased to `label` (default: the column name)."""

    column: str
    aggregate: str = "max"
    label: str | None = None

    def __post_init__(self) -> None:
        if self.aggregate not in _AGGREGATES:
            raise ValueError(
                f"Unknown aggregate {self.aggregate!r}; choose from {', '.join(_AGGREGATES)}."
            )

    @property
    def name(self) -> str:
        return self.label or self.column

    def expression(self) -> Column:
        return F.expr(_AGGREGATES[self.aggregate].format(self.column)).alias(self.name)


@dataclass(frozen=True)
class TimeAxis:
    """A date or timestamp column truncated to a time grain. Weeks start on Monday."""

    column: str
    grain: str
    label: str | None = None

    def __post_init__(self) -> None:
        if self.grain not in TIME_GRAINS:
            raise ValueError(
                f"Unknown time grain {self.grain!r}; choose from {', '.join(TIME_GRAINS)}."
            )

    @property
    def name(self) -> str:
        return self.label or self.column

    def expression(self) -> Column:
        return (
            F.to_date(self.column)
            if self.grain == "day"
            else F.trunc(self.column, self.grain)
        ).alias(self.name)


def regroup(
    dataset: DataFrame, dimensions: Sequence[str | TimeAxis], metrics: Sequence[Metric]
) -> DataFrame:
    """Group `dataset` by `dimensions` and compute `metrics`."""
    group_keys = [
        key.expression() if isinstance(key, TimeAxis) else key for key in dimensions
    ]
    return dataset.groupBy(*group_keys).agg(
        *(metric.expression() for metric in metrics)
    )


def metric_query(
    dataset: DataFrame,
    dimensions: Sequence[str | TimeAxis],
    metrics: Sequence[Metric],
    row_limit: int | None = None,
) -> DataFrame:
    """Aggregate `dataset` and return the top `row_limit` groups (all if None) by the first metric, ranked in `place`.

    Ties are broken by the dimensions in ascending order. Ranking requires a sort; use `regroup` to avoid it.
    """
    aggregated_df = regroup(dataset, dimensions, metrics)
    sort_keys = [
        SortKey(metrics[0].name, descending=True),
        *map(SortKey, aggregated_df.columns[: len(dimensions)]),
    ]
    return _top_n_rows(aggregated_df, sort_keys, row_limit)


def table_query(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[SortKey],
    row_limit: int | None = MAX_RESULT_ROWS,
) -> DataFrame:
    """Return `place` and `columns` for the first `row_limit` rows (all if None) in sort order, without aggregating."""
    return _top_n_rows(df, order_by, row_limit).select("place", *columns)


def _top_n_rows(
    df: DataFrame, order_by: Sequence[SortKey], limit: int | None
) -> DataFrame:
    if limit is None:
        return with_global_row_number(df, order_by)
    if limit > MAX_RESULT_ROWS:
        return with_global_row_number(df, order_by).filter(F.col("place") <= limit)
    return top_n_rows(
        top_n_candidates(df, order_by, limit) if limit > _SHORT_LIST_ROWS else df,
        order_by,
        limit,
    )


def pivot_series(
    dataset: DataFrame,
    index_col: str,
    series_col: str,
    value_col: str,
    labels: Mapping[object, str],
) -> DataFrame:
    """Pivot to one row per `index_col` value and one column per series, named by `labels`. Missing cells are null."""
    pivoted_df = (
        dataset.groupBy(index_col).pivot(series_col, list(labels)).max(value_col)
    )
    return pivoted_df.toDF(index_col, *labels.values()).orderBy(index_col)

"""Ad-hoc SQL over the tables and datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabstand.reports.chart_queries import MAX_RESULT_ROWS
from cabstand.reports.datasets import DATASETS
from cabstand.reports.facts import to_facts
from cabstand.reports.summary import datasets_from_summary


def register_views(
    trips: DataFrame,
    report_trips: DataFrame,
    zones: DataFrame,
    summary: DataFrame | None = None,
) -> None:
    """Register temp views for `trips`, `taxi_zones`, `report_trips` and the ten datasets built from `report_trips`.

    If a `summary` of `report_trips` is given, the datasets are read from it instead. The views are
    session-scoped and replace any existing views with the same names.
    """
    views = {"trips": trips, "taxi_zones": zones, "report_trips": report_trips}
    if summary is None:
        facts = to_facts(report_trips)
        views |= {name: dataset.build(facts) for name, dataset in DATASETS.items()}
    else:
        views |= datasets_from_summary(summary)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def read_only_query(
    spark: SparkSession, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Return the full result of `query`, binding its `:name` markers to `parameters`.

    The SQL is wrapped in a subquery, so statements that create, modify or drop anything are rejected.
    """
    return spark.sql(
        f"SELECT * FROM (\n{query.strip().removesuffix(';')}\n)",
        args=dict(parameters or {}),
    )


def run_sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, object] | None = None,
    row_limit: int = MAX_RESULT_ROWS,
) -> DataFrame:
    """Run a `read_only_query` for interactive use, returning up to `row_limit` rows (capped at `MAX_RESULT_ROWS`)."""
    return read_only_query(spark, query, parameters).limit(
        min(row_limit, MAX_RESULT_ROWS)
    )

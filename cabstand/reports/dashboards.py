"""User-defined SQL datasets and charts, saved in the warehouse and evaluated on demand.

A definition is a JSON object. `datasets` holds named queries over `trips` and `taxi_zones`; `charts` holds configs:

    {"datasets": {"daily": "SELECT date(tpep_pickup_datetime) AS day, count(*) AS trips FROM trips GROUP BY 1"},
     "charts": {
        "peaks": {"dataset": "daily", "dimensions": [{"column": "day", "grain": "month"}],
                  "metrics": [{"column": "trips", "aggregate": "max"}]},
        "busiest": {"dataset": "daily", "order_by": [{"name": "trips", "descending": true}], "row_limit": 10}}}

A chart with `metrics` aggregates its dataset. If `row_limit` is set, only the top groups by the first metric are
kept. A chart with `order_by` returns the dataset's rows in sorted order, optionally projected to `columns` and
limited to `row_limit` rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from cabstand.operators.top_rows import SortKey
from cabstand.reports.adhoc import read_only_query
from cabstand.reports.chart_queries import (
    Metric,
    TimeAxis,
    metric_query,
    regroup,
    table_query,
)
from cabstand.scratch import Workspace
from cabstand.sources.storage import StoragePath
from cabstand.warehouse.catalog import Warehouse


def save_dashboard(warehouse: Warehouse, name: str, definition: Mapping) -> None:
    """Save a dashboard definition as a new version, superseding any earlier one with the same name.

    A dry run on empty datasets first rejects definitions that would fail or have side effects.
    """
    for identifier in (name, *definition["charts"]):
        _validate_name(identifier)
    _build_charts(warehouse, definition, lambda dataset: dataset.limit(0))
    dashboard_dir = _folder(warehouse, name)
    (
        dashboard_dir / str(max(map(int, dashboard_dir.names()), default=0) + 1)
    ).write_text(json.dumps(definition, indent=2))


def list_dashboards(warehouse: Warehouse) -> list[str]:
    return (warehouse.root / "_dashboards").names()


def evaluate_dashboard(warehouse: Warehouse, name: str) -> dict[str, DataFrame]:
    """Evaluate each chart against the current data and publish it as the table `<dashboard>__<chart>`.

    Each dataset is materialized once and shared by the charts that use it.
    """
    dashboard_dir = _folder(warehouse, name)
    if not (versions := dashboard_dir.names()):
        raise KeyError(
            f"There is no dashboard {name!r}; the saved ones are {list_dashboards(warehouse)}."
        )
    definition = json.loads((dashboard_dir / max(versions, key=int)).read_text())
    with Workspace(warehouse.spark) as workspace:
        charts = _build_charts(warehouse, definition, workspace.store)
        published = warehouse.publish(
            {f"{name}__{chart}": df for chart, df in charts.items()}
        )
    return dict(zip(charts, published.values(), strict=True))


def _validate_name(name: str) -> str:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores."
        )
    return name


def _folder(warehouse: Warehouse, name: str) -> StoragePath:
    """Return the directory holding a dashboard's numbered versions. The highest version is the current one."""
    return warehouse.root / f"_dashboards/{_validate_name(name)}"


def _build_charts(
    warehouse: Warehouse, definition: Mapping, prepare_dataset: Callable
) -> dict[str, DataFrame]:
    for view, table in {
        "trips": warehouse.trips,
        "taxi_zones": warehouse.zones,
    }.items():
        table.require_complete()
        table.read().createOrReplaceTempView(view)
    required = {config["dataset"] for config in definition["charts"].values()}
    datasets = {
        name: prepare_dataset(
            read_only_query(warehouse.spark, definition["datasets"][name])
        )
        for name in required
    }
    return {
        name: _build_chart(datasets[config["dataset"]], config)
        for name, config in definition["charts"].items()
    }


def _build_chart(dataset: DataFrame, config: Mapping) -> DataFrame:
    if "metrics" not in config:
        sort_keys = [SortKey(**key) for key in config["order_by"]]
        columns = config.get("columns", dataset.columns)
        return table_query(dataset, columns, sort_keys, config.get("row_limit"))
    dimensions = [
        axis if isinstance(axis, str) else TimeAxis(**axis)
        for axis in config.get("dimensions", [])
    ]
    metrics = [Metric(**metric) for metric in config["metrics"]]
    if "row_limit" in config:
        return metric_query(dataset, dimensions, metrics, config["row_limit"])
    return regroup(dataset, dimensions, metrics)

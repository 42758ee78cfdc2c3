"""Tests for analyses and models that run on warehouse tables."""

from datetime import datetime

import pytest

from cabstand.functions.times import Period
from cabstand.plans.studies import MODELS, Study
from cabstand.schema import ZONE_FIELDS, ddl
from cabstand.session import create_local_df
from cabstand.sources.tables import read_table, read_zones
from cabstand.warehouse.catalog import scratch_warehouse

OUTPUTS = {
    "fares": "predicted_fare",
    "durations": "predicted_seconds",
    "tips": "probability",
    "demand": "forecast_trips",
    "profiles": "squared_distance",
    "anomalies": "anomaly_score",
}


@pytest.fixture(scope="module")
def city(spark, small_dir):
    """Return a warehouse of sample trips whose zone table has duplicate rows and one row with a missing ID."""
    warehouse = scratch_warehouse(spark)
    zones_df = read_zones(spark, small_dir)
    warehouse.append_trips(read_table(spark, small_dir, "trips_raw"))
    missing_id_df = create_local_df(
        spark, [(0, "Nowhere", "No id", "Airport")], ddl(ZONE_FIELDS)
    )
    warehouse.zones.replace_all(zones_df.union(zones_df).union(missing_id_df))
    return warehouse


@pytest.mark.parametrize("name", MODELS)
def test_model_trained_on_one_period_scores_next_period(city, tmp_path, name):
    split_date = datetime(2022, 1, 1)
    model_path = str(tmp_path / name)
    MODELS[name].train(
        Study.of(city, Period(datetime(2019, 1, 1), split_date)), model_path
    )
    scored_df = MODELS[name].score(
        Study.of(city, Period(split_date, datetime(2024, 1, 1))), model_path
    )
    values = scored_df.select(OUTPUTS[name]).toArrow().column(0).to_pylist()
    assert values and all(0 <= value < float("inf") for value in values)

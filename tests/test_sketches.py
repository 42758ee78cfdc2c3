import math

import pyarrow.parquet as pq
import pytest

from cabstand.functions.labels import payment_method
from cabstand.functions.times import month_start
from cabstand.schema import PICKUP
from cabstand.sketches import queries
from cabstand.sketches.summaries import (
    SKETCH_BITS,
    estimate_distinct_routes,
    monthly_route_sketches,
)
from cabstand.sources.tables import read_period
from tests.support import connect_duckdb, collect_tuples

EXACT_ROUTES = f"""
    SELECT span, count(*), count(DISTINCT (coalesce(pulocationid, 0), coalesce(dolocationid, 0)))
    FROM (SELECT *, unnest([strftime({PICKUP}, '%Y-%m'), strftime({PICKUP}, '%Y'), 'ALL']) AS span FROM trips_raw)
    WHERE year({PICKUP}) BETWEEN 2019 AND 2023 GROUP BY span ORDER BY span
"""


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_distinct_route_counts_are_exact_within_sketch_capacity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = connect_duckdb(data_dir).sql(EXACT_ROUTES).fetchall()
    assert (
        sorted(collect_tuples(queries.approx_distinct_routes(spark, data_dir)))
        == exact_counts
    )


def test_saturated_sketches_have_bounded_size_and_error_and_ignore_duplicates(spark):
    pickup_expr = f"make_timestamp_ntz(2021, int(id % 2) + 1, 1, 0, 0, 0) AS {PICKUP}"
    trips_df = spark.range(200_000).selectExpr(
        pickup_expr, "id div 500 AS pulocationid", "id % 500 AS dolocationid"
    )
    sketches_df = monthly_route_sketches(trips_df)
    assert all(
        len(row.routes) < 8 * 2**SKETCH_BITS + 100 for row in sketches_df.collect()
    )

    estimates = dict(estimate_distinct_routes(sketches_df).drop("trip_count").collect())
    exact_counts = {
        "2021-01": 100_000,
        "2021-02": 100_000,
        "2021": 200_000,
        "ALL": 200_000,
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)
    duplicate_trip_sketches_df = monthly_route_sketches(
        trips_df.union(trips_df).repartition(7)
    )
    assert (
        dict(
            estimate_distinct_routes(duplicate_trip_sketches_df)
            .drop("trip_count")
            .collect()
        )
        == estimates
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_stratified_sample_represents_every_stratum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    strata_cols = ["month", "payment_method"]
    trips_df = read_period(spark, data_dir).withColumns(
        {"month": month_start(), "payment_method": payment_method()}
    )
    trips_df = trips_df.toArrow().to_pandas()
    sample_df = queries.stratified_trip_sample(spark, data_dir).toArrow().to_pandas()
    sizes = trips_df.groupby(strata_cols).size()
    assert sample_df.groupby(strata_cols).size().to_dict() == {
        stratum: math.ceil(n / 100) for stratum, n in sizes.items()
    }
    assert sample_df.groupby(strata_cols).weight.sum().to_dict() == pytest.approx(
        sizes.to_dict()
    )

    sample_counts = sample_df.drop(columns="weight").value_counts()
    assert (
        sample_counts
        <= trips_df[sample_counts.index.names].value_counts()[sample_counts.index]
    ).all()
    low_fare_share = sample_df.weight[sample_df.total_amount < 15].sum() / len(trips_df)
    assert low_fare_share == pytest.approx(
        (trips_df.total_amount < 15).mean(), abs=3 / math.sqrt(len(sample_df))
    )


def test_stratified_sample_is_independent_of_row_order_and_file_layout(
    spark, small_dir, tmp_path
):
    pq.write_table(
        pq.read_table(f"{small_dir}/trips_raw.parquet")[::-1],
        tmp_path / "trips_raw.parquet",
        500,
    )
    first, second = (
        sorted(collect_tuples(queries.stratified_trip_sample(spark, str(path))))
        for path in (small_dir, tmp_path)
    )
    assert first == second

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import ParseException

from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.reports import queries
from cabstand.reports.adhoc import register_views, run_sql
from cabstand.reports.chart_queries import Metric, TimeAxis, metric_query
from cabstand.reports.charts import (
    REPORTS,
    build_charts,
    build_report,
    get_report_charts,
)
from cabstand.reports.dashboards import evaluate_dashboard, save_dashboard
from cabstand.reports.datasets import DATASETS
from cabstand.reports.facts import to_facts
from cabstand.reports.publish import (
    publish_charts,
    publish_datasets,
    publish_report,
    refresh_monthly_trips,
)
from cabstand.reports.summary import (
    build_datasets,
    current_summary,
    datasets_from_summary,
    refresh_summary,
    summarize,
)
from cabstand.schema import conform_trips
from cabstand.sources.tables import read_period, conform_period_trips
from cabstand.warehouse.catalog import open_warehouse
from cabstand.warehouse.upkeep import drop_pickup_month
from tests.support import (
    executed_plan,
    settings,
    make_trip,
    make_trips_df,
    collect_tuples,
)

# Synthetic trips covering every boundary value: pickup, passengers, distance, route, payment type, fare, tip and total.
BOUNDARY_TRIPS = [
    ("2018-12-31 23:59:59", 1, 1.0, (1, 2), 1, 10, 1, 11),
    ("2019-01-01 00:00:00", None, 0.5, (1, 2), None, 0, 1, 4.99),
    ("2019-01-06 23:00:00", 0, 2.5, (1, 2), 1, 4, 1, 5),
    ("2019-01-07 23:00:00", 1.9, 3.5, (2, 1), 2, 10, 0, 10),
    ("2019-01-07 23:30:00", 9, 49.5, (2, 3), 1, 80, 20, 100),
    ("2019-02-01 08:00:00", 10, 50, (3, 1), 3, 500, 0, 500),
    ("2019-02-01 08:30:00", -1, 0, (3, 1), 4, -20, 0, -20),
    ("2023-12-31 23:59:59", 2, 1.5, (1, 3), 5, 0, 0, 0),
    ("2024-01-01 00:00:00", 1, 1.0, (1, 2), 1, 10, 1, 11),
]
JAN = date(2019, 1, 1)
FEB = date(2019, 2, 1)
DEC = date(2023, 12, 1)
EXPECTED = {
    "monthly_trips": [
        (JAN, 4, 119.99, 30.0, 14.0),
        (FEB, 2, 480.0, 240.0, 25.0),
        (DEC, 1, 0.0, 0.0, 1.5),
    ],
    "daily_revenue": [
        (JAN, 1, 4.99, 1.0),
        (date(2019, 1, 6), 1, 5.0, 1.0),
        (date(2019, 1, 7), 2, 110.0, 20.0),
        (FEB, 2, 480.0, 0.0),
        (date(2023, 12, 31), 1, 0.0, 0.0),
    ],
    "payment_type_monthly": [
        (JAN, "Cash", 1, 10.0),
        (JAN, "Credit Card", 2, 105.0),
        (JAN, "Other", 1, 4.99),
        (FEB, "Dispute", 1, -20.0),
        (FEB, "No Charge", 1, 500.0),
        (DEC, "Other", 1, 0.0),
    ],
    "fare_distribution": [
        ("0-5", 1, 1, None),
        ("5-10", 2, 1, 25.0),
        ("10-15", 3, 1, 0.0),
        ("100+", 8, 1, 25.0),
    ],
    "hourly_patterns": [
        (23, 1, 2, 55.0, 10.0),
        (0, 2, 1, 4.99, 1.0),
        (8, 5, 2, 240.0, 0.0),
        (23, 7, 2, 2.5, 0.5),
    ],
    "top_pickup_locations": [
        (1, 3, 3.33, 1.5, 9.99),
        (2, 2, 55.0, 26.5, 110.0),
        (3, 2, 240.0, 25.0, 480.0),
    ],
    "top_dropoff_locations": [
        (1, 3, 163.33, 490.0),
        (2, 2, 5.0, 9.99),
        (3, 2, 50.0, 100.0),
    ],
    "top_routes": [
        (1, 2, 2, 5, 1.5),
        (3, 1, 2, 240, 25),
        (1, 3, 1, 0, 1.5),
        (2, 1, 1, 10, 3.5),
        (2, 3, 1, 100, 49.5),
    ],
    "passenger_analysis": [
        (0, 2, 1.5, 5, 1),
        (1, 1, 3.5, 10, 0),
        (2, 1, 1.5, 0, 0),
        (9, 1, 49.5, 100, 20),
    ],
    "distance_vs_fare": [
        (0.0, 4.99, 1.0, 1),
        (2.0, 5.0, 1.0, 1),
        (4.0, 10.0, 0.0, 1),
        (50.0, 100.0, 20.0, 1),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    names = "pickup passenger_count trip_distance route payment_type fare_amount tip_amount total".split()
    return make_trips_df(
        spark,
        [make_trip(**dict(zip(names, row, strict=True))) for row in BOUNDARY_TRIPS],
    )


@pytest.fixture(scope="module")
def datasets(raw):
    return build_datasets(conform_period_trips(raw))


def chart(name, trips_df):
    definition = get_report_charts(*REPORTS)[name]
    return collect_tuples(
        definition.build(DATASETS[definition.dataset].build(to_facts(trips_df)))
    )


@pytest.mark.parametrize("name", DATASETS)
def test_direct_and_summary_datasets_handle_boundary_values(raw, datasets, name):
    assert (
        collect_tuples(DATASETS[name].build(to_facts(conform_period_trips(raw))))
        == EXPECTED[name]
    )
    assert collect_tuples(datasets[name]) == EXPECTED[name]


def test_dataset_prunes_columns_and_pushes_down_period_filter(spark, small_dir):
    plan = executed_plan(queries.monthly_trips(spark, small_dir))
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,total_amount:double>"
        in plan
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-01-01T00:00)" in plan


def test_tip_percentage_rounds_half_to_even(spark):
    trips = [
        make_trip(total=4.0, tip_amount=0.49),
        make_trip(total=20.0, tip_amount=0.07),
        make_trip(total=60.0, tip_amount=4.23),
    ]
    assert [
        row[-1] for row in chart("tip_pct_by_fare_bucket", make_trips_df(spark, trips))
    ] == [12.2, 0.4, 7.0]


def test_hourly_fare_is_unweighted_mean_across_days_of_week(raw):
    trips_df = conform_period_trips(
        raw, Period(datetime(2019, 1, 1), datetime(2023, 1, 1))
    )
    assert chart("avg_fare_by_hour", trips_df) == [(0, 4.99), (8, 240.0), (23, 30.0)]


def test_revenue_chart_includes_only_top_zones_by_trip_count(spark):
    trips = [make_trip(route=(zone, 1), total=zone) for zone in range(1, 31)] * 2 + [
        make_trip(route=(99, 1), total=400)
    ]
    assert [
        zone for _, zone, _ in chart("revenue_by_pickup", make_trips_df(spark, trips))
    ] == list(range(30, 15, -1))


def test_distance_chart_drops_cheapest_of_51_bins(spark):
    trips = [
        make_trip(
            trip_distance=min(mile + 0.1, 49.9), total=5 if mile in (7, 8) else 20
        )
        for mile in range(51)
    ]
    assert [
        mile for mile, _ in chart("fare_vs_distance", make_trips_df(spark, trips))
    ] == [*range(8), *range(9, 51)]


def test_metric_query_aggregates_by_time_grain(datasets):
    metrics = [
        Metric("total_revenue", "sum"),
        Metric("trip_count", "min", "quietest"),
        Metric("trip_count", "count"),
    ]
    result_df = metric_query(
        datasets["daily_revenue"], [TimeAxis("trip_date", "quarter")], metrics
    )
    assert collect_tuples(result_df) == [
        (1, JAN, 599.99, 1, 4),
        (2, date(2023, 10, 1), 0.0, 1, 1),
    ]
    with pytest.raises(ValueError, match="time grain"):
        TimeAxis("trip_date", "fortnight")
    with pytest.raises(ValueError, match="aggregate"):
        Metric("trip_count", "mode")


def test_republishing_overwrites_report_and_preserves_bucket_order(warehouse, raw):
    publish_report(warehouse, conform_trips(raw), "fare_analysis")
    publish_report(warehouse, conform_period_trips(raw), "fare_analysis")
    buckets = collect_tuples(warehouse.read("fare_amount_distribution"))
    assert buckets == [(1, "0-5", 1), (2, "5-10", 1), (3, "10-15", 1), (8, "100+", 1)]


def test_reopened_warehouse_builds_charts_from_stored_datasets(
    warehouse, raw, datasets
):
    publish_datasets(warehouse, conform_period_trips(raw))
    published = publish_charts(
        open_warehouse(
            warehouse.spark, str(warehouse.root), f"{warehouse.database}_later"
        )
    )
    assert len(published) == 16
    for name, expected_df in build_charts(
        get_report_charts("geographic"), datasets
    ).items():
        assert collect_tuples(published[name]) == collect_tuples(expected_df)


def test_summary_uses_single_column_pruned_scan(spark, small_dir):
    plan = executed_plan(summarize(read_period(spark, small_dir)))
    assert (
        plan.count("FileScan") == 1
        and "tpep_dropoff_datetime" not in plan
        and "tolls_amount" not in plan
    )


def test_summary_refresh_reflects_changes_and_scans_only_affected_months(any_warehouse):
    def refresh_and_verify(period=REPORT_PERIOD):
        computed_summary = current_summary(any_warehouse, period)
        row_counts = Counter(collect_tuples(computed_summary.rows))
        summary = refresh_summary(any_warehouse, period)
        assert (computed_summary.scanned, row_counts) == (
            summary.scanned,
            Counter(collect_tuples(summary.rows)),
        )
        facts_df = to_facts(any_warehouse.scan_trips(period))
        for name, dataset in datasets_from_summary(
            summary.rows, ["daily_revenue", "top_routes", "fare_distribution"]
        ).items():
            assert collect_tuples(dataset) == collect_tuples(
                DATASETS[name].build(facts_df)
            )
        return summary.scanned

    def make_df(*trips):
        return make_trips_df(any_warehouse.spark, trips)

    assert refresh_and_verify() == []
    null_pickup_trip = make_trip(None, source_month=202101)
    any_warehouse.append_trips(
        make_df(
            make_trip("2021-01-05"),
            make_trip("2021-02-05"),
            make_trip("2021-02-25"),
            null_pickup_trip,
        )
    )
    assert (refresh_and_verify(), refresh_and_verify()) == ([202101, 202102], [])
    any_warehouse.append_trips(
        make_df(
            make_trip("2021-03-05", total=7.0),
            make_trip("2021-01-31", source_month=202103),
        )
    )
    assert refresh_and_verify() == [202101, 202103]
    any_warehouse.replace_trips(make_df(make_trip("2021-03-05", total=8.0)), [202103])
    assert refresh_and_verify() == [202101, 202103]
    drop_pickup_month(any_warehouse, 202103)
    assert refresh_and_verify() == []
    assert refresh_and_verify(Period(datetime(2020, 1, 1), datetime(2021, 2, 10))) == [
        202102
    ]
    assert refresh_and_verify() == [202102]


def test_correction_refreshes_only_affected_months_and_drops_empty_ones(warehouse):
    def refresh(*trips):
        result_df = refresh_monthly_trips(
            warehouse, conform_trips(make_trips_df(warehouse.spark, trips))
        )
        return sorted(
            (row.month.month, row.trip_count, row.refreshed)
            for row in result_df.collect()
        )

    refresh(
        make_trip("2021-01-05"),
        make_trip("2021-01-06", source_month=202102),
        make_trip("2021-02-05"),
        make_trip("2021-03-05"),
    )
    assert refresh(make_trip(None, source_month=202102)) == [
        (1, 1, True),
        (3, 1, False),
    ]
    assert refresh(make_trip("2021-03-09", source_month=202102)) == [
        (1, 1, False),
        (3, 2, True),
    ]


def test_adhoc_sql_binds_parameters_limits_rows_and_is_read_only(spark, raw):
    for trips_df in (raw.limit(0), raw):
        register_views(trips_df, conform_period_trips(trips_df), spark.range(1))
    query = "SELECT month FROM monthly_trips WHERE trip_count >= :least ORDER BY month DESC;"
    assert collect_tuples(run_sql(spark, query, {"least": 2})) == [(FEB,), (JAN,)]
    assert collect_tuples(run_sql(spark, query, {"least": 1}, row_limit=1)) == [(DEC,)]
    assert (
        run_sql(
            spark, "SELECT * FROM range(200000) -- too many", row_limit=10**6
        ).count()
        == 100_000
    )
    with pytest.raises(ParseException):
        run_sql(spark, "DROP VIEW trips")


def test_time_series_are_not_truncated_and_handle_large_amounts(spark):
    daily_trips = [
        make_trip(datetime(2010, 1, 1) + timedelta(day), payment_type=day % 5)
        for day in range(3400)
    ]
    charts = build_report(
        conform_trips(make_trips_df(spark, [*daily_trips, make_trip(total=1e17)])),
        "trip_volume",
    )
    for name in ("monthly_trip_count", "daily_trip_count", "payment_methods_over_time"):
        assert sum(row.trip_count for row in charts[name].collect()) == 3401
    assert collect_tuples(charts["monthly_revenue_trend"])[-1] == (
        date(2021, 1, 1),
        1e17,
    )


@pytest.mark.parametrize(("limit", "rows"), [(None, 100_010), (100_005, 100_005)])
def test_metric_query_supports_large_or_no_limit(spark, limit, rows):
    assert (
        metric_query(
            spark.range(100_010).selectExpr("id", "1 AS x"),
            ["id"],
            [Metric("x")],
            limit,
        ).count()
        == rows
    )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        ("trip_volume", 3),
        ("fare_analysis", 4),
        ("geographic", 5),
        ("passenger_distance", 5),
    ],
)
def test_report_reads_only_required_columns(
    spark, small_dir, monkeypatch, report, columns
):
    summaries = []
    monkeypatch.setattr(
        "cabstand.reports.summary.materialize", lambda df: summaries.append(df) or df
    )
    build_report(read_period(spark, small_dir), report)
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", executed_plan(summaries[0]))
    assert len(read_schema.split(",")) == columns


def test_saved_table_chart_returns_all_rows_unless_row_limit_is_set(warehouse):
    chart = {"dataset": "numbers", "order_by": [{"name": "id", "descending": True}]}
    charts = {"whole": chart, "most": chart | {"row_limit": 100_005}}
    save_dashboard(
        warehouse,
        "lists",
        {"datasets": {"numbers": "SELECT id FROM range(100010)"}, "charts": charts},
    )
    results = evaluate_dashboard(warehouse, "lists")
    expected = list(enumerate(reversed(range(100_010)), 1))
    assert sorted(collect_tuples(results["whole"])) == expected
    assert sorted(collect_tuples(results["most"])) == expected[:100_005]


def test_unlimited_metric_query_ranks_groups_without_single_partition_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "nullif(id % 7, 0) AS x")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = metric_query(df, ["id"], [Metric("x")])
        sorted_keys = sorted(range(1000), key=lambda key: (-(key % 7), key))
        assert collect_tuples(result_df) == [
            (rank, key, key % 7 or None) for rank, key in enumerate(sorted_keys, 1)
        ]
        assert not re.search(
            "Window|SinglePartition|TakeOrdered", executed_plan(result_df)
        )

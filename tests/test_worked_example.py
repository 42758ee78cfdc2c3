"""Test analytics, rollups and audits on five trips against hand-calculated results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from cabstand.analytics.outliers import find_fare_outliers
from cabstand.analytics.trends import detect_demand_anomalies
from cabstand.functions.times import Period
from cabstand.schema import PICKUP
from tests.support import (
    TABLE_COLUMNS,
    make_trip,
    make_trips_df,
    collect_tuples,
    write_table,
)

OUTBOUND_TRIP = make_trip("2021-01-04 08:00")
OUTBOUND_CASH_TRIP = make_trip(
    "2021-01-04 08:05", 1200, total=20.01, fare_amount=20.0, payment_type=2
)
RETURN_TRIP = make_trip(
    "2021-01-04 08:15",
    3000,
    (2, 1),
    40.0,
    fare_amount=39.0,
    airport_fee=1.25,
    passenger_count=10,
)
REFUND_TRIP = make_trip(
    "2021-02-02 08:00",
    300,
    (1, 9),
    -5.0,
    payment_type=None,
    trip_distance=0.0,
    source_month=202103,
)
OUT_OF_DATE_RANGE_TRIP = make_trip(
    "2018-12-31", route=(1, 1), total=7.0, source_month=202101
)

JAN = date(2021, 1, 1)
FEB = date(2021, 2, 1)
MONDAY = date(2021, 1, 4)
TUESDAY = date(2021, 2, 2)

# For larger results, these filters select the rows with hand-calculated expected values.
EXCERPT_FILTERS = {
    "borough_daily_series": """borough = 'North'
        AND trip_date IN ('2021-01-04', '2021-01-10', '2021-01-11', '2021-02-02', '2022-01-01')""",
    "enrich_trips_with_zones": "dolocationid != 2",
    "dashboard_filter_cube": "rolled_up IN (2, 5, 7)",
    "column_profile_by_file": "column_name = 'total_amount'",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("example")
    string_type = pa.string()
    reissued = [
        row | {"revision": 1}
        for row in (
            OUTBOUND_TRIP,
            OUTBOUND_TRIP,
            OUTBOUND_CASH_TRIP | {"total_amount": 21.0},
        )
    ]
    write_table(
        path,
        "trips_raw",
        [
            OUTBOUND_TRIP,
            OUTBOUND_CASH_TRIP,
            RETURN_TRIP,
            REFUND_TRIP,
            OUT_OF_DATE_RANGE_TRIP,
        ],
    )
    write_table(
        path, "trips_reissued", reissued, TABLE_COLUMNS | {"revision": pa.int32()}
    )
    write_table(path, "trips_legacy", [])
    write_table(path, "trips_recent", [])

    zone_schema = {
        "locationid": pa.int64(),
        "borough": string_type,
        "zone_name": string_type,
        "service_zone": string_type,
    }
    zones = [
        (1, "North", "Mill", "Core"),
        (2, "South", "Field", "Airport"),
        (3, "South", "Quay", "Outer"),
    ]
    write_table(
        path,
        "taxi_zones",
        [dict(zip(zone_schema, zone, strict=True)) for zone in zones],
        zone_schema,
    )
    lines = [
        "LocationID,Borough,Zone",
        "1,North,Old Mill",
        "2,North,Field",
        "9,East,Dock",
    ]
    lines = [
        {"line_id": line_id, "edition": 1, "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    return write_table(
        path,
        "zone_csv_lines",
        lines,
        {"line_id": pa.int64(), "edition": pa.int32(), "line_text": string_type},
    )


def test_fare_outliers_require_total_above_upper_fence_and_min_route_trips(spark):
    totals = [-3.0, 9.0, 10.0, 10.0, 11.0, 11.0, 12.0, 18.0, 18.01]
    trips = [make_trip(total=total) for total in totals] + [
        make_trip(total=total, route=(2, 1)) for total in [1.0] * 6 + [99.0]
    ]
    assert collect_tuples(find_fare_outliers(make_trips_df(spark, trips))) == [
        (make_trip()[PICKUP], 1, 2, 18.01, 8, 18.0)
    ]


def test_detects_demand_anomalies_relative_to_weekday_median(spark):
    start = datetime(2021, 1, 1)
    daily_count_overrides = {10: 0, 11: 1, 12: 2, 13: 8, 14: 9}
    trips = [
        make_trip(start + timedelta(day))
        for day in range(28)
        for _ in range(daily_count_overrides.get(day, 4))
    ]
    anomalies = detect_demand_anomalies(
        make_trips_df(spark, trips), Period(start, start + timedelta(28))
    ).collect()
    expected = [(11, 0, 4, "missing"), (12, 1, 4, "slump"), (15, 9, 4, "spike")]
    assert sorted((row.trip_date.day, *row[1:]) for row in anomalies) == expected

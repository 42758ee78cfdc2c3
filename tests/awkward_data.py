"""A full set of synthetic input tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicate keys and boundary values are common. The data is also
skewed: a third of the trips share one route, and one row is heavily duplicated.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa

from tests.support import INF, NAN, TABLE_COLUMNS, make_trip, write_table

_BASE_TIMESTAMPS = {
    201812: ["2018-12-31 23:59:59"],
    201901: ["2019-01-01", "2019-01-31 23:45"],
    201902: ["2019-02-01", "2019-02-04 06:59:59"],
    202002: ["2020-02-29 23:50"],
    202103: [
        "2021-03-07 02:00",
        "2021-03-14 02:00",
        "2021-03-21 19:50",
        "2021-03-28 11:50",
    ],
    202104: ["2021-04-04 09:45", "2021-04-18 09:45"],
    202111: ["2021-11-07 01:00", "2021-11-15 05:59:59"],
    202301: ["2023-01-01", "2023-01-20 16:00"],
    202312: ["2023-12-31 23:45"],
    202401: ["2024-01-01", "2024-01-31 23:50"],
    202402: ["2024-02-10 11:55"],
    202404: ["2024-04-30 23:50"],
}
_OUT_OF_RANGE_TIMESTAMPS = [
    "1969-12-31 23:59:58.5",
    "1970-01-01",
    "2024-03-15",
    "2084-11-04",
    "2106-02-07",
]
_OFFSETS = [0, 0, 0.7, 1, 599, 600, 601, 899, 900, 900.9, 901, 1800, 1801]
_DURATIONS = [
    None,
    -60,
    0,
    0.4,
    1,
    59,
    60,
    300,
    300,
    600,
    600,
    900,
    10_800,
    3 * 86_400,
    -70 * 365 * 86_400,
]
_ZONES = [None, 0, 1, 2, 3, 4, 5, 6, 7, 999]
_TOTALS = [
    None,
    NAN,
    INF,
    -20.0,
    0.0,
    0.01,
    4.99,
    5.0,
    10.0,
    10.01,
    10.01,
    12.5,
    15.0,
    99.99,
    100.0,
    499.99,
    500.0,
]
_RARE_VALUES = {
    "vendorid": [None, 0, 2],
    "passenger_count": [None, NAN, -1.0, 0.0, 1.9, 9.0, 9.5, 96.0],
    "trip_distance": [None, -INF, -1.2, 0.0, 0.5, 2.5, 3.5, 49.5, 50.0, 218_743.1],
    "ratecodeid": [None, 2.0, 5.0, 99.0],
    "store_and_fwd_flag": [None, "", "n", " N", "Ｎ", "Y" * 3000],
    "payment_type": [None, NAN, 0.0, 2.0, 2.0, 3.0, 4.0, 5.0],
    "fare_amount": [None, NAN, 0.0, -3.0, 8.0],
    "tip_amount": [None, INF, 0.01, 1.0, 2.5],
    "extra": [None, 0.5],
    "airport_fee": [None, NAN, 1.25],
}
_CODES = ("passenger_count", "ratecodeid", "payment_type")

_ZONE_ROWS = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Harbour", "Airport"),
    (3, "NORTH", ' Mill "Old" ', "Airport "),
    (4, None, None, None),
    (5, "Île", "Fields, East", "Airport"),
    (6, "ALL", "N/A", "N/A"),
    (7, "", "", ""),
    (8, "South", "Unused", "Outer"),
]
_EDITIONS = {
    1: [
        '"LocationID","Borough","Zone"',
        "1,North,Harbour",
        '3,NORTH," Mill ""Old"" "',
        "4,,",
        "2,West,A",
        "2,North,B",
    ],
    2: [None, "zone,LOCATIONID", "Harbour,001", "Nowhere,0", "No id,", "Short"],
    4: ["Borough,Zone"],
    7: [
        "Zone,service_zone,remark,LocationID,borough",
        '"Fields, East",Airport,"a,b",5,Île',
        '"Fields, East",Airport,"a,b",5,Île',
        " Padded ,N/A,,,",
        'Back\\slash,"",,999999999999999999,North',
        "Too long,,,1000000000000000000,North",
        "Signed,,,-1,North",
        "Spaced,,, 1,North",
        "Wide,,,1,North,",
        "",
        None,
        "end of list",
    ],
}


def _generate_trip(choice, month):
    base_timestamps = choice(
        [_BASE_TIMESTAMPS[month]] * 12
        + [_BASE_TIMESTAMPS[choice(list(_BASE_TIMESTAMPS))]] * 2
        + [_OUT_OF_RANGE_TIMESTAMPS, [None]]
    )
    base_timestamp = choice(base_timestamps)
    pickup = base_timestamp and datetime.fromisoformat(base_timestamp) + timedelta(
        seconds=choice(_OFFSETS)
    )
    route = choice(
        [(1, 2), (choice(_ZONES), choice(_ZONES)), (choice(_ZONES), choice(_ZONES))]
    )
    overrides = {
        name: choice(values)
        for name, values in _RARE_VALUES.items()
        if choice(range(5)) == 0
    }
    return make_trip(
        pickup,
        choice(_DURATIONS),
        route,
        choice(_TOTALS),
        source_month=month,
        **overrides,
    )


def _generate_monthly_rows(choice, months, trips_per_month):
    rows = []
    for month in months:
        rows += [_generate_trip(choice, month) for _ in range(trips_per_month)]
        duplicates = [
            choice(rows) | {"source_month": month} for _ in range(trips_per_month // 4)
        ]
        rows += duplicates + [
            row | {"total_amount": -row["total_amount"]}
            for row in duplicates[::2]
            if row["total_amount"]
        ]
    return rows


def _with_integer_codes(rows):
    return [
        row
        | {
            name: None if row[name] in (None, NAN) else int(row[name])
            for name in _CODES
        }
        for row in rows
    ]


def _generate_revisions(choice, raw_rows):
    rows = []
    for month, revision in [
        (201901, 1),
        (202103, 2),
        (202103, 5),
        (202104, 1),
        (202401, 1),
        (201812, 1),
    ]:
        sampled_rows = [
            row for row in raw_rows if row["source_month"] == month and choice(range(4))
        ]
        revised_rows = [
            row | {"tip_amount": 3.0} if choice(range(5)) == 0 else row
            for row in sampled_rows
        ]
        rows += [
            row | {"revision": revision}
            for row in revised_rows + _generate_monthly_rows(choice, [month], 8)
        ]
    return rows


def write_edge_case_tables(output_dir):
    """Write all input tables to `output_dir` and return its path."""
    choice = random.Random(7).choice
    raw_rows = _generate_monthly_rows(
        choice, [month for month in _BASE_TIMESTAMPS if 201901 <= month <= 202312], 60
    )
    raw_rows += [
        make_trip("2021-03-14 02:30", source_month=month)
        for month in (202103, 202104)
        for _ in range(100)
    ]
    write_table(output_dir, "trips_raw", raw_rows)
    write_table(
        output_dir,
        "trips_reissued",
        _generate_revisions(choice, raw_rows),
        TABLE_COLUMNS | {"revision": pa.int32()},
    )

    missing_columns = ("extra", "congestion_surcharge", "airport_fee")
    legacy_schema = {
        name: type_
        for name, type_ in reversed(TABLE_COLUMNS.items())
        if name not in missing_columns
    }
    legacy_schema |= dict.fromkeys(_CODES, pa.int32())
    write_table(
        output_dir,
        "trips_legacy",
        _with_integer_codes(_generate_monthly_rows(choice, [201812, 201902], 20)),
        legacy_schema,
    )
    recent_rows = _with_integer_codes(
        _generate_monthly_rows(choice, [202312, 202401, 202402, 202404], 30)
    )
    recent_rows = [
        row | {"district_fee": choice([None, NAN, 0.75])} for row in recent_rows
    ]
    schema = (
        TABLE_COLUMNS
        | dict.fromkeys(_CODES, pa.int64())
        | {"district_fee": pa.float64()}
    )
    write_table(output_dir, "trips_recent", recent_rows, schema)

    def write_tuples(name, rows, **schema):
        return write_table(
            output_dir,
            name,
            (dict(zip(schema, row, strict=True)) for row in rows),
            schema,
        )

    string_type = pa.string()
    timestamp_type = pa.timestamp("us")
    write_tuples(
        "taxi_zones",
        _ZONE_ROWS,
        locationid=pa.int64(),
        borough=string_type,
        zone_name=string_type,
        service_zone=string_type,
    )
    lines = [(edition, line) for edition, lines in _EDITIONS.items() for line in lines]
    lines = [(line_id, *line) for line_id, line in enumerate(lines)][::-1]
    write_tuples(
        "zone_csv_lines",
        lines,
        line_id=pa.int64(),
        edition=pa.int32(),
        line_text=string_type,
    )

    order_dates = [
        None,
        datetime(1996, 12, 31, 23),
        datetime(1997, 1, 1),
        datetime(1999, 12, 1),
        datetime(2000, 1, 1),
    ]
    column_values = (
        [None, 0, 7],
        [None, " x"],
        [None, NAN, 0.1],
        order_dates,
        [None, "", "1"],
    )
    orders = [(order_key, *map(choice, column_values)) for order_key in range(40)]
    schema = {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderstatus": string_type,
        "o_totalprice": pa.float64(),
    }
    write_tuples(
        "orders",
        orders,
        **schema,
        o_orderdate=timestamp_type,
        o_orderpriority=string_type,
    )

    noon = datetime(2024, 5, 1, 12)
    attempts = [
        (1, datetime(2024, 1, 3), "scheduled", 1, noon, noon, "success"),
        (2, datetime(2024, 1, 3), "manual", 1, None, None, "failed"),
        (3, datetime(2024, 2, 3), "scheduled", 1, noon, noon, "success"),
        (4, datetime(2024, 2, 28), "manual", 1, noon, None, None),
        (5, datetime(2023, 12, 3), "scheduled", 1, noon, noon, "Success"),
        (6, datetime(2024, 3, 3), "scheduled", 1, noon, noon, "failed"),
    ]
    schema = {
        "attempt_id": pa.int64(),
        "data_interval_start": timestamp_type,
        "run_type": string_type,
        "try_number": pa.int32(),
    }
    return write_tuples(
        "load_runs",
        attempts,
        **schema,
        started_at=timestamp_type,
        ended_at=timestamp_type,
        run_state=string_type,
    )

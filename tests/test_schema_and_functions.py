from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.functions.amounts import exact_mean, exact_sum
from cabstand.functions.labels import format_bytes
from cabstand.functions.times import (
    Period,
    duration_seconds,
    epoch_seconds,
    from_epoch_seconds,
    month_range,
)
from cabstand.schema import (
    DROPOFF,
    PICKUP,
    TRIP_COLUMNS,
    conform_trips,
    with_null_dropoffs,
)
from tests.support import INF, NAN, make_trip, make_trips_df, collect_tuples

EPOCH = datetime(1970, 1, 1)
NULLABLE = set(
    "passenger_count ratecodeid store_and_fwd_flag payment_type congestion_surcharge airport_fee".split()
)


def test_missing_columns_get_defaults_unless_nullable(spark):
    row = (
        conform_trips(spark.sql("SELECT 202101 AS source_month, 'x' AS undeclared"))
        .first()
        .asDict()
    )
    assert list(row) == ["source_month", *TRIP_COLUMNS]
    assert {name for name, value in row.items() if value is None} == NULLABLE
    assert (row[PICKUP], row[DROPOFF], row["vendorid"], row["extra"]) == (
        EPOCH,
        EPOCH,
        0,
        0.0,
    )


def test_columns_are_matched_case_insensitively_and_cast(spark):
    drifted_df = spark.sql(
        "SELECT 1.25D Airport_fee, 2Y passenger_count, 7.0D PULocationID, double('NaN') VendorID"
    )
    conformed_df = conform_trips(drifted_df).select(
        "airport_fee", "passenger_count", "pulocationid", "vendorid"
    )
    assert [type_ for _, type_ in conformed_df.dtypes] == [
        "double",
        "double",
        "bigint",
        "bigint",
    ]
    assert collect_tuples(conformed_df) == [(1.25, 2.0, 7, 0)]


@pytest.mark.parametrize("value", [NAN, INF, -INF, None])
def test_non_finite_and_null_values_are_treated_as_missing(spark, value):
    row = conform_trips(
        make_trips_df(spark, [make_trip(total=value, airport_fee=value)])
    ).first()
    assert (row.total_amount, row.airport_fee) == (0.0, None)


def test_timestamps_are_truncated_to_seconds_without_timezone_shift(spark):
    timestamps = [
        "2021-03-14 02:30:00.999999",
        "2021-11-07 01:30:00.7",
        "1969-12-31 23:59:58.7",
    ]
    conformed_df = conform_trips(
        make_trips_df(spark, [make_trip(ts, 3600) for ts in timestamps])
    )
    expected = [datetime.fromisoformat(ts).replace(microsecond=0) for ts in timestamps]
    seconds_df = conformed_df.select(
        PICKUP, duration_seconds(), epoch_seconds(PICKUP).alias("n")
    )
    assert collect_tuples(seconds_df.withColumn("back", from_epoch_seconds("n"))) == [
        (ts, 3600, (ts - EPOCH).total_seconds(), ts) for ts in expected
    ]


def test_utc_timestamps_preserve_wall_clock_value(spark):
    utc_table = pa.table(
        {
            PICKUP: pa.array(
                [datetime(2021, 3, 14, 2, 30, 1, 5, timezone.utc)],
                pa.timestamp("us", "UTC"),
            )
        }
    )
    assert conform_trips(spark.createDataFrame(utc_table)).first()[PICKUP] == datetime(
        2021, 3, 14, 2, 30, 1
    )


def test_missing_dropoffs_are_restored_to_null(spark):
    conformed_df = conform_trips(
        make_trips_df(spark, [make_trip(seconds=None), make_trip("2021-01-01", 60)])
    )
    assert collect_tuples(with_null_dropoffs(conformed_df).select(DROPOFF)) == [
        (None,),
        (datetime(2021, 1, 1, 0, 1),),
    ]


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([0.1] * 10, 1.0, 0.1),
        ([0.12, 0.13], 0.25, 0.12),
        ([1.01, 1.02], 2.03, 1.02),
        ([-0.12, -0.13], -0.25, -0.12),
    ],
)
def test_sums_are_exact_and_means_round_half_to_even(spark, values, total, mean):
    amounts_df = spark.createDataFrame(pa.table({"x": values}))
    assert collect_tuples(amounts_df.agg(exact_sum("x"), exact_mean("x"))) == [
        (total, mean)
    ]


def test_format_bytes_returns_human_readable_sizes(spark):
    sizes = {
        0: "0.00 B",
        1023: "1023.00 B",
        1536: "1.50 KiB",
        2**20: "1.00 MiB",
        2**51: "2048.00 TiB",
    }
    result_df = spark.createDataFrame(pa.table({"size": list(sizes)})).select(
        "size", format_bytes(F.col("size"))
    )
    assert dict(result_df.collect()) == sizes


def test_month_range_spans_years_and_rejects_invalid_months():
    assert month_range(202311, 202402) == [202311, 202312, 202401, 202402]
    with pytest.raises(ValueError, match="YYYYMM"):
        month_range(202313, 202402)


def test_period_end_is_exclusive():
    assert Period(datetime(2021, 1, 5), datetime(2021, 3, 1)).last_day == date(
        2021, 2, 28
    )
    with pytest.raises(ValueError, match="start before"):
        Period(datetime(2021, 1, 5), datetime(2021, 1, 5))

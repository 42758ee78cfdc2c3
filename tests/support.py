"""Test data builders and assertion helpers. All trips built here are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.definitions import load_sql_definition
from cabstand.schema import DROPOFF, PICKUP, TRIP_FIELDS
from cabstand.sources.monthly_files import file_name

NAN, INF = float("nan"), float("inf")

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
FILE_COLUMNS = {field.name: _TYPES[field.type] for field in TRIP_FIELDS}
TABLE_COLUMNS = {"source_month": pa.int32(), **FILE_COLUMNS}


def make_trip(
    pickup="2021-01-15 12:00", seconds=600, route=(1, 2), total=10.0, **columns
):
    """Build a trip record with typical defaults. `source_month` defaults to the pickup month."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        **{field.name: 0.0 for field in TRIP_FIELDS if field.type == "double"},
        "source_month": start and start.year * 100 + start.month,
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: (
            None
            if start is None or seconds is None
            else start + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": total,
        "total_amount": total,
        **columns,
    }


def make_arrow_table(rows, columns):
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def make_trips_df(spark, trips, **extra_columns):
    table = make_arrow_table(trips, TABLE_COLUMNS | extra_columns)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_table(directory, name, rows, columns=TABLE_COLUMNS):
    """Write rows to `<name>.parquet` and return its parent directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), Path(directory) / f"{name}.parquet")
    return str(directory)


def write_month(directory, month, trips, revision=0, columns=FILE_COLUMNS):
    """Write a monthly source file and return its parent directory."""
    return write_table(
        directory, file_name(month, revision).removesuffix(".parquet"), trips, columns
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def stored_counts(warehouse):
    """Count rows per source month and pickup month, asserting that reads by table name and by location agree."""
    by_name = Counter(
        collect_tuples(warehouse.trips.read().select("source_month", "pickup_month"))
    )
    by_location = Counter()
    if data_files(warehouse.trips):
        rows = pq.read_table(local_path(warehouse.trips.location)).to_pylist()
        by_location.update((row["source_month"], row["pickup_month"]) for row in rows)
    assert by_name == by_location, (by_name, by_location)
    return dict(by_name)


def local_path(path):
    return Path(str(path).removeprefix("file:"))


def data_files(table):
    table_dir = local_path(table.location)
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


def rows_per_file(table):
    return sorted(
        pq.read_metadata(file).num_rows
        for file in local_path(table.location).rglob("*.parquet")
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_definition(job, spark, data_dir):
    """Assert that the job returns the same schema and rows as its SQL definition run in DuckDB."""
    assert_same_table(
        job(spark, data_dir).toArrow(),
        connect_duckdb(data_dir).sql(load_sql_definition(job)).to_arrow_table(),
    )


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), actual.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-12,
                1e-10,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual[name].to_pylist(), expected[name].to_pylist(), err_msg=name
            )


def executed_plan(df):
    """Run the query and return its final physical plan as text."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

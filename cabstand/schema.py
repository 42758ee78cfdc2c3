"""Trip and zone schemas, and the rules for conforming input data to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class Field:
    """A column definition. `fill` is the SQL literal used as the default for missing, null or non-finite values."""

    name: str
    type: str
    fill: str | None = None


# The trip table schema, in stored column order.
TRIP_FIELDS = (
    Field("vendorid", "bigint", "0"),
    Field(PICKUP, "timestamp_ntz", EPOCH),
    Field(DROPOFF, "timestamp_ntz", EPOCH),
    Field("passenger_count", "double"),
    Field("trip_distance", "double", "0"),
    Field("ratecodeid", "double"),
    Field("store_and_fwd_flag", "string"),
    Field("pulocationid", "bigint", "0"),
    Field("dolocationid", "bigint", "0"),
    Field("payment_type", "double"),
    Field("fare_amount", "double", "0"),
    Field("extra", "double", "0"),
    Field("mta_tax", "double", "0"),
    Field("tip_amount", "double", "0"),
    Field("tolls_amount", "double", "0"),
    Field("improvement_surcharge", "double", "0"),
    Field("total_amount", "double", "0"),
    Field("congestion_surcharge", "double"),
    Field("airport_fee", "double"),
)
TRIP_COLUMNS = tuple(field.name for field in TRIP_FIELDS)

# Trips have no ID. This natural key identifies a trip regardless of the amounts charged.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

SOURCE_MONTH = Field("source_month", "int")
DISTRICT_FEE = Field("district_fee", "double")

# The zone table schema, in stored column order.
ZONE_FIELDS = (
    Field("locationid", "bigint", "0"),
    Field("borough", "string", "''"),
    Field("zone_name", "string", "''"),
    Field("service_zone", "string", "''"),
)


def ddl(fields: Sequence[Field]) -> str:
    """Format the fields as a DDL column list."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def is_finite_sql(expr: str) -> str:
    """Return a SQL predicate that is false for both infinities and for NaN, which Spark orders above infinity."""
    return f"abs({expr}) < CAST('Infinity' AS DOUBLE)"


def _cast_sql(field: Field, source_name: str, source_type: str) -> str:
    """Return SQL that casts a source column to the declared type. Values that cannot be cast become null."""
    if source_type == field.type:
        return f"`{source_name}`"
    if source_type == "timestamp":
        # Some writers mark wall-clock values as UTC instants. A direct cast would shift them to the session time zone.
        return f"CAST({EPOCH} + unix_micros(`{source_name}`) * INTERVAL 1 MICROSECOND AS {field.type})"
    return f"try_cast(`{source_name}` AS {field.type})"


def _field_expressions(df: DataFrame, fields: Sequence[Field]) -> dict[Field, str]:
    """Map each field to SQL that casts its source column (matched case-insensitively), or to null if it is missing."""
    source_columns = {
        name.lower(): (name, source_type) for name, source_type in df.dtypes
    }
    return {
        field: (
            _cast_sql(field, *source_columns[field.name])
            if field.name in source_columns
            else f"CAST(NULL AS {field.type})"
        )
        for field in fields
    }


def with_declared_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Ensure `df` has all `fields` with their declared names and types, without filling nulls or dropping columns."""
    return df.withColumns(
        {
            field.name: F.expr(expr)
            for field, expr in _field_expressions(df, fields).items()
        }
    )


def _truncate_to_second(column: str) -> Column:
    # Unlike date_trunc, window() ignores the session time zone. It drops rows with null timestamps, hence the coalesce.
    return F.expr(
        f"CASE WHEN {column} IS NOT NULL THEN window(coalesce({column}, {EPOCH}), '1 second').start END"
    )


def conform(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Project `df` onto `fields`, preceded by the columns or SQL expressions in `keep`.

    Names match case-insensitively, undeclared columns are dropped, and timestamps are truncated to whole seconds.
    """
    select_exprs = list(keep)
    for field, expr in _field_expressions(df, fields).items():
        if field.type in ("double", "float"):
            expr = f"CASE WHEN {is_finite_sql(expr)} THEN {expr} END"
        if field.fill is not None:
            expr = f"coalesce({expr}, {field.fill})"
        select_exprs.append(f"{expr} AS {field.name}")
    df = df.selectExpr(*select_exprs)
    for field in fields:
        if field.type == "timestamp_ntz":
            df = df.withColumn(field.name, _truncate_to_second(field.name))
    return df


def conform_trips(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform `df` to `source_month` plus the trip schema."""
    return conform(df, (SOURCE_MONTH, *TRIP_FIELDS), keep)


def with_null_dropoffs(stored_trips: DataFrame) -> DataFrame:
    """Convert the epoch sentinel for a missing dropoff time back to null, as dropoff analyses expect."""
    return stored_trips.withColumn(DROPOFF, F.expr(f"nullif({DROPOFF}, {EPOCH})"))

"""Audits of monthly files, before or after loading. Trips are taken as delivered, nothing filled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.functions.amounts import to_hundredths
from cabstand.functions.times import month_key
from cabstand.schema import TRIP_FIELDS, is_finite_sql
from cabstand.session import create_local_df
from cabstand.sources.monthly_files import MonthlyFile, read_schema_groups

_DRIFT_SCHEMA = (
    "column_name string, finding string, declared_type string, found_type string"
)


def _diff_schema(
    schema: StructType,
) -> Iterator[tuple[str, str, str | None, str | None]]:
    expected = {field.name: field.type for field in TRIP_FIELDS}
    actual = {field.name.lower(): field.dataType.simpleString() for field in schema}
    for name in expected | actual:
        if expected.get(name) != actual.get(name):
            finding = (
                "missing"
                if name not in actual
                else "extra" if name not in expected else "retyped"
            )
            yield name, finding, expected.get(name), actual.get(name)


def detect_schema_drift(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Report each file's missing, extra and retyped columns, with its `row_count`. Only file footers are read."""
    reports = [
        create_local_df(
            spark, [], f"source_month int, {_DRIFT_SCHEMA}, row_count bigint"
        )
    ]
    for schema_group in read_schema_groups(spark, files):
        months = sorted({file.month for file in schema_group.files})
        if findings := [
            (month, *difference)
            for month in months
            for difference in _diff_schema(schema_group.schema)
        ]:
            row_counts = schema_group.rows.groupBy("source_month").agg(
                F.count("*").alias("row_count")
            )
            findings_df = create_local_df(
                spark, findings, f"source_month int, {_DRIFT_SCHEMA}"
            )
            reports.append(
                findings_df.join(row_counts, "source_month", "left").fillna(
                    {"row_count": 0}
                )
            )
    return reduce(DataFrame.union, reports)


def stray_rows(trips: DataFrame) -> DataFrame:
    """Count each file's in-month, late, early and undated rows, with the other months touched and maximum lateness."""

    def row_count_sql(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    months_late_sql = "(source_month div 100 - pickup_month div 100) * 12 + source_month % 100 - pickup_month % 100"
    aggregations = [
        "sum(count) AS row_count",
        f"{row_count_sql('months_late = 0')} AS in_month_rows",
        f"{row_count_sql('months_late > 0')} AS late_rows",
        f"{row_count_sql('months_late < 0')} AS early_rows",
        f"{row_count_sql('months_late IS NULL')} AS undated_rows",
        "count_if(months_late != 0) AS months_touched",
        "CAST(greatest(max(months_late), 0) AS INT) AS max_months_late",
    ]
    return (
        trips.groupBy("source_month", month_key().alias("pickup_month"))
        .count()
        .withColumn("months_late", F.expr(months_late_sql))
        .groupBy("source_month")
        .agg(*map(F.expr, aggregations))
    )


def assess_reload_risk(conformed_trips: DataFrame) -> DataFrame:
    """Compute the impact of dropping each loaded file's pickup month partition and reinserting the file.

    Rows that other files added to the partition would be lost, and the file's out-of-month rows would be duplicated.
    """
    out_of_month_sql = "pickup_month != source_month"
    return (
        conformed_trips.groupBy("source_month", month_key().alias("pickup_month"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(to_hundredths("total_amount")).alias("cents"),
        )
        .selectExpr(
            "stack(2, source_month, 1, pickup_month, -1) AS (month, sign)",
            f"if({out_of_month_sql}, rows, 0) AS rows",
            f"if({out_of_month_sql}, cents, 0) AS cents",
        )
        .groupBy(F.col("month").alias("source_month"))
        .agg(
            F.expr("sum(if(sign < 0, rows, 0)) AS rows_lost"),
            F.expr("sum(if(sign > 0, rows, 0)) AS rows_doubled"),
            F.expr("sum(sign * cents) / 100 AS revenue_change"),
            F.expr("bool_or(sign > 0) AS has_file"),
        )
        .filter("has_file")
        .drop("has_file")
    )


def profile_columns(trips: DataFrame) -> DataFrame:
    """Profile each numeric column per file: null and non-finite counts, and the range and mean of finite values.

    All columns are aggregated in a single pass, and only the results are unpivoted into rows.
    """

    def profile_sql(name: str) -> str:
        finite = f"if({is_finite_sql(name)}, CAST({name} AS DOUBLE), NULL)"
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
            f"count({name}) - count({finite}) AS non_finite_count, "
            f"min({finite}) AS min_value, max({finite}) AS max_value, sum({finite}) / count({finite}) AS mean_value)"
        )

    structs_sql = ", ".join(
        profile_sql(field.name) for field in TRIP_FIELDS if field.type == "double"
    )
    file_profiles = trips.groupBy("source_month").agg(
        F.expr(f"array({structs_sql}) AS profiles")
    )
    return file_profiles.selectExpr("source_month", "inline(profiles)")


def month_distribution(conformed_trips: DataFrame) -> DataFrame:
    """Report each pickup month's row count, size relative to other months and busiest pickup zone."""
    all_months = Window.partitionBy()
    return (
        conformed_trips.groupBy(
            month_key().alias("pickup_month"), "pulocationid", "source_month"
        )
        .count()
        .repartition("pickup_month")
        .withColumn(
            "zone_rows",
            F.sum("count").over(Window.partitionBy("pickup_month", "pulocationid")),
        )
        .groupBy("pickup_month")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("source_month").alias("source_files"),
            F.expr(
                "min_by(pulocationid, struct(-zone_rows, pulocationid)) AS busiest_zone"
            ),
            F.max("zone_rows").alias("busiest_zone_rows"),
        )
        .select(
            "pickup_month",
            "row_count",
            "source_files",
            (F.col("row_count") / F.sum("row_count").over(all_months)).alias(
                "row_share"
            ),
            (F.col("row_count") / F.avg("row_count").over(all_months)).alias(
                "size_to_mean"
            ),
            "busiest_zone",
            "busiest_zone_rows",
        )
    )

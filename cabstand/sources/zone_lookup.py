"""Parser for the zone lookup CSV, whose columns may be reordered, renamed, added or dropped between editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.sources.storage import StoragePath

LOOKUP_FILE_NAME = "taxi_zone_lookup.csv"

# Maps each zone table column to its lowercase CSV header name.
HEADER_NAMES = {
    "locationid": "locationid",
    "borough": "borough",
    "zone_name": "zone",
    "service_zone": "service_zone",
}

# Matches a quoted or unquoted field and its trailing comma.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f"({_QUOTED}|[^,]*),"


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields. Unlike `from_csv`, this needs no schema and keeps the field count."""

    def unquote(field: Column) -> Column:
        content = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.rlike(rf"\A{_QUOTED}\z"), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD)), unquote
    )


def parse_editions(lines: DataFrame) -> DataFrame:
    """Parse CSV lines (`edition`, `line_id`, `line_text`) into zones, using each edition's own header.

    Returns one row per non-empty line after the header: `edition`, `line_id`, the zone columns and
    `accepted`. A line is accepted if it has as many fields as the header and its ID is empty or 1 to
    18 digits. An empty ID becomes null; an empty or missing string column becomes ''.
    """
    records = lines.filter(F.length("line_text") > 0).select(
        "edition", "line_id", _split_csv_line(F.col("line_text")).alias("fields")
    )
    headers = records.groupBy("edition").agg(
        F.min("line_id").alias("header_id"),
        F.transform(F.min_by("fields", "line_id"), F.lower).alias("header"),
    )
    column_exprs = [
        f"coalesce(get(fields, CAST(array_position(header, '{header_name}') AS INT) - 1), '') AS {column}"
        for column, header_name in HEADER_NAMES.items()
    ]
    return (
        records.join(headers, "edition")
        .filter("line_id > header_id")
        .selectExpr(
            "edition",
            "line_id",
            *column_exprs,
            "size(fields) = size(header) AS accepted",
        )
        .withColumn(
            "accepted",
            F.col("accepted") & F.col("locationid").rlike(r"\A[0-9]{0,18}\z"),
        )
        .withColumn("locationid", F.col("locationid").try_cast("bigint"))
    )


def read_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Read the zone lookup file in the `source` directory and parse it with `parse_editions`."""
    path = StoragePath(spark, source) / LOOKUP_FILE_NAME
    if not path.exists():
        raise FileNotFoundError(f"The zone lookup {path} does not exist.")
    lines = spark.read.text(str(path)).selectExpr(
        "_metadata.file_name AS edition",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS line_id",
        "value AS line_text",
    )
    return parse_editions(lines).drop("edition", "line_id")

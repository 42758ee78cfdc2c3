"""Lookup joins that check the size of the lookup table before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.scratch import materialize
from cabstand.session import create_local_df

MAX_BROADCAST_BYTES = 64 * 1024**2


def row_bytes_sql(df: DataFrame) -> str:
    """Return SQL for the uncompressed size of each row in bytes. Assumes a flat schema."""
    string_size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return " + ".join([f"{8 * (len(df.columns) + 1)}L", *string_size_exprs])


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a flat-schema DataFrame fits in `max_bytes` uncompressed. The size is measured, not estimated."""
    (size_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes_sql(df)}), 0)").first()
    return size_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it `is_small`.

    Larger tables use a sort-merge join. Because the table is a plain scan, adaptive query execution can split
    a skewed key on the other side across tasks, which it cannot do when joining against an aggregation.
    """
    return df.hint("broadcast" if is_small(df, max_bytes) else "merge")


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from integer rows, with a broadcast hint if it fits. Sizing it needs no Spark job."""
    size_bytes = sum(8 * (len(row) + 1) for row in rows)
    return create_local_df(spark, rows, schema).hint(
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with `lookup_df`, which is materialized first and broadcast if small to avoid shuffling `df`."""
    return df.join(broadcast_if_small(materialize(lookup_df)), list(on), how)


def with_zone_columns(
    df: DataFrame, zones: DataFrame, join_key: str, **aliases: str
) -> DataFrame:
    """Look up the zone ID in `join_key` and add zone columns, given as `alias="zone column"`. Unmatched IDs get ''.

    `zones` must have at most one row per ID; see `deduplicate_zones`.
    """
    lookup_df = zones.selectExpr(
        f"locationid AS {join_key}",
        *(f"{column} AS {alias}" for alias, column in aliases.items()),
    )
    coalesce_exprs = (f"coalesce({alias}, '') AS {alias}" for alias in aliases)
    return df.join(lookup_df, join_key, "left").selectExpr(*df.columns, *coalesce_exprs)


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return one row per `locationid`. The stored zone table retains duplicates, which would duplicate trips in a join."""
    attributes = F.struct(*(name for name in zones.columns if name != "locationid"))
    return (
        zones.groupBy("locationid")
        .agg(F.max(attributes).alias("zone"))
        .select("locationid", "zone.*")
    )

"""Stage trips for a table partitioned by pickup month.

All writes follow the same steps: a narrow scan counts rows by partition and pickup zone, then a single shuffle
distributes them evenly across tasks. When a month spans several files, each file covers a range of zones. This
lets zone filters skip files, and only zones on the boundary between two files are salted.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import month_key
from cabstand.operators.spreading import id_range_bucket, repartition_balanced
from cabstand.warehouse.table import TableTransaction

# Sentinel pickup month for staging excluded rows. No real date maps to it.
_EXCLUDED_PARTITION = 0


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add the partition column to conformed trips."""
    return trips.withColumn("pickup_month", month_key())


def is_out_of_month() -> Column:
    """Return a predicate matching trips whose pickup month differs from their source file's month."""
    return F.col("pickup_month") != F.col("source_month")


def zone_range_bucket() -> Column:
    return id_range_bucket("pulocationid")


def stage_trips(txn: TableTransaction, trips: DataFrame) -> None:
    """Stage rows for the trip table. The input does not need to be sorted."""
    txn.add(repartition_balanced(trips, txn.table.partition_by, zone_range_bucket()))


def stage_except(
    txn: TableTransaction, trips: DataFrame, is_excluded: Column
) -> DataFrame:
    """Stage trips not matching `is_excluded`. Return the excluded rows, readable until the transaction ends."""
    stage_trips(
        txn,
        trips.withColumn(
            "pickup_month",
            F.when(is_excluded, _EXCLUDED_PARTITION).otherwise(F.col("pickup_month")),
        ),
    )
    return with_pickup_month(txn.withdraw(_EXCLUDED_PARTITION))


def stage_side_table(
    txn: TableTransaction, df: DataFrame, months: Collection[int]
) -> None:
    """Stage rows for a side table, replacing those previously loaded from the given source `months`.

    A bad source file can produce any number of these rows, so they are repartitioned by row count, like trips.
    """
    txn.drop_files(months)
    df = df.withColumn("source_year", F.expr("source_month div 100"))
    txn.add(repartition_balanced(df, txn.table.partition_by, F.col("source_month")))

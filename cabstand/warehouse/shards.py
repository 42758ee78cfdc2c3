"""Shard trips into partitions of roughly equal size, with each trip in exactly one shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.spreading import row_position, repartition_balanced
from cabstand.scratch import materialize
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.table import StoredTable


def write_shards(
    warehouse: Warehouse, trips: DataFrame, num_shards: int
) -> StoredTable:
    """Write trips read from Parquet to `sharded_trips`, in partitions `shard=1` to `shard=<num_shards>`.

    Each row is assigned by a hash of its position in the source file. The hash ignores column values, so hot
    zones and heavily duplicated rows cause no skew, and task retries are deterministic. Each writer sorts its
    rows by shard, so the data is repartitioned first to bound task size.
    """
    if num_shards < 1:
        raise ValueError(f"Cannot spread trips over {num_shards} shards.")
    shard_id = (F.pmod(row_position(trips), num_shards) + 1).cast("int")
    sharded_df = warehouse.as_stored(
        trips.withColumn("shard", shard_id), keep=["shard"]
    )
    table = warehouse.table_for("sharded_trips", sharded_df, partition_by=["shard"])
    table.replace_all(
        repartition_balanced(sharded_df, table.partition_by), rebalance=False
    )
    return table


def shard_balance(table: StoredTable, num_shards: int) -> DataFrame:
    """Return `rows_on_shard` and `hot_zone_rows` (overall busiest pickup zone) per shard, including empty shards."""
    counts_df = materialize(table.read().groupBy("shard", "pulocationid").count())
    ranked_zones_df = (
        counts_df.groupBy("pulocationid")
        .agg(F.sum("count").alias("hot"))
        .orderBy(F.desc("hot"), "pulocationid")
    )
    shard_stats_df = (
        counts_df.join(ranked_zones_df.limit(1), "pulocationid", "left")
        .groupBy("shard")
        .agg(
            F.sum("count").alias("rows_on_shard"),
            F.expr("sum(count) FILTER (WHERE hot > 0) AS hot_zone_rows"),
        )
    )
    all_shards_df = table.spark.range(1, num_shards + 1, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS shard"
    )
    return all_shards_df.join(shard_stats_df, "shard", "left").fillna(0)

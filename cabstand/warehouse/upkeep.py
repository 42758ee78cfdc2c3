"""Trip table maintenance: partition drops, upserts, deduplication and compaction."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.copies import (
    count_duplicates,
    count_frequent_duplicates,
    explode_duplicates,
)
from cabstand.operators.joins import is_small
from cabstand.operators.spreading import (
    POSITION,
    repartition_by_task_counts,
    with_position,
)
from cabstand.schema import TRIP_KEY
from cabstand.scratch import Workspace, temporarily_materialized
from cabstand.session import create_local_df
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.inspection import control_totals
from cabstand.warehouse.staging import stage_trips, zone_range_bucket
from cabstand.warehouse.table import TableTransaction, Partition, StoredTable

TARGET_FILE_BYTES = 256 * 1024**2


def pickup_partitions(warehouse: Warehouse, months: Collection[int]) -> list[Partition]:
    """Return the trip table's partitions for the given YYYYMM pickup months."""
    col_index = warehouse.trips.partition_by.index("pickup_month")
    return [
        partition
        for partition in warehouse.trips.partitions()
        if partition[col_index] in months
    ]


def drop_pickup_month(warehouse: Warehouse, month: int) -> None:
    """Delete all trips picked up in a YYYYMM month, regardless of source file. A missing month is a no-op."""
    with warehouse.trips.change() as txn:
        txn.drop(pickup_partitions(warehouse, [month]))


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Upsert `corrections` by `TRIP_KEY`. The input must include `source_month` and `revision`.

    Both sides may have duplicate keys: all rows for a key in the latest file containing it replace all existing
    rows for that key. The key includes the pickup time, so only pickup months with corrections are rewritten.
    Returns `updated_rows` and `inserted_rows` for each of those months.
    """
    trips = warehouse.trips
    join_keys = ["pickup_month", *TRIP_KEY]
    version_cols = ["source_month", "revision"]
    trips.recover()
    corrections = warehouse.as_stored(corrections, keep=["revision"])
    latest_versions_df = (
        corrections.groupBy(*join_keys, *version_cols)
        .agg(F.count("*").alias("copies"))
        .groupBy(*join_keys)
        .agg(F.max(F.struct(*version_cols, "copies")).alias("last"))
        .select(*join_keys, "last.*")
    )
    with temporarily_materialized(latest_versions_df) as corrected_keys_df:
        upsert_counts = dict(
            corrected_keys_df.groupBy("pickup_month").sum("copies").collect()
        )
        affected_partitions = pickup_partitions(warehouse, upsert_counts)
        existing_df = trips.read_partitions(affected_partitions)
        can_broadcast = is_small(corrected_keys_df)
        lookup_df = corrected_keys_df.hint("broadcast" if can_broadcast else "merge")
        matched_keys_df = (
            existing_df.join(lookup_df, join_keys)
            .select(*join_keys, "copies")
            .distinct()
        )
        update_counts = dict(
            matched_keys_df.groupBy("pickup_month").sum("copies").collect()
        )

        with trips.change() as txn:
            txn.drop(affected_partitions)
            stage_trips(
                txn, with_position(existing_df).join(lookup_df, join_keys, "left_anti")
            )
            stage_trips(
                txn,
                corrections.join(lookup_df, [*join_keys, *version_cols], "left_semi"),
            )
    counts = [
        (month, update_counts.get(month, 0), total - update_counts.get(month, 0))
        for month, total in upsert_counts.items()
    ]
    return create_local_df(
        warehouse.spark,
        counts,
        "pickup_month int, updated_rows bigint, inserted_rows bigint",
    )


def deduplicate_trips(warehouse: Warehouse) -> dict[int, int]:
    """Deduplicate the trip table on all trip columns, keeping one row from the earliest `source_month`.

    Only row hashes are shuffled to find candidate duplicates, which are then compared in full. Partitions with no
    rows to remove are not rewritten. Returns the number of rows removed per pickup month.
    """
    trips = warehouse.trips
    columns = [field.name for field in warehouse.trip_fields()]
    trips.recover()
    row_hash = F.xxhash64(*columns).alias("fingerprint")
    with Workspace(warehouse.spark) as workspace:
        duplicate_hashes_df = workspace.store(
            trips.read().groupBy(row_hash).count().filter("count > 1").drop("count")
        )
        can_broadcast = is_small(duplicate_hashes_df)
        lookup_df = duplicate_hashes_df.hint("broadcast" if can_broadcast else "merge")
        candidates_df = (
            trips.read()
            .select("*", row_hash)
            .join(lookup_df, "fingerprint", "left_semi")
            .drop("fingerprint")
        )
        is_earliest = F.col("source_month") == F.min("source_month").over(
            Window.partitionBy(*columns)
        )
        flagged_df = workspace.store(
            count_duplicates(candidates_df).withColumn("stays", is_earliest)
        )
        removals_df = flagged_df.selectExpr(
            "*", "copies - int(stays) AS removed"
        ).filter("removed > 0")
        if affected_partitions := trips.partitions_of(removals_df):
            existing_df = with_position(
                trips.read_partitions(affected_partitions)
            ).select("*", row_hash)
            with trips.change() as txn:
                txn.drop(affected_partitions)
                stage_trips(
                    txn, existing_df.join(lookup_df, "fingerprint", "left_anti")
                )
                stage_trips(
                    txn,
                    flagged_df.filter("stays").filter(trips.holds(affected_partitions)),
                )
        return dict(removals_df.groupBy("pickup_month").sum("removed").collect())


def compact(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[Partition, int]:
    """Compact each partition of a trip table whose small files could be merged into fewer files.

    A file is small if it is under half of `target_bytes`. Partition size determines the output file count, and each
    file covers a range of pickup zones. Duplicate rows compress to almost nothing, so any number can share a file;
    frequent duplicates are collapsed to counts before the shuffle and exploded after it. Other rows are shuffled
    directly, so no task holds more than its one output file. Returns every partition's file count before compaction.
    """
    table.recover()
    is_small_file = F.col("length") < target_bytes / 2
    is_fragmented = F.count_if(is_small_file) > F.ceil(
        F.sum(F.when(is_small_file, F.col("length"))) / target_bytes
    )
    aggs = (
        F.count("*").alias("files"),
        F.sum("length").alias("size"),
        is_fragmented.alias("fragmented"),
    )
    stats = {
        row[:-3]: row
        for row in table.data_files().groupBy(*table.partition_by).agg(*aggs).collect()
    }
    if task_counts := {
        key: math.ceil(row.size / target_bytes)
        for key, row in stats.items()
        if row.fragmented
    }:
        collapsed_df = count_frequent_duplicates(
            table.read_partitions(task_counts)
        ).withColumn(POSITION, F.xxhash64("*"))
        compacted_df = explode_duplicates(
            repartition_by_task_counts(
                collapsed_df, table.partition_by, task_counts, zone_range_bucket()
            )
        )
        table.write(compacted_df, replacing=task_counts, rebalance=False)
    return {partition: row.files for partition, row in stats.items()}


def compact_trips(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the trip table. Returns each partition's control totals, `files_before` and `files_after`."""
    trips = warehouse.trips
    keys = list(warehouse.trips.partition_by)
    counts = [
        (*partition, num_files)
        for partition, num_files in compact(trips, target_bytes).items()
    ]
    before_df = create_local_df(
        warehouse.spark,
        counts,
        ", ".join([*(f"{key} int" for key in keys), "files_before bigint"]),
    )
    after_df = trips.data_files().groupBy(*keys).agg(F.count("*").alias("files_after"))
    return (
        control_totals(trips.read(), *keys).join(before_df, keys).join(after_df, keys)
    )

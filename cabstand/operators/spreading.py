"""Repartitioning by row count to balance write tasks.

Adaptive query execution splits skewed keys by compressed size, so it misses skew caused by duplicate rows, which
compress to almost nothing. This module counts rows first, assigns them consecutive slots in key order, and
splits the slot range into tasks. When a key spans a task boundary, its rows are salted by row position.
Rows wider than a typical trip are weighted by their size in bytes, so tasks with wide rows receive fewer of them.
Keys must be low-cardinality integer columns, such as a table's partition columns.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.joins import row_bytes_sql, create_lookup_df

log = logging.getLogger(__name__)

Key = tuple[int, ...]

# Column that preserves `row_position` through joins and unions, after which source file metadata is unavailable.
POSITION = "row_position"

# Temporary columns start with an underscore to avoid collisions with extra columns in raw input data.
_RANGE_BUCKET = "_band"

# Within these bounds, rows are divided evenly across cores. Tasks sort rows uncompressed, at many times their on-disk
# size, so memory sets the maximum: about 250 MB of trips. Beyond that, more input means more tasks, not larger ones.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000

# Upper bound on the uncompressed size of a typical trip row.
_ROW_BYTES = 200

# Approximate cost of opening an output file, expressed as a number of rows written.
_ROWS_PER_FILE_START = 2_000

# IDs at or above this value share one bucket, so corrupt IDs cannot inflate the statistics collected to the driver.
_MAX_ID_BUCKET = 1023


def row_position(df: DataFrame) -> Column:
    """Return a hash of each row's position in its Parquet file, which distinguishes duplicate rows.

    Unlike a random number, the hash is stable across task retries. If `df` has neither file metadata nor a
    `POSITION` column, log a warning and fall back to hashing the column values.
    """
    if POSITION in df.columns:
        return F.col(POSITION)
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = None
    if (
        metadata is None
        or "row_index" not in df.select(metadata).schema[0].dataType.names
    ):
        log.warning(
            "These rows have no %s, so all copies of one will go to the same task.",
            POSITION,
        )
        return F.xxhash64(*df.columns)
    return F.xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["row_index"]
    )


def with_position(df: DataFrame) -> DataFrame:
    """Add the `POSITION` column. Call this on the scan, before any join or union."""
    return df.withColumn(POSITION, row_position(df))


def id_range_bucket(column: str) -> Column:
    """Return an order-preserving range bucket for a column of small IDs. Null and negative IDs map to 0."""
    return F.expr(f"least(greatest({column}, 0), {_MAX_ID_BUCKET})")


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per write task."""
    rows_per_core = math.ceil(total_rows / spark.sparkContext.defaultParallelism)
    return min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)


def repartition_balanced(
    df: DataFrame, keys: Sequence[str], range_bucket: Column | None = None
) -> DataFrame:
    """Repartition by key into tasks of roughly equal size. Small keys share a task and large keys span several.

    Large keys are split into consecutive ranges of `range_bucket`, which must be a non-null, low-cardinality integer.
    """
    df = _with_range_bucket(df, range_bucket)
    key_stats = _collect_key_stats(df, keys, MIN_ROWS_PER_TASK)
    slots = {}
    next_slot = 0
    for key, stats in key_stats.items():
        num_slots = stats.rows + _ROWS_PER_FILE_START
        slots[key] = (
            range(next_slot, next_slot + num_slots)
            if stats.bands
            else range(next_slot + num_slots // 2, next_slot + num_slots // 2 + 1)
        )
        next_slot += num_slots
    return _repartition_by_slots(
        df, keys, key_stats, slots, rows_per_task(df.sparkSession, next_slot)
    )


def repartition_by_task_counts(
    df: DataFrame,
    keys: Sequence[str],
    task_counts: Mapping[Key, int],
    range_bucket: Column | None = None,
) -> DataFrame:
    """Split each key evenly across the number of tasks given in `task_counts`, in consecutive ranges of `range_bucket`."""
    df = _with_range_bucket(df, range_bucket)
    slots = {}
    next_slot = 0
    for key, num_tasks in task_counts.items():
        slots[key] = range(next_slot, next_slot + num_tasks * MAX_ROWS_PER_TASK)
        next_slot = slots[key].stop
    return _repartition_by_slots(
        df, keys, _collect_key_stats(df, keys, 0), slots, MAX_ROWS_PER_TASK
    )


class _KeyStats(NamedTuple):
    """A key's size-weighted row count and, if the key is large enough to split, its sorted (bucket, count) pairs."""

    rows: int
    bands: list[tuple[int, int]] | None


def _with_range_bucket(df: DataFrame, range_bucket: Column | None) -> DataFrame:
    return df.withColumns(
        {
            POSITION: row_position(df),
            _RANGE_BUCKET: (
                F.lit(0) if range_bucket is None else range_bucket.cast("int")
            ),
        }
    )


def _collect_key_stats(
    df: DataFrame, keys: Sequence[str], split_threshold: int
) -> dict[Key, _KeyStats]:
    buckets_expr = F.expr(
        f"IF(sum(count) > {split_threshold}, sort_array(collect_list(struct({_RANGE_BUCKET}, count))), NULL)"
    )
    row_bytes = F.greatest(
        F.expr(row_bytes_sql(df.drop(POSITION, _RANGE_BUCKET))), F.lit(_ROW_BYTES)
    )
    weighted_counts_df = df.groupBy(*keys, _RANGE_BUCKET).agg(
        F.ceil(F.sum(row_bytes) / _ROW_BYTES).alias("count")
    )
    stats_rows = (
        weighted_counts_df.groupBy(*keys).agg(F.sum("count"), buckets_expr).collect()
    )
    return dict(
        sorted(
            (row[:-2], _KeyStats(*row[-2:]))
            for row in stats_rows
            if None not in row[:-1]
        )
    )


def _repartition_by_slots(
    df: DataFrame,
    keys: Sequence[str],
    key_stats: Mapping[Key, _KeyStats],
    slots: Mapping[Key, range],
    slots_per_task: int,
) -> DataFrame:
    """Assign each row to one of its key's `slots`, and map every `slots_per_task` consecutive slots to one task.

    When a key spans several tasks, its slots are divided among its range buckets in proportion to their size.
    """
    unsplit_assignments, split_assignments = [], []
    for key, stats in key_stats.items():
        key_slots, row_offset = slots[key], 0
        if key_slots[0] // slots_per_task == key_slots[-1] // slots_per_task:
            unsplit_assignments.append((*key, key_slots.start))
            continue
        for bucket, size in stats.bands:
            bucket_slots = key_slots[
                row_offset
                * len(key_slots)
                // stats.rows : (row_offset + size)
                * len(key_slots)
                // stats.rows
            ]
            split_assignments.append(
                (*key, bucket, bucket_slots.start, max(len(bucket_slots), 1))
            )
            row_offset += size

    spark = df.sparkSession
    key_schema = "".join(f"{name} int, " for name in keys)
    assigned_df = df.join(
        create_lookup_df(spark, unsplit_assignments, f"{key_schema}_slot bigint"),
        list(keys),
        "left",
    )
    slot_expr = "_slot"
    if split_assignments:
        bucket_lookup_df = create_lookup_df(
            spark,
            split_assignments,
            f"{key_schema}{_RANGE_BUCKET} int, _first_slot bigint, _slots bigint",
        )
        assigned_df = assigned_df.join(bucket_lookup_df, [*keys, _RANGE_BUCKET], "left")
        slot_expr = f"coalesce(_slot, _first_slot + pmod({POSITION}, _slots))"
    num_tasks = (
        max((key_slots[-1] for key_slots in slots.values()), default=0)
        // slots_per_task
        + 1
    )
    repartitioned_df = assigned_df.repartitionById(
        num_tasks, F.expr(f"CAST({slot_expr} div {slots_per_task} AS INT)")
    )
    return repartitioned_df.selectExpr(
        *(f"`{name}`" for name in df.columns if name not in (POSITION, _RANGE_BUCKET))
    )

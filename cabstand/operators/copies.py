"""Collapse duplicate rows into one row with a count, and explode them again."""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000

# Number of hash buckets used to detect heavily duplicated rows.
_BUCKETS = 16_384


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count as `copies`. Partial aggregation before the shuffle prevents skew."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_frequent_duplicates(df: DataFrame) -> DataFrame:
    """Apply `count_duplicates` to heavily duplicated rows. Other duplicates may stay separate, each with `copies` 1.

    Counting every row requires a task to hold its entire input. Here a task holds one counter per hash bucket, and
    then only the rows of buckets that exceed the median bucket size by more than one chunk.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), _BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS)
    )
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > median_size + _COPIES_PER_CHUNK
        ]
    )
    return (
        df.filter(~is_skewed)
        .withColumn("copies", F.lit(1))
        .unionByName(count_duplicates(df.filter(is_skewed)))
    )


def explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times with a zero-based `copy` index, exploding in chunks to avoid large arrays."""
    return _explode_chunks(_split_into_chunks(counts_df))


def explode_and_distribute_duplicates(materialized_df: DataFrame) -> DataFrame:
    """Like `explode_duplicates`, but repartition the chunks of heavily duplicated rows. Other rows are not shuffled."""
    unskewed_df = materialized_df.filter(F.col("copies") <= _COPIES_PER_CHUNK)
    skewed_df = materialized_df.filter(F.col("copies") > _COPIES_PER_CHUNK)
    repartitioned_df = _split_into_chunks(skewed_df).repartition(
        materialized_df.sparkSession.sparkContext.defaultParallelism, "copies", "copy"
    )
    return _explode_chunks(
        _split_into_chunks(unskewed_df).unionByName(repartitioned_df)
    )


def _split_into_chunks(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "copy", F.expr(f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L))")
    )


def _explode_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(copy, least(copy + {_COPIES_PER_CHUNK}, copies) - 1))"
        ),
    ).drop("copies")

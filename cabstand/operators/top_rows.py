"""Top-N selection and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.scratch import materialize
from cabstand.session import create_local_df

MAX_TIED_ROWS = 1_000_000


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort last in either direction."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        return (
            F.desc_nulls_last(self.name)
            if self.descending
            else F.asc_nulls_last(self.name)
        )

    def precedes(self, value: Column) -> Column:
        column = F.col(self.name)
        return F.coalesce(
            column > value if self.descending else column < value, column.isNotNull()
        )


def top_n_rows(df: DataFrame, order_by: Sequence[SortKey], limit: int) -> DataFrame:
    """Return the top `limit` rows with a leading 1-based `place` column, computed after applying the limit."""
    sort_cols = [key.order() for key in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*")
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Sort all rows and prepend a 1-based row number, `place`, without a single-partition window.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions. The
    sorted rows are materialized first, since recomputing the sort could produce different partition boundaries.
    """
    id_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("number")
    sorted_df = materialize(
        df.orderBy(*(key.order() for key in order_by)).select(
            *id_cols, F.struct("*").alias("row")
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("part")
        .agg(F.min("number").alias("least"), F.count("*").alias("size"))
        .collect()
    )
    start_positions = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = [
        (stats.part, start - stats.least)
        for stats, start in zip(partition_stats, start_positions)
    ]
    joined_df = sorted_df.join(
        F.broadcast(create_local_df(df.sparkSession, offsets, "part int, shift long")),
        "part",
    )
    return (
        joined_df.selectExpr("number + shift AS place", "row")
        .orderBy("place")
        .select("place", "row.*")
    )


def top_n_candidates(
    df: DataFrame,
    order_by: Sequence[SortKey],
    limit: int,
    max_tied: int = MAX_TIED_ROWS,
) -> DataFrame:
    """Return at most `limit + max_tied` rows that are guaranteed to include the top `limit`.

    A plain sort and limit sends `limit` rows from every input partition to one task, which does not scale
    to a large limit on a large table. Instead, count rows per value of the leading sort key to find the cutoff,
    and filter out the rows that sort after it. If too many rows tie at the cutoff, repeat with the next key.
    """
    is_before_cutoff = F.lit(False)
    is_tied = F.lit(True)
    for key in order_by:
        cutoff = (
            df.filter(is_tied)
            .groupBy(key.name)
            .agg(F.count("*").alias("tied_rows"))
            .orderBy(key.order())
            .limit(limit)
            .withColumn(
                "rows_ahead",
                F.sum("tied_rows").over(Window.orderBy(key.order()))
                - F.col("tied_rows"),
            )
            .filter(f"rows_ahead < {limit} AND rows_ahead + tied_rows >= {limit}")
            .select(
                F.col(key.name).cast("string").alias("text"), "tied_rows", "rows_ahead"
            )
            .first()
        )
        if cutoff is None:
            return df.filter(is_before_cutoff | is_tied)
        value = F.lit(cutoff.text).cast(df.schema[key.name].dataType)
        is_before_cutoff = is_before_cutoff | (is_tied & key.precedes(value))
        is_tied = is_tied & F.col(key.name).eqNullSafe(value)
        limit -= cutoff.rows_ahead
        if cutoff.tied_rows <= max_tied:
            return df.filter(is_before_cutoff | is_tied)
    # The remaining rows tie on every sort key, so any of them can fill the limit.
    return df.filter(is_before_cutoff).union(df.filter(is_tied).limit(limit))

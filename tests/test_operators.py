"""Test the general-purpose operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstand.operators.copies import (
    count_duplicates,
    explode_duplicates,
    explode_and_distribute_duplicates,
)
from cabstand.operators.joins import (
    broadcast_if_small,
    deduplicate_zones,
    with_zone_columns,
)
from cabstand.operators.quantiles import exact_quantiles
from cabstand.operators.sampling import stratified_sample
from cabstand.operators.spells import merge_sessions, build_partial_sessions
from cabstand.operators.spreading import row_position, repartition_balanced
from cabstand.operators.top_rows import SortKey, top_n_candidates, top_n_rows
from cabstand.scratch import materialize
from cabstand.session import create_local_df
from tests.support import NAN, executed_plan, settings, collect_tuples


def test_exact_quantiles_use_nearest_rank(spark):
    randrange = random.Random(1).randrange
    groups = {
        size: sorted(randrange(-5, 20) for _ in range(size))
        for size in (1, 2, 3, 4, 9, 10, 11, 500)
    }
    df = create_local_df(
        spark,
        ((key, value) for key in groups for value in groups[key]),
        "key int, value bigint",
    )
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    assert sorted(collect_tuples(exact_quantiles(df, ["key"], "value", quantiles))) == [
        (size, size, *(values[math.ceil(q * size) - 1] for q in quantiles.values()))
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("limit", [1, 150, 390, 1000])
def test_top_n_candidates_include_top_rows_with_ties_and_nulls(spark, limit):
    choice = random.Random(2).choice
    values = [
        (choice([None, NAN, 0.1, 7.0, 7.0, 7.0]), choice([None, "a", "b", "b"]))
        for _ in range(400)
    ]
    df = create_local_df(spark, values, "x double, y string")
    sort_keys = [SortKey("x", descending=True), SortKey("y")]
    candidates_df = top_n_candidates(df, sort_keys, limit, max_tied=5)
    assert candidates_df.count() <= limit + 5
    assert str(collect_tuples(top_n_rows(candidates_df, sort_keys, limit))) == str(
        collect_tuples(top_n_rows(df, sort_keys, limit))
    )


def test_sessionization_matches_sequential_reference(spark):
    randrange = random.Random(3).randrange
    timestamps = [randrange(-600, 600) for _ in range(150)] + [0] * 100
    expected = []
    for timestamp in sorted(timestamps):
        if not expected or timestamp - expected[-1][1] > 10:
            expected.append((timestamp, timestamp, 0))
        expected[-1] = (expected[-1][0], timestamp, expected[-1][2] + 1)

    def sessionize(batch):
        events_df = spark.createDataFrame(
            pa.table({"key": [1] * len(batch), "at": batch})
        )
        return merge_sessions(
            build_partial_sessions(events_df, ["key"], F.col("at"), 10), ["key"], 10
        )

    assert sorted(collect_tuples(sessionize(timestamps).drop("key"))) == expected
    merged_df = merge_sessions(
        sessionize(timestamps[:70]).union(sessionize(timestamps[70:])), ["key"], 10
    )
    assert sorted(collect_tuples(merged_df.drop("key"))) == expected


def test_stratified_sample_is_exact_deterministic_and_uniform(spark):
    df = spark.range(50_202).selectExpr(
        "id", "int(id > 0) + int(id > 100) + int(id > 201) AS stratum"
    )

    def draw_sample(source_df, seed):
        return set(
            collect_tuples(
                stratified_sample(source_df, ["stratum"], 100, F.col("id"), seed)
            )
        )

    sample = draw_sample(df, 1)
    assert Counter(row[1:] for row in sample) == {
        (0, 1.0): 1,
        (1, 100.0): 1,
        (2, 50.5): 2,
        (3, 100.0): 500,
    }
    assert all(
        65 < count < 135
        for count in Counter(row[0] * 5 // 50_202 for row in sample).values()
    )
    assert draw_sample(df.repartition(7), 1) == sample
    assert len(draw_sample(df, 2) & sample) < 25


def test_stratified_sample_rejects_non_unique_row_ids(spark):
    df = spark.range(50_000).selectExpr("1 AS stratum")
    with pytest.raises(Exception, match="tell the rows"):
        stratified_sample(df, ["stratum"], 2, F.lit(0), seed=1).collect()


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 500, 0) AS key", "id"
    )
    lookup_df = materialize(
        spark.range(500).selectExpr("id AS key", "repeat('x', 100) AS name")
    )
    assert "BroadcastHashJoin" in executed_plan(
        df.join(broadcast_if_small(lookup_df), "key", "left")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        plan = executed_plan(
            df.join(broadcast_if_small(lookup_df, max_bytes=40_000), "key", "left")
        )
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("value", "stored"),
    [("0L", True), ("id", False)],
    ids=["copies in files", "computed rows"],
)
def test_repartition_balanced_splits_only_hot_keys(spark, value, stored):
    df = spark.range(240_000).selectExpr(
        "int(if(id % 2 = 0, 7, nullif(id % 81, 80))) AS key", f"{value} AS value"
    )
    repartitioned_df = repartition_balanced(
        materialize(df) if stored else df, ["key"]
    ).withColumn("task", F.spark_partition_id())
    row_counts = repartitioned_df.groupBy("key", "task").count().toArrow().to_pandas()
    assert (
        row_counts["count"].sum() == 240_000
        and row_counts.groupby("task")["count"].sum().max() < 110_000
    )
    partitions_per_key = row_counts.groupby("key").size()
    assert partitions_per_key.pop(7) > 1 and (partitions_per_key == 1).all()


def test_large_key_is_split_into_balanced_ranges_overlapping_only_at_boundaries(spark):
    df = materialize(
        spark.range(200_000).selectExpr(
            "1 AS key", "if(id % 2 = 0, 30, id % 101) AS zone"
        )
    )
    repartitioned_df = repartition_balanced(df, ["key"], F.col("zone")).select(
        "zone", F.spark_partition_id().alias("task")
    )
    ranges = sorted(
        collect_tuples(
            repartitioned_df.groupBy("task").agg(
                F.min("zone"), F.max("zone"), F.count("*")
            )
        )
    )
    assert len(ranges) == 4 and max(count for *_, count in ranges) < 55_000
    assert all(
        previous[2] <= current[1] for previous, current in zip(ranges, ranges[1:])
    )


def test_count_and_explode_duplicates_round_trip(spark):
    df = spark.range(25_001).selectExpr("id = 0 AS first")
    summary_df = (
        explode_duplicates(count_duplicates(df))
        .groupBy("first")
        .agg(F.count_distinct("copy"), F.max("copy"))
    )
    assert sorted(collect_tuples(summary_df)) == [(False, 25_000, 24_999), (True, 1, 0)]


def test_row_positions_are_unique_for_duplicates_and_stable_across_file_splits(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"value": [0] * 1000}), tmp_path / "equal.parquet", row_group_size=100
    )

    def collect_positions():
        df = spark.read.parquet(str(tmp_path))
        return set(collect_tuples(df.select(row_position(df))))

    unsplit_positions = collect_positions()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        assert (
            len(unsplit_positions) == 1000 and collect_positions() == unsplit_positions
        )


def test_zone_lookup_does_not_drop_or_duplicate_rows(spark):
    zones_df = deduplicate_zones(
        create_local_df(
            spark, [(1, "A"), (1, "A"), (2, None)], "locationid bigint, borough string"
        )
    )
    assert sorted(
        collect_tuples(
            with_zone_columns(spark.range(3), zones_df, "id", name="borough")
        )
    ) == [(0, ""), (1, "A"), (2, "")]


def test_heavily_duplicated_row_is_exploded_across_multiple_partitions(spark):
    counts_df = create_local_df(
        spark, [("hot", 200_001), ("twice", 2), (None, 1)], "name string, copies bigint"
    )
    grouped = (
        explode_and_distribute_duplicates(counts_df)
        .withColumn("task", F.spark_partition_id())
        .groupBy("name")
    )
    aggregations = (
        F.count("*"),
        F.count_distinct("copy"),
        F.max("copy"),
        F.count_distinct("task") > 1,
    )
    expected = {
        ("hot", 200_001, 200_001, 200_000, True),
        ("twice", 2, 2, 1, False),
        (None, 1, 1, 0, False),
    }
    assert set(collect_tuples(grouped.agg(*aggregations))) == expected

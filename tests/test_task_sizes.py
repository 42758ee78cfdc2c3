"""Tests that the amount of data per task stays bounded regardless of write size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.analytics.places import store_with_zone_names
from cabstand.audits.validation import QUARANTINE_TABLE, store_validated
from cabstand.operators.copies import count_frequent_duplicates
from cabstand.operators.spreading import repartition_balanced
from cabstand.plans import loads
from cabstand.reports import queries as reports
from cabstand.schema import ROUTE, ZONE_FIELDS, ddl
from cabstand.session import create_local_df
from cabstand.sources.tables import read_table, stream_table
from cabstand.streaming.ingest import start_deduplication_stream
from cabstand.warehouse import upkeep
from cabstand.warehouse.shards import write_shards
from cabstand.warehouse.table import TableTransaction
from tests.support import (
    TABLE_COLUMNS,
    executed_plan,
    rows_per_file,
    make_trip,
    collect_tuples,
    write_month,
    write_table,
)

# Synthetic data: a small number of trips with oversized flag values, too large for a single task.
LARGE_TRIP_ROWS = [
    make_trip(store_and_fwd_flag="x" * 5000, extra=extra) for extra in range(3000)
]


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the executed plan of each DataFrame staged in a table transaction."""
    plans, original_add = [], TableTransaction.add

    def record_and_add(transaction, df):
        plans.append(executed_plan(df))
        original_add(transaction, df)

    monkeypatch.setattr(TableTransaction, "add", record_and_add)
    return plans


def delivered(spark, source_dir, trips):
    return read_table(spark, write_table(source_dir, "trips_raw", trips), "trips_raw")


def assert_written_by_several_tasks(table):
    row_counts = rows_per_file(table)
    assert sum(row_counts) == 3000 and max(row_counts) < 1200, row_counts


def count_rows_per_partition(df):
    return [
        count
        for _, count in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def test_large_input_uses_more_partitions_than_cores(spark):
    partition_sizes = count_rows_per_partition(
        repartition_balanced(
            spark.range(6_000_000).selectExpr("int(id % 3) AS key", "id"), ["key"]
        )
    )
    assert sum(partition_sizes) == 6_000_000 and max(partition_sizes) < 1_010_000


def test_task_size_accounts_for_long_zone_names(spark, warehouse, tmp_path):
    zones_df = create_local_df(spark, [(1, "North", "x" * 5000, "")], ddl(ZONE_FIELDS))
    trips_df = delivered(spark, tmp_path, [make_trip()] * 3000)
    assert_written_by_several_tasks(
        store_with_zone_names(warehouse, trips_df, zones_df)
    )


def test_backfill_splits_large_month_across_tasks(warehouse, tmp_path):
    assert loads.backfill(
        warehouse, write_month(tmp_path, 202101, LARGE_TRIP_ROWS), 202101, 202101
    ).rows == {202101: 3000}
    assert_written_by_several_tasks(warehouse.trips)


def test_backfill_splits_out_of_month_duplicates_across_tasks(warehouse, tmp_path):
    source = write_month(
        tmp_path, 202102, [make_trip("2021-02-15 12:00"), *[LARGE_TRIP_ROWS[0]] * 3000]
    )
    assert loads.backfill(warehouse, source, 202102, 202102).rows == {202102: 3001}
    assert_written_by_several_tasks(
        warehouse.side_table(loads.OUT_OF_MONTH_TABLE, warehouse.trips.read())
    )
    assert rows_per_file(warehouse.trips) == [1]


def test_quarantine_splits_rejected_duplicates_across_tasks(spark, warehouse, tmp_path):
    raw_df = delivered(
        spark,
        tmp_path,
        [make_trip(), *[LARGE_TRIP_ROWS[0] | {"vendorid": None}] * 3000],
    )
    validation_counts = sorted(collect_tuples(store_validated(warehouse, raw_df)))
    assert validation_counts == [
        (202101, "accepted", 1),
        (202101, "missing_required", 3000),
    ]
    assert_written_by_several_tasks(warehouse.side_table(QUARANTINE_TABLE, raw_df))


def test_quarantine_repartitioning_preserves_undeclared_columns(
    spark, warehouse, tmp_path
):
    raw_df = delivered(spark, tmp_path, [make_trip(vendorid=None)]).selectExpr(
        "*", "'night' AS band", "7 AS slot"
    )
    store_validated(warehouse, raw_df)
    assert collect_tuples(warehouse.read(QUARANTINE_TABLE).select("band", "slot")) == [
        ("night", 7)
    ]


def test_route_refresh_splits_reissued_duplicates_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "scratch_warehouse", lambda _: warehouse)
    reissued = [make_trip(revision=1), *[LARGE_TRIP_ROWS[0] | {"revision": 2}] * 3000]
    write_table(
        tmp_path, "trips_reissued", reissued, TABLE_COLUMNS | {"revision": pa.int32()}
    )
    routes_df = reports.refresh_routes_after_reissue(
        spark, write_table(tmp_path, "trips_raw", [make_trip()])
    )
    assert collect_tuples(routes_df.select(*ROUTE, "trip_count")) == [(1, 2, 3000)]
    assert_written_by_several_tasks(warehouse.trips)


def test_append_splits_large_month_across_tasks(spark, warehouse, tmp_path):
    warehouse.append_trips(delivered(spark, tmp_path, LARGE_TRIP_ROWS))
    assert_written_by_several_tasks(warehouse.trips)


def test_catch_up_splits_large_month_across_tasks(warehouse, tmp_path):
    assert loads.catch_up(
        warehouse, write_month(tmp_path, 202101, LARGE_TRIP_ROWS), 202101, 202101
    ).rows == {202101: 3000}
    assert_written_by_several_tasks(warehouse.trips)


def test_incremental_load_splits_large_month_across_tasks(warehouse, tmp_path):
    assert loads.load_new_months(
        warehouse, write_month(tmp_path, 202101, LARGE_TRIP_ROWS)
    ).rows == {202101: 3000}
    assert_written_by_several_tasks(warehouse.trips)


def test_shards_from_single_input_file_are_sorted_by_multiple_tasks(
    spark, warehouse, tmp_path
):
    assert_written_by_several_tasks(
        write_shards(warehouse, delivered(spark, tmp_path, LARGE_TRIP_ROWS), 2)
    )


def test_drop_files_splits_remaining_rows_across_tasks(spark, warehouse, tmp_path):
    trips_df = delivered(
        spark, tmp_path, [*LARGE_TRIP_ROWS, make_trip(source_month=202102)]
    )
    warehouse.trips.append(warehouse.as_stored(trips_df), rebalance=False)
    with warehouse.trips.change() as transaction:
        transaction.drop_files([202102])
    assert_written_by_several_tasks(warehouse.trips)


def test_deduplication_splits_remaining_rows_across_tasks(spark, warehouse, tmp_path):
    warehouse.trips.append(
        warehouse.as_stored(
            delivered(spark, tmp_path, [*LARGE_TRIP_ROWS, LARGE_TRIP_ROWS[0]])
        ),
        rebalance=False,
    )
    assert upkeep.deduplicate_trips(warehouse) == {202101: 1}
    assert_written_by_several_tasks(warehouse.trips)


def test_aggregates_only_frequent_duplicates_without_losing_rows(spark):
    df = spark.range(30_000).selectExpr("if(id < 6, id div 2, NULL) AS value")
    counts = sorted(collect_tuples(count_frequent_duplicates(df)), key=str)
    assert counts == [(0, 1), (0, 1), (1, 1), (1, 1), (2, 1), (2, 1), (None, 29_994)]
    assert collect_tuples(count_frequent_duplicates(df.limit(0))) == []


def test_stream_repartitions_before_deduplicating(
    spark, warehouse, tmp_path, staged_plans
):
    source_dir = write_table(
        tmp_path,
        "trips_raw",
        [make_trip(extra=extra) for extra in (0.0, -0.0, 1.0, 1.0, None, None)],
    )
    start_deduplication_stream(
        warehouse, stream_table(spark, source_dir, "trips_raw")
    ).awaitTermination()
    (plan,) = staged_plans
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert sorted(
        collect_tuples(warehouse.read("unique_trips").select("extra")), key=str
    ) == [(0.0,), (1.0,), (None,)]


def test_stream_emits_frequent_duplicate_once(spark, warehouse, tmp_path):
    source_dir = write_table(
        tmp_path, "trips_raw", [make_trip()] * 12_000 + [make_trip(extra=1.0)] * 2
    )
    start_deduplication_stream(
        warehouse, stream_table(spark, source_dir, "trips_raw")
    ).awaitTermination()
    assert sorted(collect_tuples(warehouse.read("unique_trips").select("extra"))) == [
        (0.0,),
        (1.0,),
    ]


@pytest.mark.parametrize("copies", [2, 12_000])
def test_compaction_aggregates_only_frequent_duplicates_before_shuffle(
    spark, warehouse, tmp_path, staged_plans, copies
):
    warehouse.append_trips(delivered(spark, tmp_path / "first", [make_trip()] * copies))
    warehouse.append_trips(
        delivered(spark, tmp_path / "second", [make_trip(extra=1.0)])
    )
    assert upkeep.compact(warehouse.trips) == {(202101,): 2}
    assert warehouse.trips.name in staged_plans[-1] and (
        "Aggregate" in staged_plans[-1]
    ) == (copies > 2)
    assert sorted(collect_tuples(warehouse.trips.read().groupBy("extra").count())) == [
        (0.0, copies),
        (1.0, 1),
    ]
    assert rows_per_file(warehouse.trips) == [copies + 1]

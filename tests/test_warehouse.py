import random
from collections import Counter
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabstand.analytics.places import store_with_zone_names
from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.plans.loads import load_month
from cabstand.schema import PICKUP, ZONE_FIELDS, ddl
from cabstand.session import create_local_df
from cabstand.sources.storage import StoragePath
from cabstand.sources.tables import read_table
from cabstand.warehouse import queries, upkeep
from cabstand.warehouse.catalog import (
    BY_PICKUP_AND_SOURCE_MONTH,
    DISTRICT_FEE_VERSION,
    open_warehouse,
    scratch_warehouse,
)
from cabstand.warehouse.inspection import clustering_report, table_health
from cabstand.warehouse.table import IncompleteChangeError, StoredTable
from cabstand.warehouse.upkeep import (
    compact,
    compact_trips,
    drop_pickup_month,
    merge_corrections,
)
from tests.support import (
    TABLE_COLUMNS,
    data_files,
    executed_plan,
    local_path,
    rows_per_file,
    settings,
    stored_counts,
    make_trip,
    make_trips_df,
    collect_tuples,
    write_month,
    write_table,
)

JANUARY = make_trip("2021-01-10")
FEBRUARY = make_trip("2021-02-10")
MARCH = make_trip("2021-03-10")
LATE_ARRIVING_JANUARY_TRIP = make_trip("2021-01-31", source_month=202102)


def store(warehouse, *trips, **columns):
    warehouse.append_trips(make_trips_df(warehouse.spark, trips, **columns))


def reopen_warehouse(warehouse, **options):
    """Open the same directory under a new database name to simulate a session with a fresh catalog."""
    return open_warehouse(
        warehouse.spark, str(warehouse.root), f"{warehouse.database}_x", **options
    )


def test_reopening_warehouse_recovers_rows_and_partition_layout(spark, tmp_path):
    warehouse = open_warehouse(
        spark,
        str(tmp_path / "the team's data"),
        "quoted",
        layout=BY_PICKUP_AND_SOURCE_MONTH,
    )
    store(warehouse, JANUARY, JANUARY, LATE_ARRIVING_JANUARY_TRIP)
    for reopened in (
        open_warehouse(spark, str(warehouse.root), "quoted"),
        reopen_warehouse(warehouse),
    ):
        assert reopened.trips.partition_by == BY_PICKUP_AND_SOURCE_MONTH
        assert stored_counts(reopened) == {(202101, 202101): 2, (202102, 202101): 1}


def test_rejects_existing_database_name_at_different_location(warehouse, tmp_path):
    with pytest.raises(ValueError, match="another name"):
        open_warehouse(warehouse.spark, str(tmp_path), warehouse.database)


def test_added_column_persists_without_rewriting_existing_files(warehouse):
    store(warehouse, JANUARY | {"district_fee": 9.0}, district_fee=pa.float64())
    old_files = data_files(warehouse.trips)
    for _ in range(2):
        open_warehouse(
            warehouse.spark,
            str(warehouse.root),
            warehouse.database,
            DISTRICT_FEE_VERSION,
        )
    store(
        warehouse,
        LATE_ARRIVING_JANUARY_TRIP | {"district_fee": 0.75},
        district_fee=pa.float64(),
    )
    assert old_files < data_files(warehouse.trips)

    reopened = reopen_warehouse(warehouse)
    compact(reopened.trips)
    assert set(
        collect_tuples(reopened.trips.read().select("source_month", "district_fee"))
    ) == {(202101, None), (202102, 0.75)}


def test_files_are_sorted_and_out_of_order_rows_are_reported(warehouse):
    store(
        warehouse,
        *(
            make_trip(f"2021-01-{day}", route=(zone, 1))
            for day in (20, 10)
            for zone in (3, 1, 2)
        ),
    )
    (file,) = local_path(warehouse.trips.location).rglob("*.parquet")
    arrow_table = pq.ParquetFile(file).read()
    assert arrow_table == arrow_table.sort_by(
        [("pulocationid", "ascending"), (PICKUP, "ascending")]
    )
    assert collect_tuples(clustering_report(warehouse)) == [
        (202101, 6, 3, datetime(2021, 1, 10), datetime(2021, 1, 20), 0, 1)
    ]

    pq.write_table(arrow_table.take([5, 4, 3]), file.with_name("reversed.parquet"))
    assert collect_tuples(
        clustering_report(reopen_warehouse(warehouse)).select(
            "out_of_order", "file_count"
        )
    ) == [(2, 2)]


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_rows_out_of_order_are_counted_across_batch_boundaries(warehouse, batch_rows):
    randrange = random.Random(5).randrange
    store(
        warehouse,
        *(
            make_trip(datetime(2021, 1, randrange(1, 4)), route=(randrange(2), 1))
            for _ in range(60)
        ),
    )
    (file,) = local_path(warehouse.trips.location).rglob("*.parquet")
    unsorted_table = (
        pq.ParquetFile(file).read().take([randrange(60) for _ in range(60)])
    )
    pq.write_table(unsorted_table, file.with_name("mixed.parquet"), row_group_size=25)
    sort_keys = list(
        zip(
            unsorted_table["pulocationid"].to_pylist(),
            unsorted_table[PICKUP].to_pylist(),
            strict=True,
        )
    )

    with settings(
        warehouse.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = collect_tuples(
            clustering_report(reopen_warehouse(warehouse)).select(
                "row_count", "out_of_order"
            )
        )
    assert actual == [
        (120, sum(current < previous for previous, current in pairwise(sort_keys)))
    ]


def test_duplicate_trips_are_split_across_tasks(any_warehouse, tmp_path):
    source_dir = write_table(
        tmp_path, "trips_raw", [JANUARY] * 100_000 + [FEBRUARY] * 3
    )
    any_warehouse.append_trips(read_table(any_warehouse.spark, source_dir, "trips_raw"))
    files = local_path(any_warehouse.trips.location).rglob("*.parquet")
    row_counts = sorted(pq.read_metadata(file).num_rows for file in files)
    assert (
        row_counts[0] == 3
        and sum(row_counts[1:]) == 100_000
        and max(row_counts) < 30_000
    )


def test_duplicate_trips_are_split_across_tasks_after_joins_and_unions(
    warehouse, tmp_path
):
    spark = warehouse.spark
    duplicates = [JANUARY | {"revision": 1}] * 100_000
    load_month(
        warehouse, write_month(tmp_path, 202101, duplicates), datetime(2021, 1, 1)
    )
    assert max(rows_per_file(warehouse.trips)) < 30_000

    trips_df = read_table(
        spark,
        write_table(
            tmp_path, "again", duplicates, TABLE_COLUMNS | {"revision": pa.int32()}
        ),
        "again",
    )
    merge_corrections(warehouse, trips_df)
    enriched_table = store_with_zone_names(
        warehouse, trips_df, create_local_df(spark, [(1, "", "", "")], ddl(ZONE_FIELDS))
    )
    for row_counts in map(rows_per_file, (warehouse.trips, enriched_table)):
        assert sum(row_counts) == 100_000 and max(row_counts) < 30_000


def test_file_zone_ranges_within_month_overlap_only_at_boundaries(warehouse, tmp_path):
    def get_zone_bounds():
        files = local_path(warehouse.trips.location).rglob("*.parquet")
        zones_per_file = [
            pq.ParquetFile(file).read()["pulocationid"].to_pylist() for file in files
        ]
        return [
            bound
            for bounds in sorted(
                (min(zone_ids), max(zone_ids)) for zone_ids in zones_per_file
            )
            for bound in bounds
        ]

    source_dir = write_table(
        tmp_path, "trips_raw", [make_trip(route=(zone, 1)) for zone in range(200)] * 300
    )
    warehouse.append_trips(read_table(warehouse.spark, source_dir, "trips_raw"))
    assert len(get_zone_bounds()) > 4 and get_zone_bounds() == sorted(get_zone_bounds())

    warehouse.append_trips(read_table(warehouse.spark, source_dir, "trips_raw"))
    compact(
        warehouse.trips,
        target_bytes=sum(row.length for row in warehouse.trips.data_files().collect())
        // 2
        + 1,
    )
    assert len(get_zone_bounds()) == 4 and get_zone_bounds() == sorted(
        get_zone_bounds()
    )


def test_out_of_month_trips_are_written_to_one_file_per_partition(
    any_warehouse, tmp_path
):
    trips = (
        [JANUARY] * 20
        + [LATE_ARRIVING_JANUARY_TRIP, make_trip(None, source_month=202102)]
        + [FEBRUARY] * 20
    )
    any_warehouse.append_trips(
        read_table(
            any_warehouse.spark, write_table(tmp_path, "trips_raw", trips), "trips_raw"
        )
    )
    expected = {
        (202101, 202101): 20,
        (202102, 202101): 1,
        (202102, 197001): 1,
        (202102, 202102): 20,
    }
    files = data_files(any_warehouse.trips)
    assert (stored_counts(any_warehouse), len(files)) == (
        expected,
        len(any_warehouse.trips.partitions()),
    )


def test_clustered_write_preserves_row_count(spark, awkward_dir):
    report = queries.write_clustered_trips(spark, awkward_dir).collect()
    assert (
        sum(row.row_count for row in report)
        == pq.read_metadata(f"{awkward_dir}/trips_raw.parquet").num_rows
    )
    assert all(row.out_of_order == 0 and row.file_count >= 1 for row in report)


def test_period_scan_prunes_partitions(any_warehouse):
    store(
        any_warehouse,
        JANUARY,
        LATE_ARRIVING_JANUARY_TRIP,
        FEBRUARY,
        make_trip("2021-03-01"),
    )
    for file in local_path(any_warehouse.trips.location).glob(
        "pickup_month=202103/**/*.parquet"
    ):
        # Deliberately corrupt the file so the scan fails if this partition is read.
        file.write_text("damaged")
    trips_df = any_warehouse.scan_trips(
        Period(datetime(2021, 1, 31), datetime(2021, 3, 1))
    )
    assert sorted(row[PICKUP] for row in trips_df.collect()) == [
        datetime(2021, 1, 31),
        datetime(2021, 2, 10),
    ]
    assert f"GreaterThanOrEqual({PICKUP}" in executed_plan(trips_df)


def test_dropping_month_removes_only_its_files(any_warehouse):
    store(
        any_warehouse,
        JANUARY,
        LATE_ARRIVING_JANUARY_TRIP,
        FEBRUARY | {"source_month": 202101},
    )
    other_month_files = {
        file
        for file in data_files(any_warehouse.trips)
        if "pickup_month=202101" not in file
    }
    for month in (202101, 202101, 199901):
        drop_pickup_month(any_warehouse, month)
    assert data_files(any_warehouse.trips) == other_month_files
    assert (
        stored_counts(any_warehouse)
        == stored_counts(reopen_warehouse(any_warehouse))
        == {(202101, 202102): 1}
    )
    assert len(any_warehouse.trips.partitions()) == 1


@pytest.mark.parametrize("few_corrections", [True, False])
def test_merge_replaces_all_rows_for_key_and_is_idempotent(
    any_warehouse, monkeypatch, few_corrections
):
    monkeypatch.setattr(upkeep, "is_small", lambda keys: few_corrections)
    store(any_warehouse, JANUARY, JANUARY, LATE_ARRIVING_JANUARY_TRIP, FEBRUARY)
    february_files = {
        file
        for file in data_files(any_warehouse.trips)
        if "pickup_month=202102" in file
    }
    corrections = [
        JANUARY | {"revision": 2, "total_amount": 1.0},
        JANUARY | {"revision": 1, "total_amount": 2.0, "source_month": 202103},
        *[MARCH | {"revision": 1}] * 2,
    ]
    corrections_df = make_trips_df(
        any_warehouse.spark, corrections, revision=pa.int32()
    )
    assert sorted(collect_tuples(merge_corrections(any_warehouse, corrections_df))) == [
        (202101, 1, 0),
        (202103, 0, 2),
    ]
    assert sorted(collect_tuples(merge_corrections(any_warehouse, corrections_df))) == [
        (202101, 1, 0),
        (202103, 2, 0),
    ]
    expected = {
        (202103, 202101): 1,
        (202102, 202101): 1,
        (202102, 202102): 1,
        (202103, 202103): 2,
    }
    assert stored_counts(any_warehouse) == expected
    assert february_files < data_files(any_warehouse.trips)


def test_compaction_merges_only_fragmented_months(warehouse):
    store(warehouse, JANUARY | {"pulocationid": 9}, MARCH)
    store(warehouse, LATE_ARRIVING_JANUARY_TRIP, LATE_ARRIVING_JANUARY_TRIP)
    rows_before = Counter(collect_tuples(warehouse.trips.read()))
    files_before = data_files(warehouse.trips)
    assert sorted(collect_tuples(compact_trips(warehouse))) == [
        (202101, 3, 30.0, 2, 1),
        (202103, 1, 10.0, 1, 1),
    ]
    assert Counter(collect_tuples(warehouse.trips.read())) == rows_before
    assert [
        file.split("/")[0] for file in files_before & data_files(warehouse.trips)
    ] == ["pickup_month=202103"]
    assert {row.out_of_order for row in clustering_report(warehouse).collect()} == {0}


def test_compaction_balances_files_for_large_single_zone_month(warehouse):
    single_zone_df = warehouse.as_stored(
        make_trips_df(
            warehouse.spark, [JANUARY | {"extra": extra} for extra in range(3000)]
        )
    )
    warehouse.trips.append(single_zone_df.repartition(8), rebalance=False)
    total_bytes = sum(row.length for row in warehouse.trips.data_files().collect())
    compact(warehouse.trips, target_bytes=total_bytes // 2 - 1)
    row_counts = rows_per_file(warehouse.trips)
    assert sum(row_counts) == 3000 and len(row_counts) == 3 and min(row_counts) > 850

    # Adding two tiny files to three full-size ones does not double the file count, but they are still compacted.
    max_file_bytes = max(row.length for row in warehouse.trips.data_files().collect())
    for _ in range(2):
        store(warehouse, LATE_ARRIVING_JANUARY_TRIP)
    compact(warehouse.trips, target_bytes=int(1.9 * max_file_bytes))
    assert (
        sum(rows_per_file(warehouse.trips)) == 3002
        and min(rows_per_file(warehouse.trips)) > 850
    )


@pytest.mark.parametrize("few_copies", [True, False])
def test_removes_duplicates_without_rewriting_other_months(
    any_warehouse, monkeypatch, few_copies
):
    monkeypatch.setattr(upkeep, "is_small", lambda keys: few_copies)
    # These two rows differ only in which column is null, so their hashes collide.
    colliding_trips = [
        MARCH | {"congestion_surcharge": None},
        MARCH | {"airport_fee": None},
    ]
    store(
        any_warehouse,
        JANUARY,
        JANUARY | {"source_month": 202102},
        LATE_ARRIVING_JANUARY_TRIP,
        FEBRUARY,
        FEBRUARY,
        *colliding_trips,
    )
    march_files = {
        file
        for file in data_files(any_warehouse.trips)
        if "pickup_month=202103" in file
    }
    assert upkeep.deduplicate_trips(any_warehouse) == {202101: 1, 202102: 1}
    expected = {
        (202101, 202101): 1,
        (202102, 202101): 1,
        (202102, 202102): 1,
        (202103, 202103): 2,
    }
    assert stored_counts(any_warehouse) == expected and march_files < data_files(
        any_warehouse.trips
    )


def test_failed_publish_keeps_previous_result_readable(warehouse):
    warehouse.publish({"result": warehouse.spark.range(2)})
    with pytest.raises(Exception, match="task failed"):
        warehouse.publish(
            {
                "result": warehouse.spark.range(2).selectExpr(
                    "bigint(raise_error('task failed')) AS id"
                )
            }
        )
    assert sorted(collect_tuples(reopen_warehouse(warehouse).published("result"))) == [
        (0,),
        (1,),
    ]
    assert collect_tuples(
        warehouse.publish({"result": warehouse.spark.sql("SELECT 'new' AS other")})[
            "result"
        ]
    ) == [("new",)]


def test_failed_write_or_validation_rolls_back(warehouse):
    store(warehouse, JANUARY)
    trips_table = warehouse.trips
    files_before = data_files(warehouse.trips)

    with pytest.raises(
        ValueError, match="refused 1 row"
    ), trips_table.change() as transaction:
        transaction.drop(trips_table.partitions())
        transaction.add(trips_table.read())
        raise ValueError(f"refused {transaction.staged().count()} row")
    with pytest.raises(Exception, match="task failed"):
        trips_table.replace_all(
            trips_table.read().withColumn("extra", F.raise_error("task failed"))
        )
    with pytest.raises(Exception, match="needs a pickup_month"):
        trips_table.append(trips_table.read().withColumn("pickup_month", F.lit(None)))
    assert (
        data_files(trips_table) == files_before
        and (trips_table.work / "staged").names() == []
    )


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (StoragePath, "write_text", 1),
        (StoredTable, "_empty", 1),
        (StoredTable, "_empty", 2),
        (StoragePath, "write_text", 2),
        (StoragePath, "move_into", 1),
        (StoredTable, "_drop", 1),
        (StoredTable, "_register", 1),
    ],
)
def test_interrupted_commit_is_completed_by_next_transaction(
    spark, monkeypatch, owner, step, call
):
    warehouse = scratch_warehouse(spark)
    store(
        warehouse,
        JANUARY,
        LATE_ARRIVING_JANUARY_TRIP,
        FEBRUARY,
        MARCH,
        make_trip("2020-12-01", source_month=202102),
    )
    corrected_df = make_trips_df(
        spark, [FEBRUARY, FEBRUARY, MARCH | {"source_month": 202102}]
    )
    original_method, calls = getattr(owner, step), []

    def interrupt_after_step(*args, **kwargs):
        original_method(*args, **kwargs)
        calls.append(step)
        if len(calls) == call:
            raise InterruptedError

    monkeypatch.setattr(owner, step, interrupt_after_step)
    with pytest.raises(InterruptedError):
        warehouse.replace_trips(corrected_df, [202102])

    reopened = reopen_warehouse(warehouse)
    with pytest.raises(IncompleteChangeError):
        reopened.scan_trips(REPORT_PERIOD)
    store(reopened, MARCH)
    assert not reopened.trips.recover()
    assert stored_counts(reopened) == {
        (202101, 202101): 1,
        (202102, 202102): 2,
        (202102, 202103): 1,
        (202103, 202103): 2,
    }


def test_task_retries_after_partial_write_do_not_lose_or_duplicate_rows(warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    numbers_table = warehouse.table_for("numbers", "id bigint")
    numbers_table.append(
        warehouse.spark.range(50_000).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert collect_tuples(
        numbers_table.read().selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(50_000, 50_000)]


def test_append_is_applied_once_per_idempotency_key(warehouse):
    for idempotency_key in ("first", "first", "second"):
        warehouse.trips.append(
            warehouse.as_stored(make_trips_df(warehouse.spark, [JANUARY])),
            once=idempotency_key,
        )
    assert stored_counts(warehouse) == {(202101, 202101): 2}


def test_table_health_matches_files_on_disk(warehouse):
    store(warehouse, JANUARY, LATE_ARRIVING_JANUARY_TRIP, FEBRUARY)
    for zone in (1, 2):
        warehouse.zones.replace_all(
            create_local_df(warehouse.spark, [(zone, "", "", "")], ddl(ZONE_FIELDS))
        )
    health = {row.table_name: row for row in table_health(warehouse).collect()}
    for name, table, row_count in [
        ("trips", warehouse.trips, 3),
        ("taxi_zones", warehouse.zones, 1),
    ]:
        file_sizes = [
            file.stat().st_size
            for file in local_path(table.location).rglob("*.parquet")
        ]
        metrics = health[name]
        assert (metrics.total_rows, metrics.active_parts, metrics.total_bytes) == (
            row_count,
            len(file_sizes),
            sum(file_sizes),
        )
    assert (health["trips"].pickup_months, health["trips"].largest_month_rows) == (2, 2)


def test_storage_footprint_includes_both_tables(spark, awkward_dir):
    report = queries.storage_footprint(spark, awkward_dir).collect()
    assert {row.table_name for row in report} == {"trips", "taxi_zones"}
    assert all(
        row.total_disk_size == f"{row.total_bytes / 1024:.2f} KiB" and row.total_rows
        for row in report
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, tmp_path):
    source_dir = write_table(
        tmp_path, "trips_raw", [JANUARY] * 3000 + [make_trip(route=(2, 2))] * 3000
    )
    shards = queries.rebalance_shards(spark, source_dir, shards=3).collect()
    assert sorted(row.shard for row in shards) == [1, 2, 3]
    assert (
        sum(row.rows_on_shard for row in shards),
        sum(row.hot_zone_rows for row in shards),
    ) == (6000, 3000)
    assert all(
        abs(row.rows_on_shard - 2000) < 200 and abs(row.hot_zone_rows - 1000) < 150
        for row in shards
    )


def test_empty_shard_is_reported(spark, tmp_path):
    shards_df = queries.rebalance_shards(
        spark, write_table(tmp_path, "trips_raw", [JANUARY])
    )
    assert sorted(collect_tuples(shards_df.drop("shard"))) == [(0, 0), (1, 1)]

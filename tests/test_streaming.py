"""Tests for streaming jobs with late data, restarts and replayed batches."""

import os
import time
from datetime import date, datetime

import pyarrow as pa
import pytest

from cabstand.schema import TRIP_FIELDS, ddl
from cabstand.session import create_local_df
from cabstand.sources.monthly_files import file_name, stream_files
from cabstand.sources.tables import stream_table, conform_period_trips
from cabstand.streaming import ingest, live_reports
from tests.support import (
    FILE_COLUMNS,
    NAN,
    local_path,
    stored_counts,
    make_trip,
    collect_tuples,
    write_month,
    write_table,
)


def backdate_file(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes files, runs a job to completion, then deletes its last commit and replays that batch.

    Each file is backdated a month further than the previous one to simulate files moved in from an archive.
    """

    def run(warehouse, job, files, revision=0):
        for month, trips in files.items():
            write_month(tmp_path, month, trips, revision)
            backdate_file(
                tmp_path / file_name(month, revision),
                days=30 * len(os.listdir(tmp_path)),
            )
        stream = stream_files(warehouse.spark, str(tmp_path), ddl(TRIP_FIELDS))
        job(stream).awaitTermination()

        (commits_dir,) = local_path(warehouse.root).glob("_streams/*/commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
        )
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()
        restarted_query = job(stream)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress][
            :1
        ] == [last_batch_id]

    return run


def test_rows_are_ingested_exactly_once(any_warehouse, deliver):
    def job(stream):
        return ingest.ingest(any_warehouse, stream)

    deliver(any_warehouse, job, {202101: [make_trip(), make_trip(), make_trip(None)]})
    deliver(any_warehouse, job, {202102: [make_trip(), make_trip("2021-02-01")]})
    expected = {
        (202101, 202101): 2,
        (202101, 197001): 1,
        (202102, 202101): 1,
        (202102, 202102): 1,
    }
    assert stored_counts(any_warehouse) == expected


def test_batches_from_new_checkpoint_are_not_treated_as_replays(warehouse, tmp_path):
    for month in (202101, 202102):
        source = write_month(tmp_path / str(month), month, [make_trip()])
        ingest.ingest(
            warehouse, stream_files(warehouse.spark, source, ddl(TRIP_FIELDS))
        ).awaitTermination()
        local_path(warehouse.root / "_streams").rename(
            local_path(warehouse.root / f"_streams-of-{month}")
        )
    assert stored_counts(warehouse) == {(202101, 202101): 1, (202102, 202101): 1}


def test_multi_file_table_streams_in_bounded_batches(warehouse, tmp_path):
    for part in ("part-0", "part-1"):
        write_table(tmp_path / "trips_raw.parquet", part, [make_trip()])
    query = ingest.ingest(
        warehouse,
        stream_table(warehouse.spark, str(tmp_path), "trips_raw", batch_bytes=1),
    )
    query.awaitTermination()
    assert (len(query.recentProgress), stored_counts(warehouse)) == (
        2,
        {(202101, 202101): 2},
    )


def test_stream_ingests_new_file_with_old_modification_time(warehouse, tmp_path):
    for days in (0, 30):
        write_table(tmp_path / "trips_raw.parquet", f"part-{days}", [make_trip()])
        backdate_file(tmp_path / f"trips_raw.parquet/part-{days}.parquet", days)
        ingest.ingest(
            warehouse, stream_table(warehouse.spark, str(tmp_path), "trips_raw")
        ).awaitTermination()
    assert stored_counts(warehouse) == {(202101, 202101): 2}


def test_watch_folder_handles_empty_directory_and_mixed_schemas(warehouse, tmp_path):
    landing_dir = tmp_path / "the inbox"
    landing_dir.mkdir()
    ingest.watch_folder(warehouse, str(landing_dir)).awaitTermination()
    write_month(
        landing_dir,
        202101,
        [make_trip(passenger_count=2)],
        columns=FILE_COLUMNS | {"passenger_count": pa.int32()},
    )
    for part in ("part-0", "part-1"):
        write_table(
            landing_dir / file_name(202102),
            part,
            [{"Airport_fee": 1.5}],
            {"Airport_fee": pa.float64()},
        )
    ingest.watch_folder(warehouse, str(landing_dir)).awaitTermination()
    stored_df = warehouse.trips.read().select(
        "source_month", "passenger_count", "airport_fee"
    )
    assert sorted(collect_tuples(stored_df)) == [
        (202101, 2.0, 0.0),
        (202102, None, 1.5),
        (202102, None, 1.5),
    ]


def test_deduplicates_across_restarts(warehouse, deliver):
    def job(stream):
        return ingest.start_deduplication_stream(warehouse, stream)

    malformed_trip = make_trip(None, total=NAN)
    deliver(warehouse, job, {202101: [make_trip(), make_trip(), malformed_trip]})
    deliver(
        warehouse,
        job,
        {202301: [make_trip(), malformed_trip, make_trip("2021-01-15 12:00:00.5")]},
    )
    assert sorted(
        row.pickup_month for row in warehouse.read("unique_trips").collect()
    ) == [197001, 202101, 202101]


def test_keeps_latest_revision_regardless_of_arrival_order(
    any_warehouse, deliver, tmp_path
):
    def job(_):
        return ingest.watch_folder(any_warehouse, str(tmp_path))

    deliver(
        any_warehouse,
        job,
        {202101: [make_trip(), make_trip("2020-12-01")], 202102: [make_trip()]},
    )
    deliver(any_warehouse, job, {202101: [make_trip()] * 3}, revision=2)
    deliver(any_warehouse, job, {202101: [make_trip()] * 9}, revision=1)
    assert stored_counts(any_warehouse) == {(202101, 202101): 3, (202102, 202101): 1}


@pytest.mark.parametrize("first_wave", [1, 3])
def test_late_row_cutoff_ignores_outlier_timestamps_and_batch_boundaries(
    warehouse, deliver, first_wave
):
    files = [
        (
            202101,
            [
                make_trip("2021-01-28 23:00"),
                make_trip("2084-01-01"),
                make_trip("2003-01-01"),
            ],
        ),
        (
            202102,
            [
                make_trip("2021-01-20 23:59:59"),
                make_trip("2021-01-21"),
                make_trip(None),
            ],
        ),
        (202103, [make_trip("2021-01-25"), make_trip("2021-03-09")]),
        (202104, [make_trip("2021-03-01")]),
    ]
    for file_batch in (files[:first_wave], files[first_wave:]):
        deliver(warehouse, ingest.LateRowMonitor(warehouse).start, dict(file_batch))
    assert sorted(collect_tuples(ingest.LateRowMonitor(warehouse).summary())) == [
        (202101, None, 3, 0, 0),
        (202102, date(2021, 1, 21), 1, 1, 1),
        (202103, date(2021, 1, 21), 2, 0, 0),
        (202104, date(2021, 3, 2), 0, 1, 0),
    ]


def test_late_rows_update_daily_revenue_without_rewriting_other_year_partitions(
    warehouse, deliver
):
    def job(stream):
        return live_reports.track_daily_revenue(warehouse, conform_period_trips(stream))

    deliver(
        warehouse,
        job,
        {
            202101: [
                make_trip("2020-12-31"),
                make_trip("2021-01-01", total=0.1),
                make_trip("2021-01-02"),
            ]
        },
    )
    files = set(warehouse.read("live_daily_revenue").inputFiles())
    deliver(
        warehouse, job, {202301: [make_trip("2021-01-01", total=0.2, tip_amount=0.05)]}
    )
    daily_revenue_df = warehouse.read("live_daily_revenue")
    assert sorted(collect_tuples(daily_revenue_df.drop("year"))) == [
        (date(2020, 12, 31), 1, 10.0, 0.0),
        (date(2021, 1, 1), 2, 0.3, 0.05),
        (date(2021, 1, 2), 1, 10.0, 0.0),
    ]
    assert [
        "year=2020" in file for file in files & set(daily_revenue_df.inputFiles())
    ] == [True]


def test_top_routes_update_with_each_batch(warehouse, deliver):
    zones_df = create_local_df(
        warehouse.spark,
        [(1, "Mill"), (3, "Quay"), (3, "Quay")],
        "locationid bigint, zone_name string",
    )

    def job(stream):
        return live_reports.track_top_routes(
            warehouse, conform_period_trips(stream), zones_df, places=1
        )

    deliver(
        warehouse, job, {202101: [make_trip(), make_trip(), make_trip(route=(3, 4))]}
    )
    assert collect_tuples(warehouse.read("live_top_routes")) == [
        (1, 1, 2, "Mill", "", 2, 10.0)
    ]
    deliver(warehouse, job, {202102: [make_trip(route=(3, 4), total=40.0)] * 2})
    assert collect_tuples(warehouse.read("live_top_routes")) == [
        (1, 3, 4, "Quay", "", 3, 30.0)
    ]


def test_sliding_windows_aggregate_across_batches(warehouse, deliver):
    def job(stream):
        return live_reports.track_zone_demand(warehouse, conform_period_trips(stream))

    deliver(warehouse, job, {202102: [make_trip("2021-02-01 00:00", total=0.1)]})
    deliver(warehouse, job, {202103: [make_trip("2021-01-31 23:59:59", total=0.2)]})
    assert sorted(collect_tuples(warehouse.read("live_zone_demand").drop("month"))) == [
        (datetime(2021, 1, 31, 23, 0), 1, 1, 0.2),
        (datetime(2021, 1, 31, 23, 30), 1, 2, 0.3),
        (datetime(2021, 2, 1, 0, 0), 1, 1, 0.1),
    ]


def test_late_row_merges_sessions_across_month_boundary(warehouse, deliver):
    def job(stream):
        return live_reports.track_zone_sessions(warehouse, conform_period_trips(stream))

    deliver(
        warehouse,
        job,
        {
            202101: [
                make_trip("2021-01-31 23:40"),
                make_trip("2021-02-01 00:10"),
                make_trip("2021-02-01 00:25:01"),
            ]
        },
    )
    assert live_reports.busy_spells(warehouse).count() == 3
    deliver(warehouse, job, {202105: [make_trip("2021-01-31 23:55:00.9")]})
    assert sorted(collect_tuples(live_reports.busy_spells(warehouse))) == [
        (1, datetime(2021, 1, 31, 23, 40), datetime(2021, 2, 1, 0, 10), 3),
        (1, datetime(2021, 2, 1, 0, 25, 1), datetime(2021, 2, 1, 0, 25, 1), 1),
    ]

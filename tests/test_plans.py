import json
from datetime import date, datetime

import pyarrow as pa
import pytest

from cabstand.audits.files import assess_reload_risk
from cabstand.plans import loads
from cabstand.plans.application import run_pipeline
from cabstand.plans.attempts import RUN_LOG_COLUMNS, RetryPolicy, month_history, run_log
from cabstand.plans.declared import migrate_and_load_tables
from cabstand.plans.resume import MonthOutcome, resume
from cabstand.plans.zones import ZoneReport, refresh_zones
from cabstand.scratch import scratch_path
from cabstand.session import create_local_df
from cabstand.sources.monthly_files import (
    UnreadableFileError,
    list_latest_files,
    file_name,
)
from cabstand.sources.zone_lookup import LOOKUP_FILE_NAME
from cabstand.warehouse.catalog import (
    DISTRICT_FEE_VERSION,
    open_warehouse,
    scratch_warehouse,
)
from cabstand.warehouse.table import StoredTable
from cabstand.warehouse.upkeep import drop_pickup_month
from tests.support import (
    FILE_COLUMNS,
    data_files,
    stored_counts,
    make_trip,
    make_trips_df,
    collect_tuples,
    write_month,
    write_table,
)

JANUARY, FEBRUARY, MARCH, APRIL = (
    make_trip(f"2021-0{month}-10") for month in (1, 2, 3, 4)
)


@pytest.fixture
def source(tmp_path):
    """Write source files for January, February and April.

    January has one out-of-month row (early). February has two (late and early) and a different schema.
    A subfolder holds a duplicate of January, which loads must ignore.
    """
    write_month(tmp_path / "backup", 202101, [JANUARY, JANUARY, FEBRUARY])
    write_month(tmp_path, 202101, [JANUARY, JANUARY, FEBRUARY])
    write_month(
        tmp_path,
        202102,
        [FEBRUARY, JANUARY, MARCH],
        columns=FILE_COLUMNS | {"passenger_count": pa.int64()},
    )
    return write_month(tmp_path, 202104, [APRIL])


def reload(warehouse, source, *months):
    return loads.reload_files(
        warehouse, list_latest_files(warehouse.spark, source, months)
    )


def test_catch_up_matches_sequential_monthly_loads(any_warehouse, source):
    report = loads.catch_up(any_warehouse, source, 202101, 202104)
    assert (report.rows, report.missing) == (
        {202101: 3, 202102: 1, 202104: 1},
        [202103],
    )

    sequential_warehouse = scratch_warehouse(any_warehouse.spark)
    assert [
        loads.load_month(sequential_warehouse, source, datetime(2021, month, 3, 5))
        for month in (1, 2, 4)
    ] == [2, 1, 1]
    assert stored_counts(any_warehouse) == stored_counts(sequential_warehouse)
    assert (202101, 202102) not in stored_counts(sequential_warehouse)


def test_monthly_load_rerun_matches_reload_risk_audit(warehouse, source):
    reload(warehouse, source, 202101, 202102)
    assert sorted(collect_tuples(assess_reload_risk(warehouse.trips.read()))) == [
        (202101, 1, 1, 0.0),
        (202102, 1, 2, 10.0),
    ]
    loads.load_month(warehouse, source, date(2021, 2, 1))
    expected = {
        (202101, 202101): 2,
        (202102, 202101): 2,
        (202102, 202102): 1,
        (202102, 202103): 2,
    }
    assert stored_counts(warehouse) == expected


def test_missing_or_corrupt_file_fails_load_without_modifying_table(
    warehouse, source, tmp_path
):
    loads.catch_up(warehouse, source, 202101, 202102)
    files = data_files(warehouse.trips)
    with pytest.raises(FileNotFoundError, match="2021-03"):
        loads.load_month(warehouse, source, date(2021, 3, 1))

    # Deliberately corrupt the file: first only the data pages, then the footer too.
    january_file = tmp_path / file_name(202101)
    january_file.write_bytes(b"PAR1" + b"\xff" * 400 + january_file.read_bytes()[404:])
    with pytest.raises(Exception, match="2021-01"):
        loads.load_month(warehouse, source, date(2021, 1, 1))
    january_file.write_bytes(b"PAR1")
    with pytest.raises(UnreadableFileError):
        reload(warehouse, source, 202101, 202102)
    assert data_files(warehouse.trips) == files


def test_revised_file_replaces_only_its_own_rows(any_warehouse, source):
    assert reload(any_warehouse, source, 202101, 202102).rows == {202101: 3, 202102: 3}
    write_month(source, 202102, [FEBRUARY, FEBRUARY], revision=1)
    for _ in range(2):
        reload(any_warehouse, source, 202102)
        assert stored_counts(any_warehouse) == {
            (202101, 202101): 2,
            (202101, 202102): 1,
            (202102, 202102): 2,
        }

    write_month(source, 202102, [], revision=2)
    assert reload(any_warehouse, source, 202102).rows == {202102: 0}
    assert stored_counts(any_warehouse) == {(202101, 202101): 2, (202101, 202102): 1}


def test_row_count_mismatch_aborts_load_before_publish(warehouse, source, monkeypatch):
    original_writer = StoredTable.file_writer
    monkeypatch.setattr(
        StoredTable,
        "file_writer",
        lambda table, df: original_writer(table, df.distinct()),
    )
    with pytest.raises(loads.RowCountError, match="202101"):
        reload(warehouse, source, 202101, 202102)
    with pytest.raises(loads.RowCountError, match="202101"):
        loads.backfill(warehouse, source, 202101, 202102)
    assert stored_counts(warehouse) == {}


def test_incremental_load_reads_only_new_months(any_warehouse, source, tmp_path):
    reload(any_warehouse, source, 202101)
    # Deliberately corrupt, so the load fails if it opens this file.
    (tmp_path / file_name(202101, 1)).write_text("damaged")
    assert loads.load_new_months(any_warehouse, source) == loads.LoadReport(
        {202102: 3, 202104: 1}, skipped=[202101]
    )
    files = data_files(any_warehouse.trips)
    assert loads.load_new_months(any_warehouse, source) == loads.LoadReport(
        {}, skipped=[202101, 202102, 202104]
    )
    assert data_files(any_warehouse.trips) == files


def test_sync_reloads_only_modified_files_and_incomplete_months(any_warehouse, source):
    assert loads.sync_files(any_warehouse, source) == loads.LoadReport(
        {202101: 3, 202102: 3, 202104: 1}
    )
    counts = stored_counts(any_warehouse)
    files = data_files(any_warehouse.trips)
    assert loads.sync_files(any_warehouse, source) == loads.LoadReport(
        {}, skipped=[202101, 202102, 202104]
    )
    assert data_files(any_warehouse.trips) == files

    drop_pickup_month(any_warehouse, 202103)
    write_month(source, 202104, [APRIL | {"total_amount": 11.0}])
    assert loads.sync_files(any_warehouse, source) == loads.LoadReport(
        {202102: 3, 202104: 1}, skipped=[202101]
    )
    assert stored_counts(any_warehouse) == counts
    assert collect_tuples(
        any_warehouse.trips.read()
        .filter("source_month = 202104")
        .select("total_amount")
    ) == [(11.0,)]


def test_backfill_preserves_out_of_month_rows_from_files_outside_range(
    warehouse, source
):
    for start_month, end_month in [
        (201901, 201902),
        (202101, 202101),
        (202102, 202102),
        (202101, 202101),
    ]:
        loads.backfill(warehouse, source, start_month, end_month)
    out_of_month_df = warehouse.read(loads.OUT_OF_MONTH_TABLE).select(
        "source_month", "pickup_month"
    )
    assert sorted(collect_tuples(out_of_month_df)) == [
        (202101, 202102),
        (202102, 202101),
        (202102, 202103),
    ]


def test_backfill_quarantines_out_of_month_rows_and_is_idempotent(
    any_warehouse, source
):
    write_month(source, 202105, [make_trip(None)])
    for _ in range(2):
        report = loads.backfill(any_warehouse, source, 202102, 202106)
    assert report.missing == [202103, 202106]
    assert stored_counts(any_warehouse) == {(202102, 202102): 1, (202104, 202104): 1}
    summary = sorted(collect_tuples(loads.backfill_summary(any_warehouse, report)))
    assert summary == [
        (202102, 3, 1, 2, 10.0),
        (202104, 1, 1, 0, 10.0),
        (202105, 1, 0, 1, 0.0),
    ]


def test_resume_reloads_unfinished_months_once(warehouse, source):
    warehouse.append_trips(make_trips_df(warehouse.spark, [JANUARY, FEBRUARY]))
    future_time = datetime(2999, 1, 1)
    attempts = [
        (1, datetime(2021, 1, 3), "scheduled", 1, future_time, future_time, "success"),
        (2, datetime(2021, 2, 3), "scheduled", 1, future_time, None, None),
    ]
    run_log(warehouse).append(
        create_local_df(warehouse.spark, attempts, RUN_LOG_COLUMNS)
    )

    outcomes = [
        MonthOutcome(202101, 1, "kept"),
        MonthOutcome(202102, 1, "redone"),
        MonthOutcome(202104, 0, "loaded"),
    ]
    assert resume(warehouse, source) == outcomes
    assert sum(stored_counts(warehouse).values()) == 5
    files = data_files(warehouse.trips)
    assert {outcome.action for outcome in resume(warehouse, source)} == {"kept"}
    assert data_files(warehouse.trips) == files


def test_catch_up_isolates_failure_and_resume_reloads_only_failed_month(
    warehouse, source, tmp_path
):
    february_file = tmp_path / file_name(202102)
    original_bytes = february_file.read_bytes()
    # Deliberately corrupt the data pages. The footer stays valid, so the error only surfaces during the load.
    february_file.write_bytes(b"PAR1" + b"\xff" * 400 + original_bytes[404:])
    report = loads.catch_up(warehouse, source, 202101, 202104, RetryPolicy(1))
    assert (report.rows, report.missing, list(report.failed)) == (
        {202101: 2, 202104: 1},
        [202103],
        [202102],
    )
    history = month_history(warehouse)
    assert (history[202102][1:], history[202104][1:]) == ((2, "failed"), (1, "success"))

    february_file.write_bytes(original_bytes)
    assert [outcome.action for outcome in resume(warehouse, source)] == [
        "kept",
        "redone",
        "kept",
    ]
    assert sum(stored_counts(warehouse).values()) == 7


def test_resume_after_successful_catch_up_is_noop(warehouse, source):
    loads.catch_up(warehouse, source, 202101, 202102)
    loads.load_new_months(warehouse, source)
    files = data_files(warehouse.trips)
    assert {outcome.action for outcome in resume(warehouse, source)} == {"kept"}
    assert data_files(warehouse.trips) == files


def test_out_of_month_table_supports_schema_evolution(warehouse, source):
    loads.backfill(warehouse, source, 202101, 202101)
    warehouse = open_warehouse(
        warehouse.spark, str(warehouse.root), warehouse.database, DISTRICT_FEE_VERSION
    )
    write_month(
        source,
        202105,
        [APRIL | {"district_fee": 0.75}],
        columns=FILE_COLUMNS | {"district_fee": pa.float64()},
    )
    loads.backfill(warehouse, source, 202105, 202105)
    out_of_month_df = warehouse.read(loads.OUT_OF_MONTH_TABLE).select(
        "source_month", "district_fee"
    )
    assert sorted(collect_tuples(out_of_month_df)) == [(202101, None), (202105, 0.75)]


def test_declared_table_is_created_migrated_and_loaded_incrementally(
    warehouse, tmp_path
):
    def write_migration(name, **migration):
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"table": "sales", **migration})
        )

    source = write_table(
        tmp_path / "in", "sales_2021-01", [{"ID": 2}, {"ID": None}], {"ID": pa.int32()}
    )
    columns = {"id": "bigint", "sold": "timestamp_ntz"}
    write_migration(
        "010_sales",
        columns=columns,
        divide_by={"month": "sold"},
        sort_by=["id"],
        source=source,
    )
    assert migrate_and_load_tables(warehouse, str(tmp_path)) == {
        "sales": loads.LoadReport({202101: 2})
    }

    write_migration("020_notes", columns={"note": "string"}, nullable=["note"])
    sale = {"sold": datetime(2021, 2, 3), "note": " x"}
    write_table(
        source,
        "sales_2021-02",
        [sale],
        {"sold": pa.timestamp("us"), "note": pa.string()},
    )
    assert migrate_and_load_tables(warehouse, str(tmp_path)) == {
        "sales": loads.LoadReport({202102: 1}, skipped=[202101])
    }
    assert migrate_and_load_tables(warehouse, str(tmp_path))["sales"].rows == {}
    stored_df = warehouse.spark.sql(
        f"SELECT month, id, note FROM {warehouse.database}.sales ORDER BY ALL"
    )
    assert collect_tuples(stored_df) == [
        (197001, 0, None),
        (197001, 2, None),
        (202102, 0, " x"),
    ]


def test_refresh_zones_overwrites_table_unless_lookup_is_missing(warehouse, tmp_path):
    for lines in ["9,Old,Gone,Core\n8,Old,Gone,Core", "2,North,Mill,N/A\n,South,,"]:
        (tmp_path / LOOKUP_FILE_NAME).write_text(
            f"LocationID,Borough,Zone,service_zone\n{lines}\nend of list\n"
        )
        assert refresh_zones(warehouse, str(tmp_path)) == ZoneReport(
            loaded=2, rejected=1
        )
    with pytest.raises(FileNotFoundError):
        refresh_zones(warehouse, str(tmp_path / "absent"))
    assert collect_tuples(warehouse.zones.read()) == [
        (0, "South", "", ""),
        (2, "North", "Mill", "N/A"),
    ]


def test_pipeline_rerun_replaces_outputs(spark, source, tmp_path):
    (tmp_path / LOOKUP_FILE_NAME).write_text("LocationID,Zone\n1,Mill\n")
    root = scratch_path(spark, "warehouse")
    first_report = run_pipeline(spark, source, root)
    assert (len(set(first_report.published.tables)), first_report.trips.rows) == (
        26,
        {202101: 3, 202102: 3, 202104: 1},
    )
    unchanged_files = {
        file
        for file in data_files(first_report.warehouse.trips)
        if "source_month=202104" not in file
    }
    write_month(source, 202104, [APRIL, APRIL], revision=1)
    report = run_pipeline(spark, source, root)
    assert unchanged_files < data_files(report.warehouse.trips)
    assert (report.zones.loaded, report.trips) == (
        1,
        loads.LoadReport({202104: 2}, skipped=[202101, 202102]),
    )
    assert (report.published.tables, report.published.scanned) == (
        first_report.published.tables,
        [202104],
    )
    counts = [
        (date(2021, month, 1), trip_count)
        for month, trip_count in enumerate([3, 2, 1, 2], start=1)
    ]
    assert collect_tuples(report.warehouse.published("monthly_trip_count")) == counts

import pyarrow as pa
import pytest

from cabstand.audits.files import detect_schema_drift
from cabstand.sources.monthly_files import (
    UnreadableFileError,
    list_latest_files,
    file_name,
    list_files,
    read_files,
)
from cabstand.sources.zone_lookup import LOOKUP_FILE_NAME, read_lookup
from tests.support import (
    FILE_COLUMNS,
    make_trip,
    collect_tuples,
    write_month,
    write_table,
)


@pytest.fixture
def drifted_source(tmp_path):
    source_dir = tmp_path / "monthly files"
    old_schema = {
        name: type_
        for name, type_ in reversed(FILE_COLUMNS.items())
        if name not in ("extra", "airport_fee")
    }
    new_schema = {name.capitalize(): type_ for name, type_ in FILE_COLUMNS.items()} | {
        "district_fee": pa.float64()
    }
    write_month(
        source_dir,
        201812,
        [make_trip(passenger_count=3)] * 2,
        columns=old_schema | {"passenger_count": pa.int32()},
    )
    write_month(
        source_dir,
        202401,
        [{name.capitalize(): 1 for name in ("airport_fee", "extra")}],
        columns=new_schema,
    )
    for part in ("part-0", "part-1"):
        write_table(
            source_dir / file_name(202101), part, [make_trip(extra=0.5)], FILE_COLUMNS
        )
    return str(source_dir)


def test_file_listing_matches_name_pattern_and_selects_latest_revision(spark, tmp_path):
    ignored_names = [
        "yellow_tripdata_2021-13.parquet",
        "yellow_tripdata_2021-03.parquet.tmp",
        "notes.txt",
    ]
    for name in [
        file_name(202101),
        file_name(202101, 2),
        file_name(202101, 10),
        file_name(202102),
        *ignored_names,
    ]:
        (tmp_path / name).touch()
    assert len(list_files(spark, str(tmp_path))) == 4
    assert [
        (file.month, file.revision) for file in list_latest_files(spark, str(tmp_path))
    ] == [(202101, 10), (202102, 0)]
    assert [
        file.month for file in list_latest_files(spark, str(tmp_path), [202102, 202103])
    ] == [202102]


def test_file_listing_searches_only_given_directories(spark, tmp_path):
    source, backup = (
        write_month(folder, 202101, [make_trip()])
        for folder in (tmp_path, tmp_path / "backup")
    )
    assert (
        len(list_latest_files(spark, source))
        == len(list_latest_files(spark, [source, f"{source}/"]))
        == 1
    )
    assert len(list_latest_files(spark, [source, backup])) == 2


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_files_with_schema_drift_are_read_as_one_table(spark, drifted_source):
    trips_df = read_files(spark, list_files(spark, drifted_source))
    actual = collect_tuples(
        trips_df.select(
            "source_month", "passenger_count", "extra", "airport_fee"
        ).orderBy("source_month")
    )
    assert actual == [(201812, 3.0, 0.0, None)] * 2 + [(202101, 1.0, 0.5, 0.0)] * 2 + [
        (202401, None, 1.0, 1.0)
    ]


def test_schema_drift_is_reported_per_file(spark, drifted_source):
    assert sorted(
        collect_tuples(detect_schema_drift(spark, list_files(spark, drifted_source)))
    ) == [
        (201812, "airport_fee", "missing", "double", None, 2),
        (201812, "extra", "missing", "double", None, 2),
        (201812, "passenger_count", "retyped", "double", "int", 2),
        (202401, "district_fee", "extra", None, "double", 1),
    ]


def test_schemas_are_merged_across_part_files(spark, tmp_path):
    schema_without_fee = {
        name: type_ for name, type_ in FILE_COLUMNS.items() if name != "airport_fee"
    }
    for part in range(6):
        columns = FILE_COLUMNS if part == 3 else schema_without_fee
        write_table(
            tmp_path / file_name(202101),
            f"part-{part}",
            [make_trip(airport_fee=1.25)],
            columns,
        )
    assert collect_tuples(
        read_files(spark, list_files(spark, str(tmp_path))).selectExpr(
            "sum(airport_fee)"
        )
    ) == [(1.25,)]


def test_unreadable_file_error_identifies_file(spark, tmp_path):
    # Deliberately write content that is not valid Parquet.
    (tmp_path / file_name(202102)).write_text("this download was cut short")
    with pytest.raises(UnreadableFileError, match="2021-02"):
        read_files(
            spark, list_files(spark, write_month(tmp_path, 202101, [make_trip()]))
        )


def test_lookup_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    long_value = 'x""' * 20_000
    lines = [
        'ZONE,remark,"locationid"',
        '"Mill, ""Old""",,007',
        " Île ,x,",
        "",
        f'"{long_value}",,8',
        "N/A,,x9",
        "too,short",
    ]
    (tmp_path / LOOKUP_FILE_NAME).write_text("\r\n".join(lines), "utf-8-sig")
    zones_df = read_lookup(spark, str(tmp_path))
    assert set(collect_tuples(zones_df.filter("accepted").drop("accepted"))) == {
        (7, "", 'Mill, "Old"', ""),
        (None, "", " Île ", ""),
        (8, "", 'x"' * 20_000, ""),
    }
    assert zones_df.filter("NOT accepted").count() == 2

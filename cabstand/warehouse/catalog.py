"""Warehouse catalog: one database backed by a root directory and built by versioned, idempotent migrations."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.times import Period
from cabstand.operators.spreading import POSITION, with_position
from cabstand.schema import (
    DISTRICT_FEE,
    PICKUP,
    SOURCE_MONTH,
    TRIP_FIELDS,
    ZONE_FIELDS,
    Field,
    conform,
    ddl,
)
from cabstand.scratch import scratch_path
from cabstand.session import map_concurrently
from cabstand.sources.storage import StoragePath
from cabstand.warehouse.staging import stage_side_table, stage_trips, with_pickup_month
from cabstand.warehouse.table import StoredTable

DEFAULT_DATABASE = "taxi"

# Partition layouts for the trip table. The first produces the fewest files. The second also isolates
# each monthly source file, so reloading one never rewrites rows from another.
BY_PICKUP_MONTH = ("pickup_month",)
BY_PICKUP_AND_SOURCE_MONTH = ("pickup_month", "source_month")

# This sort order enables data skipping on zone and pickup time through Parquet statistics.
TRIP_ORDER = ("pulocationid", PICKUP)


class Warehouse:
    """The tables stored under `root`. Use `open_warehouse` to get an instance and ensure the tables exist."""

    def __init__(
        self,
        spark: SparkSession,
        root: StoragePath,
        database: str,
        layout: Sequence[str],
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name.")
        self.spark = spark
        self.root = root
        self.database = database
        self.trips = self._table("trips", layout, TRIP_ORDER)
        self.zones = self._table("taxi_zones", (), ("locationid",))

    def _table(
        self,
        name: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        under: str = "",
    ) -> StoredTable:
        location = self.root / f"{under}{name}"
        work_dir = self.root / f"_changes/{name}"
        return StoredTable(
            self.spark,
            f"{self.database}.{name}",
            location,
            work_dir,
            partition_by,
            sort_by,
        )

    def table_for(
        self,
        name: str,
        schema: DataFrame | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a table for `schema` (a DataFrame or DDL string), creating it or adding columns as needed."""
        table = self._table(name, partition_by, sort_by)
        table.create(schema if isinstance(schema, str) else _schema_ddl(schema))
        return table

    def side_table(self, name: str, df: DataFrame) -> StoredTable:
        """Return a table for rows excluded from the trip table. Volume is low, so it is partitioned by year."""
        return self.table_for(
            name,
            f"{_schema_ddl(df)}, source_year int",
            ["source_year"],
            ["source_month"],
        )

    def set_aside(self, name: str, df: DataFrame, months: Collection[int]) -> DataFrame:
        """Write `df` to a `side_table` using `stage_side_table`, and return that table's contents."""
        table = self.side_table(name, df)
        with table.change() as txn:
            stage_side_table(txn, df, months)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table that is registered in the catalog."""
        return self.spark.table(f"{self.database}.{name}")

    def publish(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write each derived result to a table named after its key, and read the tables back.

        An existing result is overwritten only after its replacement has been fully computed.
        """

        def write_result(name: str) -> DataFrame:
            table = self._table(name, (), (), under="published/")
            df = results[name]
            if (
                self.spark.catalog.tableExists(table.name)
                and table.read().dtypes != df.dtypes
            ):
                self.spark.sql(f"DROP TABLE {table.name}")
            table.create(_schema_ddl(df))
            with table.change() as txn:
                txn.drop(table.partitions())
                txn.add(df)
            return table.read()

        return dict(
            zip(
                results,
                map_concurrently(self.spark, write_result, results),
                strict=True,
            )
        )

    def published(self, name: str) -> DataFrame:
        """Read a result written by `publish` in this session or an earlier one."""
        table = self._table(name, (), (), under="published/")
        table.require_complete()
        if not self.spark.catalog.tableExists(table.name):
            self.spark.catalog.createTable(table.name, str(table.location), "parquet")
        return table.read()

    def trip_fields(self) -> tuple[Field, ...]:
        """Return the declared trip fields plus any nullable fields added by schema migrations."""
        base_columns = {field.name for field in TRIP_FIELDS} | set(
            BY_PICKUP_AND_SOURCE_MONTH
        )
        return (
            *TRIP_FIELDS,
            *(
                Field(name, dtype)
                for name, dtype in self.trips.read().dtypes
                if name not in base_columns
            ),
        )

    def as_stored(self, trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Conform trips from any source schema to the trip table and add `POSITION`. Expects `source_month`."""
        return with_pickup_month(
            conform(
                with_position(trips),
                (SOURCE_MONTH, *self.trip_fields()),
                [*keep, POSITION],
            )
        )

    def append_trips(self, trips: DataFrame) -> None:
        """Conform trips and append them to the trip table without filtering or deduplication."""
        with self.trips.change() as txn:
            stage_trips(txn, self.as_stored(trips))

    def replace_trips(self, trips: DataFrame, months: Collection[int]) -> None:
        """Conform and write trips, replacing all rows previously loaded from the given YYYYMM source months."""
        with self.trips.change() as txn:
            txn.drop_files(months)
            stage_trips(txn, self.as_stored(trips))

    def scan_trips(self, period: Period) -> DataFrame:
        """Read the trips in `period`. The month filter prunes partitions, which the timestamp filter alone cannot."""
        self.trips.require_complete()
        return self.trips.read().filter(
            period.holds_month("pickup_month") & period.holds_pickup()
        )


def _schema_ddl(df: DataFrame) -> str:
    return ddl([Field(*column) for column in df.drop(POSITION).dtypes])


def _create_database(warehouse: Warehouse) -> None:
    spark, root = warehouse.spark, warehouse.root
    # Give the database its own directory so that dropping it can never delete table data.
    database_dir = root / "_database"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {warehouse.database} LOCATION {database_dir.as_sql()}"
    )
    actual_uri = unquote(spark.catalog.getDatabase(warehouse.database).locationUri)
    if str(StoragePath(spark, actual_uri)) != str(database_dir):
        raise ValueError(
            f"The database {warehouse.database} is at {actual_uri}; choose another name for {root}."
        )


def _create_trips(warehouse: Warehouse) -> None:
    warehouse.trips.create(
        ddl((SOURCE_MONTH, *TRIP_FIELDS, Field("pickup_month", "int")))
    )


def _create_zones(warehouse: Warehouse) -> None:
    warehouse.zones.create(ddl(ZONE_FIELDS))


def _add_district_fee(warehouse: Warehouse) -> None:
    """Add `district_fee` as a metadata-only change. Existing files return null for the new column."""
    warehouse.trips.create(ddl([DISTRICT_FEE]))


# To change the schema, add a migration with the next version number. Migrations must be idempotent.
SCHEMA_MIGRATIONS: dict[int, Callable[[Warehouse], None]] = {
    1: _create_database,
    2: _create_trips,
    3: _create_zones,
    4: _add_district_fee,
}
BASE_VERSION = 3
DISTRICT_FEE_VERSION = 4


def open_warehouse(
    spark: SparkSession,
    root: str,
    database: str = DEFAULT_DATABASE,
    version: int = BASE_VERSION,
    layout: Sequence[str] = BY_PICKUP_AND_SOURCE_MONTH,
) -> Warehouse:
    """Apply schema migrations in order up to `version`, and return the warehouse.

    The version and partition layout are persisted under `root`, so a session with a fresh catalog sees the
    same tables. A warehouse is never downgraded, and `layout` only applies when creating a new one.
    """
    if version not in SCHEMA_MIGRATIONS or version < BASE_VERSION:
        raise ValueError(
            f"Schema versions run from {BASE_VERSION} to {max(SCHEMA_MIGRATIONS)}, not {version}."
        )
    root_dir = StoragePath(spark, root)
    schema_dir = root_dir / "_schema"
    current_version = max(map(int, schema_dir.names()), default=0)
    if current_version:
        layout = tuple((schema_dir / str(current_version)).read_text().split(","))

    warehouse = Warehouse(spark, root_dir, database, layout)
    for migration_version in range(1, max(version, current_version) + 1):
        SCHEMA_MIGRATIONS[migration_version](warehouse)
    if version > current_version:
        (schema_dir / str(version)).write_text(",".join(layout))
    return warehouse


def scratch_warehouse(
    spark: SparkSession, layout: Sequence[str] = BY_PICKUP_MONTH
) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch directory."""
    return open_warehouse(
        spark,
        scratch_path(spark, "warehouse"),
        f"taxi_{uuid.uuid4().hex}",
        layout=layout,
    )

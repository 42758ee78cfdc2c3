"""Config-driven schema migrations and loads for additional tables with monthly source files.

A migrations directory contains numbered JSON files such as `010_orders.json`, which are applied in filename order:

    {"table": "orders",
     "columns": {"id": "bigint", "placed": "timestamp_ntz", "priority": "string"},
     "nullable": ["priority"],
     "divide_by": {"order_month": "placed"},
     "sort_by": ["id"],
     "source": "/data/orders"}

The source directory contains one `<table>_YYYY-MM.parquet` per month. A later migration for the same table extends
`columns` and `nullable`, and overrides any other key it sets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import month_key
from cabstand.operators.spreading import POSITION, repartition_balanced
from cabstand.plans.loads import LoadReport, validate_row_counts
from cabstand.schema import EPOCH, SOURCE_MONTH, Field, ddl
from cabstand.sources.monthly_files import list_latest_files, read_files
from cabstand.sources.storage import StoragePath
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.inspection import monthly_row_counts
from cabstand.warehouse.table import StoredTable

# Defaults for missing values in non-nullable columns. Numeric types default to 0.
_DEFAULTS_BY_TYPE = {
    "string": "''",
    "timestamp_ntz": EPOCH,
    "date": "DATE '1970-01-01'",
    "boolean": "false",
}


@dataclass(frozen=True)
class DeclaredTable:
    """A table definition built from migrations. `divide_by` maps each month partition column to its time column."""

    table: str
    columns: dict[str, str]
    source: str
    nullable: list[str] = field(default_factory=list)
    divide_by: dict[str, str] = field(default_factory=dict)
    sort_by: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        for name in (self.table, *self.columns, *self.divide_by):
            if not re.fullmatch("[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"{name!r} is not a name of lower-case letters, digits and underscores."
                )
        if (
            unknown_columns := {*self.nullable, *self.divide_by.values(), *self.sort_by}
            - self.columns.keys()
        ):
            raise ValueError(f"{self.table} has no columns {sorted(unknown_columns)}.")

    def fields(self) -> list[Field]:
        defaults = {
            name: _DEFAULTS_BY_TYPE.get(type_, "0")
            for name, type_ in self.columns.items()
            if name not in self.nullable
        }
        return [
            Field(name, type_, defaults.get(name))
            for name, type_ in self.columns.items()
        ]

    def create(self, warehouse: Warehouse) -> StoredTable:
        """Create the table or add its new columns, and return it. The table is also partitioned by source month."""
        if f"{warehouse.database}.{self.table}" in (
            warehouse.trips.name,
            warehouse.zones.name,
        ):
            raise ValueError(f"The table {self.table} belongs to the warehouse itself.")
        schema_ddl = ddl(
            [
                *self.fields(),
                *(Field(name, "int") for name in self.divide_by),
                SOURCE_MONTH,
            ]
        )
        return warehouse.table_for(
            self.table, schema_ddl, [*self.divide_by, SOURCE_MONTH.name], self.sort_by
        )

    def load_new_months(self, warehouse: Warehouse) -> LoadReport:
        """Load the source months that have no rows in the table yet. Other files are not opened."""
        table = self.create(warehouse)
        prefix = f"{self.table}_"
        table.recover()
        source_files = list_latest_files(warehouse.spark, self.source, prefix=prefix)
        stored_months = set(table.partition_values(SOURCE_MONTH.name))
        new_files = [file for file in source_files if file.month not in stored_months]
        source_df = read_files(
            warehouse.spark, new_files, self.fields(), [POSITION], prefix
        )
        row_counts = monthly_row_counts(
            source_df, SOURCE_MONTH.name, {file.month for file in new_files}
        )
        if new_files:
            partition_cols = {
                name: F.coalesce(month_key(time_col), month_key(EPOCH))
                for name, time_col in self.divide_by.items()
            }
            with table.change() as change:
                change.add(
                    repartition_balanced(
                        source_df.withColumns(partition_cols), table.partition_by
                    )
                )
                validate_row_counts(row_counts, change.staged())
        return LoadReport(
            row_counts,
            skipped=sorted(stored_months & {file.month for file in source_files}),
        )


def read_schema_migrations(
    spark: SparkSession, migrations_dir: str
) -> Iterator[DeclaredTable]:
    """Yield the cumulative table definition after each numbered migration file, in filename order."""
    directory = StoragePath(spark, migrations_dir)
    table_configs = {}
    if not directory.exists():
        raise FileNotFoundError(
            f"The folder of declarations {migrations_dir} does not exist."
        )
    for name in filter(re.compile(r"[0-9]+_.+\.json").fullmatch, directory.names()):
        migration = json.loads((directory / name).read_text())
        previous = table_configs.get(
            migration["table"], {"columns": {}, "nullable": []}
        )
        columns = previous["columns"] | migration.get("columns", {})
        nullable = previous["nullable"] + migration.get("nullable", [])
        if not previous["columns"].items() <= columns.items():
            raise ValueError(f"{name} changes the type of a stored column.")
        table_configs[migration["table"]] = (
            previous | migration | {"columns": columns, "nullable": nullable}
        )
        yield DeclaredTable(**table_configs[migration["table"]])


def migrate_and_load_tables(
    warehouse: Warehouse, migrations_dir: str
) -> dict[str, LoadReport]:
    """Apply the schema migrations, then load the new months of every table. Reruns are idempotent."""
    latest_definitions = {}
    for definition in read_schema_migrations(warehouse.spark, migrations_dir):
        definition.create(warehouse)
        latest_definitions[definition.table] = definition
    return {
        name: definition.load_new_months(warehouse)
        for name, definition in latest_definitions.items()
    }

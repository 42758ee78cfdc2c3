"""A partitioned Parquet catalog table, updated with the write-audit-publish pattern.

New rows are written to a staging directory and validated there, so a failed job leaves the table
unchanged. A small commit plan is then persisted and the staged files replace their target
partitions. If the job fails after that point, the next writer completes the commit from the plan.

Existing rows are only ever deleted through Spark's own partition overwrite. A table supports one writer
at a time, and plain Parquet gives readers no snapshot isolation while partitions are being swapped.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cabstand.functions.filters import in_source_months
from cabstand.operators.spreading import id_range_bucket, repartition_balanced
from cabstand.session import map_concurrently
from cabstand.sources.storage import StoragePath, WorkFolder

log = logging.getLogger(__name__)

# The integer values of the partition columns. An unpartitioned table has a single partition, ().
Partition = tuple[int, ...]

# Trip files are about 30% smaller than with the default codec and take no longer to write.
COMPRESSION = "zstd"


class IncompleteChangeError(RuntimeError):
    """Raised when a table has a partially committed transaction."""


@dataclass(frozen=True)
class _CommitPlan:
    """The plan for committing staged, validated rows. Once persisted, it is always rolled forward."""

    staging: StoragePath
    name: str | None
    replacing: list[Partition]
    staged: list[Partition]

    def record(self) -> None:
        payload = {
            "name": self.name,
            "replacing": self.replacing,
            "staged": self.staged,
        }
        (self.staging / "plan.json").write_text(json.dumps(payload))

    @classmethod
    def unfinished_in(cls, staging: StoragePath) -> _CommitPlan | None:
        if not (staging / "plan.json").exists() or (staging / "finished").exists():
            return None
        payload = json.loads((staging / "plan.json").read_text())
        return cls(
            staging,
            payload["name"],
            *(list(map(tuple, payload[key])) for key in ("replacing", "staged")),
        )


class TableTransaction:
    """Pending inserts and deletes for a table. They are not visible to readers while being staged."""

    def __init__(self, table: StoredTable, staging: StoragePath):
        self.replacing: set[Partition] = set()
        self.table = table
        self._staging = staging
        self._schema = table.read().schema

    def add(self, df: DataFrame) -> None:
        """Stage `df` without a shuffle, writing one file per task and partition. Missing columns are set to null."""
        input_cols = {name.lower() for name in df.columns}
        writer = self.table.file_writer(
            df.selectExpr(
                *(self._stored_value(field, input_cols) for field in self._schema)
            )
        )
        writer.parquet(str(self._staging / "rows"), mode="append")

    def drop(self, partitions: Collection[Partition]) -> None:
        """Mark all existing rows in `partitions` for deletion."""
        self.replacing.update(partitions)

    def drop_where(self, condition: Column) -> None:
        """Delete existing rows that match `condition`, rewriting only the affected partitions."""
        if self.replacing:
            raise ValueError(
                "Rows can be dropped by condition only before any others are dropped."
            )
        if self.table.partitions() and (
            affected := self.table.partitions_of(self.table.read().filter(condition))
        ):
            self.drop(affected)
            retained_df = self.table.read_partitions(affected).filter(
                ~condition | condition.isNull()
            )
            self.add(
                repartition_balanced(retained_df, self.table.partition_by, self._band())
                if self.table.partition_by
                else retained_df
            )

    def drop_files(self, months: Collection[int]) -> None:
        """Delete rows loaded from the given YYYYMM source months, dropping whole partitions if the layout allows."""
        if "source_month" in self.table.partition_by:
            col_index = self.table.partition_by.index("source_month")
            self.drop(
                [
                    partition
                    for partition in self.table.partitions()
                    if partition[col_index] in months
                ]
            )
        else:
            self.drop_where(in_source_months(months))

    def withdraw(self, value: int) -> DataFrame:
        """Unstage and return the rows whose first partition column equals `value`."""
        partition_dir = f"{self.table.partition_by[0]}={value}"
        withdrawn_dir = self._staging / "withdrawn"
        if (self._staging / "rows" / partition_dir).exists():
            (self._staging / "rows" / partition_dir).move_into(
                withdrawn_dir / partition_dir
            )
        return self._read(withdrawn_dir)

    def staged(self) -> DataFrame:
        """Read the currently staged rows from the staging directory."""
        return self._read(self._staging / "rows")

    def _band(self) -> Column | None:
        """Return a range bucket to cluster rewritten files by the first sort column, if it is an integer."""
        leading_dtypes = self.table.read().select(*self.table.sort_by[:1]).dtypes
        return next(
            (
                id_range_bucket(name)
                for name, dtype in leading_dtypes
                if dtype in ("int", "bigint")
            ),
            None,
        )

    def _read(self, path: StoragePath) -> DataFrame:
        path.make_folder()
        return self.table.spark.read.schema(self._schema).parquet(str(path))

    def _stored_value(self, field: StructField, input_cols: Collection[str]) -> str:
        expr = f"CAST({field.name if field.name.lower() in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
        if field.name in self.table.partition_by:
            expr = f"coalesce({expr}, raise_error('Every row needs a {field.name}.'))"
        return f"{expr} AS {field.name}"


@dataclass(frozen=True)
class StoredTable:
    """The catalog table `name`, with data files at `location` and staged transactions under `work`."""

    spark: SparkSession
    name: str
    location: StoragePath
    work: StoragePath
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def create(self, schema_ddl: str) -> None:
        """Register the table and its existing files if absent, or add any columns in `schema_ddl` that it lacks.

        Files written before a column was added return null for that column.
        """
        if self.spark.catalog.tableExists(self.name):
            existing_cols = {name.lower() for name in self.read().columns}
            if new_fields := StructType(
                [
                    field
                    for field in StructType.fromDDL(schema_ddl)
                    if field.name.lower() not in existing_cols
                ]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
                )
            self.spark.catalog.refreshTable(self.name)
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        # Spark logs a stack trace whenever it reads a table whose directory does not exist.
        self.location.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet {partition_clause} "
            f"LOCATION {self.location.as_sql()}"
        )
        if self.partition_by and self.location.names():
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions` without listing or opening files in any other partition."""
        return self.read().filter(self.holds(partitions))

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows that belong to any of `partitions`."""
        if not partitions or not self.partition_by:
            return F.lit(bool(partitions))
        values = ", ".join(
            f"({', '.join(map(str, partition))})" for partition in partitions
        )
        return F.expr(f"({', '.join(self.partition_by)}) IN ({values})")

    def data_files(self) -> DataFrame:
        """List the `path`, `length` and partition columns of each current data file without reading its contents."""
        columns = ["path", "length", *self.partition_by]
        if not self.partitions():
            return (
                self.read()
                .selectExpr("'' AS path", "0L AS length", *self.partition_by)
                .limit(0)
            )
        return (
            self.spark.read.format("binaryFile")
            .load(str(self.location))
            .select(*columns)
        )

    def partitions(self) -> list[Partition]:
        """List the table's partitions using metadata only."""
        if not self.partition_by:
            return [()] if self.location.names() else []
        specs = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            tuple(int(part.split("=")[1]) for part in spec.split("/"))
            for (spec,) in specs
        ]

    def partition_values(self, column: str) -> list[int]:
        """Return the distinct values of a partition column in ascending order."""
        col_index = self.partition_by.index(column)
        return sorted({partition[col_index] for partition in self.partitions()})

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions that the rows of `df` belong to."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    @contextmanager
    def change(self, txn_name: str | None = None) -> Iterator[TableTransaction]:
        """Open a transaction and commit it unless the block raises, recording `txn_name` for `has_change`."""
        self.recover()
        staging = WorkFolder(self.work / "staged")
        txn = TableTransaction(self, staging.path)
        try:
            yield txn
        except Exception:
            staging.remove()
            raise
        plan = _CommitPlan(
            staging.path,
            txn_name,
            sorted(txn.replacing),
            self._partitions_in(staging.path / "rows"),
        )
        plan.record()
        self._publish(plan)
        staging.remove()

    def has_change(self, txn_name: str) -> bool:
        """Return whether `txn_name` is already committed and must not be reapplied. Only the writer may call this."""
        self.recover()
        return self._applied_marker(txn_name).exists()

    def write(
        self,
        df: DataFrame,
        replacing: Collection[Partition] = (),
        *,
        once: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Truncate the partitions in `replacing` and insert `df`, which may span any partitions, in one transaction.

        `once` is an idempotency key: the write is skipped if it was already committed. With `rebalance`, rows are
        shuffled by partition and adaptive query execution splits the large partitions. Call `recover` before
        deriving any arguments from the table.
        """
        self.require_complete()
        if once and self.has_change(once):
            return
        with self.change(once) as txn:
            txn.drop(replacing)
            txn.add(
                df.hint("rebalance", *self.partition_by)
                if rebalance and self.partition_by
                else df
            )

    def append(
        self, df: DataFrame, *, once: str | None = None, rebalance: bool = True
    ) -> None:
        """Append `df` to the table. See `write` for the options."""
        self.recover()
        self.write(df, once=once, rebalance=rebalance)

    def replace_all(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the entire table with `df`. See `write` for the options."""
        self.recover()
        self.write(df, replacing=self.partitions(), rebalance=rebalance)

    def recover(self) -> bool:
        """Complete any interrupted commit and return whether there was one. Only the writer may call this."""
        if plan := self._unfinished_plan():
            log.warning(
                "Finishing the interrupted change %s of %s.", plan.name, self.name
            )
            self._publish(plan)
        return plan is not None

    def require_complete(self) -> None:
        """Raise if a commit is unfinished, so that jobs do not read incomplete data."""
        if self._unfinished_plan():
            raise IncompleteChangeError(
                f"{self.name} is partly changed. If its writer has stopped, recover it."
            )

    def file_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` that uses the table's partitioning, sort order and compression."""
        if sort_cols := [*self.partition_by, *self.sort_by]:
            df = df.sortWithinPartitions(*sort_cols)
        return df.write.options(compression=COMPRESSION).partitionBy(*self.partition_by)

    def _applied_marker(self, txn_name: str) -> StoragePath:
        return self.work / "applied" / txn_name

    def _unfinished_plan(self) -> _CommitPlan | None:
        staged_dir = self.work / "staged"
        return next(
            filter(
                None,
                (
                    _CommitPlan.unfinished_in(staged_dir / name)
                    for name in staged_dir.names()
                ),
            ),
            None,
        )

    def _partitions_in(self, path: StoragePath) -> list[Partition]:
        partitions = [()] if path.exists() else []
        for _ in self.partition_by:
            partitions = [
                (*parent, int(name.split("=")[1]))
                for parent in partitions
                for name in (path / self._folder(parent)).names()
            ]
        return partitions

    def _publish(self, plan: _CommitPlan) -> None:
        """Move staged files into the table, modifying only the plan's partitions. Every step is idempotent."""
        staged_dir = plan.staging / "rows"
        replacing = set(plan.replacing)

        def swap_partition(partition: Partition) -> None:
            partition_dir = self._folder(partition)
            truncated_marker = plan.staging / f"emptied-{'-'.join(map(str, partition))}"
            if not truncated_marker.exists():
                self._empty(partition)
                truncated_marker.write_text("")
            if (staged_dir / partition_dir).exists():
                (staged_dir / partition_dir).move_into(self.location / partition_dir)

        map_concurrently(
            self.spark, swap_partition, sorted(replacing.intersection(plan.staged))
        )
        for partition in sorted(replacing.difference(plan.staged)):
            self._drop(partition)
        # Append the remaining staged files to partitions that are not being replaced.
        if staged_dir.exists():
            staged_dir.move_into(self.location)
        self._register(plan.staged)
        if plan.name and not self._applied_marker(plan.name).exists():
            self._applied_marker(plan.name).write_text("")
        (plan.staging / "finished").write_text("")

    def _empty(self, partition: Partition) -> None:
        """Truncate a partition with an empty overwrite. Writing by path lets several be truncated concurrently."""
        # Unlike an unpartitioned write, a partitioned write of zero rows creates no data file.
        writer = (
            self.spark.range(0)
            .selectExpr("id", "id AS part")
            .write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(
            str(self.location / self._folder(partition)),
            "overwrite",
            partitionBy="part",
        )

    def _drop(self, partition: Partition) -> None:
        nulls = ", ".join(
            "NULL" for column in self.read().columns if column not in self.partition_by
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._spec(partition)} SELECT {nulls} WHERE false"
        )
        if partition:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._spec(partition)}"
            )

    def _register(self, partitions: Collection[Partition]) -> None:
        if self.partition_by and partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._spec, partitions))}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _spec(self, partition: Partition) -> str:
        return f"PARTITION ({', '.join(self._pairs(partition))})" if partition else ""

    def _pairs(self, partition: Partition) -> list[str]:
        return [
            f"{column}={value:d}" for column, value in zip(self.partition_by, partition)
        ]

    def _folder(self, partition: Partition) -> str:
        return "/".join(self._pairs(partition))

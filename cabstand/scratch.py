"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.storage import StoragePath, WorkFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cabstand-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _local_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back, so they are computed only once.

    This truncates the lineage and lets Spark plan downstream joins from the actual size on disk rather than
    from an estimate.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


class Workspace:
    """Context manager for one job's intermediate results, which are deleted on exit even if the job fails."""

    def __init__(self, spark: SparkSession):
        self._folder = WorkFolder(StoragePath(spark, get_checkpoint_dir(spark)))
        self._latest: dict[str, WorkFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but the files are deleted when the workspace exits."""
        return _write_and_read(rows, str(WorkFolder(self._folder.path).path))

    def advance(self, name: str, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration of the loop variable `name`, then delete its previous checkpoint."""
        iteration_dir = WorkFolder(self._folder.path)
        materialized_df = _write_and_read(rows, str(iteration_dir.path))
        if name in self._latest:
            self._latest[name].remove()
        self._latest[name] = iteration_dir
        return materialized_df


@contextmanager
def temporarily_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but the files are deleted on exit. Intended for jobs that repeat indefinitely."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.store(rows)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

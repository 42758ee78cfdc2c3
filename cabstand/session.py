"""SparkSession setup for the CLI and tests, plus helpers that work with any session."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    # Adaptive query execution splits skewed partitions in shuffle joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each load or micro-batch runs many small queries, so keep their generated code cached for the next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Otherwise every write would list all of the table's files just to register partitions.
    "spark.sql.hive.gatherFastStats": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_JOBS = 8

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("cabstand").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default, Spark runs one file listing task per partition regardless of the number of cores.
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    add_package_to_worker_path(spark)
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the PYTHONPATH of the session's Python workers.

    This works for a checkout on a single machine or shared storage. Otherwise, install the package or use `--py-files`.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parent.parent)
    python_paths = list(
        filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
    )
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument jobs using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

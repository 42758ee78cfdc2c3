import os
import sys
from pathlib import Path

import pytest

from cabstand.session import build_session
from cabstand.warehouse.catalog import (
    BY_PICKUP_AND_SOURCE_MONTH,
    BY_PICKUP_MONTH,
    scratch_warehouse,
)
from tests.awkward_data import write_edge_case_tables

# Tests run many short queries, so the C1 JIT compiler pays off sooner. They also write many small files,
# and Hadoop spawns a subprocess to set the permissions on each one.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "3g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.maxMetadataStringLength": "2000",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Use four cores and allow one retry per failed task, to mimic task retries on a cluster.
    session = build_session("local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark):
    return scratch_warehouse(spark)


@pytest.fixture(params=[BY_PICKUP_MONTH, BY_PICKUP_AND_SOURCE_MONTH], ids="+".join)
def any_warehouse(spark, request):
    return scratch_warehouse(spark, request.param)

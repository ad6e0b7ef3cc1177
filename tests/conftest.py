import os
from pathlib import Path

import pytest

from tests.data_sets import write_edge_case_data, write_sales_data, write_tables
from tests.support import PlanRuns
from tillsight.session import build_session

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "5g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g",
    # The tests run thousands of tiny queries, so query planning and code generation dominate the runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Disable partition coalescing and automatic broadcast joins so small inputs exercise the same paths as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", SESSION_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that shuffles as it would on large inputs and uses the time zone with the largest UTC offset."""
    session = spark.newSession()
    for key, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def delivered_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def delivered(spark, delivered_dir):
    """Plan runner for the sf0.01 dataset."""
    with PlanRuns(spark, delivered_dir) as runs:
        yield runs


@pytest.fixture(scope="session")
def awkward(strained_spark, tmp_path_factory):
    """Plan runner for edge-case data with many ties, duplicates, nulls, skewed keys and unusual strings."""
    with PlanRuns(
        strained_spark, write_edge_case_data(tmp_path_factory.mktemp("awkward"))
    ) as runs:
        yield runs


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Plan runner for empty tables."""
    with PlanRuns(spark, write_tables(tmp_path_factory.mktemp("empty"))) as runs:
        yield runs


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def data(request) -> PlanRuns:
    """Plan runner for each non-empty dataset, with the module's ``PLANS_UNDER_TEST`` already started."""
    return request.getfixturevalue(request.param).start(request.module.PLANS_UNDER_TEST)


@pytest.fixture(scope="session")
def sales_dir(tmp_path_factory) -> str:
    return write_sales_data(tmp_path_factory.mktemp("sales"))

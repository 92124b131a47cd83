"""Spark session and data directory fixtures shared by all tests."""

import pytest

from tabforge.limits import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    GROUP_ROWS,
    INLINE_VALUES,
    SLICE_ROWS,
)
from tabforge.session import build_session
from tabforge.sources.outputs import JobFolder
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("tabforge-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with limits low enough that a few hundred rows exercise the large-scale code paths."""
    session = spark.newSession()
    for limit, value in {
        BROADCAST_BYTES: 0,
        SLICE_ROWS: 32,
        GROUP_ROWS: 40,
        BLOCK_ROWS: 24,
        INLINE_VALUES: 2,
    }.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    """Run a test with both the default and the low limits; results must be identical."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return JobFolder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def tiny_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    """A dataset just large enough to train accurate models."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tiny_data, tmp_path_factory):
    return write_edge_case_tables(tiny_data, tmp_path_factory.mktemp("odd-tables"))

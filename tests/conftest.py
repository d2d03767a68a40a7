"""Fixtures for a shared local Spark session, temporary warehouses and test data directories."""

import os

import pytest

from tests.tables import SCHEMAS, append_parquet_files, generate_edge_case_tables
from tillhouse.session import local_session
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the sample tables to run all jobs on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        8,
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_dir / "scratch"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a non-UTC zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that mimics large-data plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "large"])
def any_size(request):
    """Parametrize a test over the ``spark`` and ``large`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that injects a failure just before or after a named table's next commit."""
    original_publish = Table.publish
    pending_failures = {}

    def publish_with_failure(table, version):
        failure_point = pending_failures.pop(table.folder.rpartition("/")[2], None)
        if failure_point != "before":
            original_publish(table, version)
        if failure_point:
            raise InterruptedError("planned stop")

    monkeypatch.setattr(Table, "publish", publish_with_failure)
    return pending_failures.__setitem__


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_data(request):
    return _sample_data_dir(request.config.getoption("scale", "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return append_parquet_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )

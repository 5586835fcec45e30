import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from rulegauge import Logs, Warehouse
from rulegauge.session import build_session
from tests.made_up import generate_dirty_events, write_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone that has a DST transition within the logs' date range.

    Results must not depend on the session time zone.
    """
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, object]) -> Iterator[None]:
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def unruly_folder(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("unruly"), *generate_dirty_events(seed=7))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def unruly(spark, unruly_folder) -> Logs:
    return Logs.in_folder(spark, unruly_folder)


@pytest.fixture
def logs_of(spark, tmp_path_factory):
    """Return a factory that builds `Logs` from lists of synthetic decisions, actions and verdicts."""

    def build_logs(decisions=(), actions=(), verdicts=()) -> Logs:
        data_dir = write_logs(
            tmp_path_factory.mktemp("logs"), decisions, actions, verdicts
        )
        return Logs.in_folder(spark, data_dir)

    return build_logs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

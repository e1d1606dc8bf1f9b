"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import functools
import os

import pytest

from tests import awkward
from tests.support import write_tables
from yardwatt.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition within the test data; it must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a directory with twelve weeks of realistic data for a few terminals."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables to a temporary directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.make_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every table to a temporary directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark):
    """Return a query runner that caches results across tests by query and data directory."""

    @functools.cache
    def run_query(query, sf_dir):
        return query(spark, sf_dir).toArrow()

    return run_query


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextlib.contextmanager
    def override_conf(settings):
        previous = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                spark.conf.set(name, value)

    return override_conf

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import messy
from tests.support.frames import write_tables
from tierwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-Xms2g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Keep the working directory off the Python workers' path: executors must run without the package installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Eucla",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    """Write small tables with frequent data quality issues of every kind and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Simulate query plans for large inputs by disabling AQE partition coalescing and automatic broadcast joins."""
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(large_input_conf):
        yield

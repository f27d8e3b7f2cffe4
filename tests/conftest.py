"""Spark session and dataset fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from erario.jobs.rebuild import rebuild_all_layers
from erario.session import create_session
from tests.messy import generate_messy_tables
from tests.support import get_sample_dir, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries a failed task once, to mimic a cluster."""
    session = create_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a folder of realistic raw data."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def built(spark, sample, tmp_path_factory) -> str:
    """Build the eleven tables from ``sample`` and return the output folder."""
    output_dir = str(tmp_path_factory.mktemp("built"))
    rebuild_all_layers(spark, sample, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a folder of small raw tables with many nulls, ties and malformed values."""
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder of empty raw tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session setting until the test ends."""
    original_settings = {}

    def override_setting(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

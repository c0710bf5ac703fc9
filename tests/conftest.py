import itertools
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from ditchbook.sources import files
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session with Spark's defaults and a DST time zone that must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Denver")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a scale factor to the directory of the supplied tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small tables with ties, nulls, duplicates, hot keys and bad payloads."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def data(tmp_path):
    """Return a function that writes input tables (empty if omitted) and returns their directory."""
    counter = itertools.count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"data{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a killed job by failing the next commit whose path matches a predicate, once."""
    original_touch = files.touch

    def inject_failure(should_fail):
        def failing_touch(spark, path):
            if should_fail(path):
                monkeypatch.setattr(files, "touch", original_touch)
                raise OSError("stopped for the test")
            original_touch(spark, path)

        monkeypatch.setattr(files, "touch", failing_touch)

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override the session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession whose time zone has a DST transition within the test data's range."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def start_cases(request):
    """Submit a module's selected test cases to a thread pool, with futures keyed by parameters.

    Small Spark jobs are dominated by single-threaded planning, so they run much faster concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(func, *param_names):
        keys = [tuple(case[name] for name in param_names) for case in cases]
        return {key: pool.submit(func, *key) for key in keys}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small shuffles span several partitions, as on a large table."""
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest test dataset: 400 training rows with all columns."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to the test dataset with 4,000 training rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the test dataset with 40,000 training rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to narrow edge-case tables with nulls, invalid values, duplicates and skewed keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path):
    """A temporary path for job output."""
    return str(tmp_path / "output")

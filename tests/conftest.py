"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests import odd_tables
from tests.support import Dataset, write_tables
from trendloom.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("trendloom-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark) -> Dataset:
    """Sample dataset with a few thousand posts and records."""
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(spark) -> Dataset:
    """Dataset ten times the size of `sample`, for evaluating approximate algorithms."""
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Dataset:
    """Small dataset consisting mostly of edge-case rows."""
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """Dataset of empty tables."""
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd", "empty"])
def dataset(request) -> Dataset:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def coming_results(request, spark):
    """Submit the selected tests' queries and yield their futures, keyed by query and directory.

    Query planning dominates the runtime on small tables, so several queries run concurrently.
    """

    def run_query(query, sf_dir: str) -> pa.Table:
        return query(spark.newSession(), sf_dir).toArrow()

    pool, futures = ThreadPoolExecutor(5), {}
    for test in request.session.items:
        if "result" in test.fixturenames:
            params = test.callspec.params
            key = (params["query"], request.getfixturevalue(params["dataset"]).folder)
            futures[key] = futures.get(key) or pool.submit(run_query, *key)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(coming_results, query, dataset) -> pa.Table:
    """Wait for and return the result of the test's `query` on its `dataset`."""
    return coming_results[query, dataset.folder].result()

"""Shared fixtures: one Spark session per test process, and size limits that force each execution strategy."""

import os
from contextlib import contextmanager

import pytest

from milepost import limits
from milepost.session import build_session
from tests.side_by_side import run_tests_in_parallel

# Adaptive query execution would coalesce the test data into one partition and hide partitioning bugs.
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}

# With "mixed" and "joins", the larger test networks do not fit in a single task; the smallest ones still do.
# With "joins", nothing is broadcast and every city with three neighbours is salted.
JOIN_STRATEGIES = {
    "copied": {},
    "by_network": {limits.BROADCAST_BYTES: 2000},
    "mixed": {limits.BROADCAST_BYTES: 1000, limits.TASK_BYTES: 400},
    "joins": {
        limits.BROADCAST_BYTES: 1,
        limits.TASK_BYTES: 400,
        limits.HOT_KEY_ROWS: 2,
        **FIXED_PARTITIONS,
    },
}


def pytest_runtestloop(session):
    return run_tests_in_parallel(
        session, int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2)))
    )


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(params=["copied", "joins"])
def small_and_large(request, spark):
    with settings(spark, JOIN_STRATEGIES[request.param]):
        yield request.param


@pytest.fixture(params=list(JOIN_STRATEGIES))
def every_strategy(request, spark):
    with settings(spark, JOIN_STRATEGIES[request.param]):
        yield request.param

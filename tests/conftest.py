"""Shared fixtures: the Spark session, generated datasets, and temporary directories for per-test tables."""

import os
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from hearthmark.operators import joins
from hearthmark.plans.common_sql import SCALED_HOMES
from hearthmark.session import build_session
from tests.support import Tables, configured, run_sql


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the generated tables sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow one retry per task so that tests can verify that jobs recover from task failures.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the generated dataset with about 6,000 usable homes."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Path to the generated dataset with about 600 usable homes."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def scaled(data_dir) -> pd.DataFrame:
    """The scaled homes in ``data_dir`` with their split and contiguous fold assignments, computed without Spark."""
    fold_expr = "ntile(5) OVER (PARTITION BY split ORDER BY row_id) - 1"
    return run_sql(
        data_dir,
        f"WITH {SCALED_HOMES} SELECT *, {fold_expr} AS fold FROM scaled ORDER BY row_id",
    ).to_pandas()


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    """An empty data directory for the test's own input tables."""
    return Tables(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones would."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def nothing_is_small(spark, many_partitions, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths: broadcast joins are disabled and hot keys are salted."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

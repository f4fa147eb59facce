import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_rows, write_tables
from titlebook.session import build_session, temporary_settings
from titlebook.sources.tables import Tables

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark", deadline=None, max_examples=10, derandomize=True, database=None
)
settings.load_profile("spark")

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with temporary_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test once per lookup table join strategy: broadcast and shuffle."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Simulate large data with tiny input partitions and no shuffle partition coalescing."""
    overrides = {
        "spark.sql.files.maxPartitionBytes": "97",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def small(spark) -> Tables:
    return Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> Tables:
    return Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Tables:
    return Tables(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))

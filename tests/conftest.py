"""Shared Spark session and dataset fixtures."""

import os

import pytest

from halfstar.session import TASK_BYTES_SETTING, session_builder
from halfstar.sources.scratch import cleanup_scratch
from tests.odd_tables import write_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    """A local session with cross joins disabled and a non-UTC zone to expose time zone bugs."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with 8,000 ratings."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset with 80,000 ratings, enough to test the quality of the trained models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Edge-case dataset with invalid rows, a hot user, a hot movie and a large duplicate group."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with empty tables."""
    folder = tmp_path_factory.mktemp("empty")
    return write_tables(
        folder, ratings=[], movies=[], rating_feed=[], score_requests=[]
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so shuffle partitions stay separate, as they do at cluster scale."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def small_tasks(spark):
    """Lower the task size so small tables, like large ones, exceed the shuffle partition count."""
    spark.conf.set(TASK_BYTES_SETTING, str(20_000))
    yield
    spark.conf.unset(TASK_BYTES_SETTING)

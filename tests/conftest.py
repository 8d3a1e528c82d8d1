"""The session and the data folders. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from matchframe.runtime import TASK_ROWS_SETTING, clear_scratch
from matchframe.session import get_spark
from tests.support.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Limit UI history because thousands of small queries share one session.
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as a cluster would.
    session = get_spark("local[*,2]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    clear_scratch(session)


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_tasks(configure):
    """Return a function that sets the per-task row limit, so small groups exercise the large-group code paths."""
    return lambda max_rows: configure(TASK_ROWS_SETTING, str(max_rows))

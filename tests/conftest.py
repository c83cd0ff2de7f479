import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from recordloom.session import build_session, local_settings, temporary_settings
from recordloom.streaming.consumer import STATE_PARTITIONS_SETTING
from tests.support import awkward
from tests.support.conditions import LOW_THRESHOLD_CONF
from tests.support.tables import write_tables

# Every example runs Spark jobs, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    test_conf = {
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.ui.showConsoleProgress": "false",
    }
    state_store_conf = {STATE_PARTITIONS_SETTING: "2"}
    session = build_session(
        "local[*]", local_settings(cores=8, memory="2g") | test_conf | state_store_conf
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")

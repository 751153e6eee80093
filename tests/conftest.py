import os

import pytest

from strandwise.execution import BUDGET_SETTING
from strandwise.session import build_session
from tests.awkward_tables import write_awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_awkward_tables(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key: str, value) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_room_to_broadcast(configure):
    """Disable broadcasting so that every size-dependent step takes its large-input code path."""
    configure(BUDGET_SETTING, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(autouse=True)
def leaves_nothing_cached(request):
    session = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    yield
    if session:
        assert session.sparkContext._jsc.getPersistentRDDs().isEmpty()

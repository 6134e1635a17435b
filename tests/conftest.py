import os
from pathlib import Path

import pytest

from cirrolake.lake import GIB, Lake
from cirrolake.session import build_session, overridden


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("cirrolake tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the exported datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["small", "large"])
def any_lake(request, spark, tmp_path) -> Lake:
    """Run the test with a small lake and with one whose layout and query plans assume 100 TB of data."""
    if request.param == "small":
        return request.getfixturevalue("lake")
    request.getfixturevalue("no_broadcasts")
    return Lake(spark, str(tmp_path / "lake"), 100_000 * GIB)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

import os

import pytest

from ratewright.session import build_session
from tests.samples import make_edge_case_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose date logic that depends on the session time zone.
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables"
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def data_dir(request, awkward_dir):
    """Parametrize a test over the two small scale factors and the edge-case tables."""
    return (
        awkward_dir
        if request.param == "awkward"
        else f"{request.getfixturevalue('data_root')}/{request.param}"
    )

import os
import tempfile

import pytest

from chatlake.session import build_session
from chatlake.sources.tables import PARSE_TASKS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "chatlake-tests",
        master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g", PARSE_TASKS: "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="chatlake-test-")

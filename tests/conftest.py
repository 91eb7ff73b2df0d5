import os
import tempfile

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="strata-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 extract folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="strata-test-")

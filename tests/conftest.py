import os
import tempfile

import pytest

from market_movers.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on a local session; when no checkpoint folder is configured the library
    # takes a fresh local one.
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("market_movers tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")

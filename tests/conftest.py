import os
import tempfile

import pytest

from ordersync.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ordersync-tests-")
    s = build_session("ordersync-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": work,
                             "spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")

import os
import tempfile

import pytest

from tallyhouse.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tallyhouse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-ckpt-"))
    yield session


@pytest.fixture()
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="tallyhouse-wh-")
    spark.conf.set("tallyhouse.warehouse.dir", root)
    yield root
    spark.conf.unset("tallyhouse.warehouse.dir")

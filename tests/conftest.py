import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
runqc_session = __import__("runqc.session", fromlist=["build_session"])
build_session = runqc_session.build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session(
        "local[*]",
        "runqc-tests",
        8,
        {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="runqc-test-ckpt-")},
    )
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="runqc-test-")

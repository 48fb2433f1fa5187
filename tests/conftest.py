import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from feedlens.session import build_session

    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.driver.memory": "8g"})
    # Tests run without a cluster-provided checkpoint folder; use our own.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")

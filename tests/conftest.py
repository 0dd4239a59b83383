import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from stormcell.session import build_session, checkpoint_root
    s = build_session("local[4]", app_name="stormcell-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        checkpoint_root(s, tempfile.mkdtemp(prefix="stormcell-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    p = os.path.join(data_root, "odd")
    if not os.path.isdir(p):
        pytest.skip("no odd tables next to the scale folders")
    return p


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="stormcell-test-")

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from addrlabel.session import build_session

    s = build_session("local[*]", shuffle_partitions=8, app_name="addrlabel-tests",
                      extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="addrlabel-tests-")})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")

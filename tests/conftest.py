import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from roadpulse.session import build_session

    s = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def _dir(root, name):
    d = os.path.join(root, name)
    if not os.path.isdir(d):
        pytest.skip(f"no test tables in {d}")
    return d


@pytest.fixture(scope="session")
def sf001(data_root):
    return _dir(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return _dir(data_root, "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return _dir(data_root, request.param)

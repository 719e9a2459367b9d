import os
import tempfile
import time

import pytest

from marquee.session import build_session
from table_folders import scale_dir

os.environ["TZ"] = "UTC"
time.tzset()

# Python workers import the package from the repository root.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="marquee-test-ckpt-")
    s = build_session("marquee-tests", master="local[4]", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": ckpt,
                                  "spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return scale_dir("0.001")


@pytest.fixture(scope="session")
def medium():
    return scale_dir("0.01")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="marquee-test-out-")

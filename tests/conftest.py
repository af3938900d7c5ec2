import os
import tempfile

import pytest

from emporium.session import build_session
from tests.oracle import duck

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="emporium-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="emporium-tests-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("emporium.work.dir", os.path.join(scratch, "work"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="emporium-scratch-")


def dataset(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def duck_connections():
    cache = {}

    def get(name):
        if name not in cache:
            cache[name] = duck(dataset(name))
        return cache[name]

    return get

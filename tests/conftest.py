import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from packline.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="packline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from compare import data_dir

    return data_dir("odd")

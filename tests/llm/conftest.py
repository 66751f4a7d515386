import os

import pytest

from belated.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

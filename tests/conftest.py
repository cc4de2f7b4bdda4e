import os

import pytest

from cirrusguard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    """The folders whose tables the expected-result SQL is checked against."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"

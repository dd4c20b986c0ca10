import os
from pathlib import Path

import pytest

from fadewatch.session import local_session

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="fadewatch-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    # The "odd" copy (nulls, repeated rows and keys) sits beside the sized folders.
    return str(DATA_ROOT / "odd")

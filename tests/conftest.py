import os
from pathlib import Path

import pytest

from stockpilot.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="stockpilot-tests")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the landed tables at several scales (sf0.001, sf0.01,
    sf0.1) and the small `odd` copy with nulls and repeated rows."""
    return Path(os.environ["TEST_DATA_DIR"])

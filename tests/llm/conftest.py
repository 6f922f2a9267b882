import pytest

from stockpilot.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="corpus-tests")


@pytest.fixture
def texts(spark):
    """Makes a table of documents with columns whose names clash with those
    that operators add."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                     "doc_id long, text string, row string, n long")
    return make

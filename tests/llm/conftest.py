import pytest

from tablewright.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (5, 1, 0),
        (5, 1, 1),
        (4, 0, 0),
        (1, 1, 0),
        (2, None, None),
        (None, 1, 1),
        (77, 1, 1),
    ]
    items = [(1, None), (2, ""), (None, prose(70, 7)), (3, "?!"), (3, "?!")]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels, items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the code path for large tables."""
    config_keys = BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    for key in config_keys:
        spark.conf.set(key, -1)
    yield
    for key in config_keys:
        spark.conf.unset(key)

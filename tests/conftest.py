import os
from functools import cache

import pytest

from syntaxmill.scratch import CHECKPOINT_DIR_KEY
from syntaxmill.session import session_builder
from tests import odd_tables
from tests.brute_force.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("syntaxmill-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def result_of(spark):
    """Return a query runner that caches results per query and data directory across tests."""
    return cache(lambda query, folder: query(spark, folder).toArrow())


@pytest.fixture
def configure(spark):
    """Override Spark session config for a test and restore it on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Handwritten edge-case tables from `odd_tables`."""
    return Tables(odd_tables.write_all_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def sample():
    """Generated tables at the smallest scale factor."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample():
    """Generated tables that are large enough to measure accuracy on."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)

import os

import pytest

from homeledger.session import session_builder
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a daylight saving time zone to expose time zone dependence."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark config options, and restore the original values on teardown."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), **made_up_tables.awkward()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    files = made_up_tables.awkward()["extract_files"]
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), extract_files=files)


@pytest.fixture(scope="session")
def all_dirs(sample_dir, awkward_dir, empty_dir):
    return [sample_dir, awkward_dir, empty_dir]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)

import pytest

from hearthset import workspace
from hearthset.session import build_session
from tests.brute_force import BruteForce
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given():
    """The provided sf0.01 tables and their expected results."""
    return BruteForce(get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small handwritten edge-case tables and their expected results."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return BruteForce(str(data_dir))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return BruteForce(str(data_dir))


@pytest.fixture(params=["given", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(tmp_path):
    """Path to a temporary input directory for the test to populate."""
    return str(tmp_path / "in")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def own_shared_folder(tmp_path, monkeypatch):
    """Use a per-test shared directory, isolated from other applications' scratch tables."""
    shared_dir = str(tmp_path / "shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: shared_dir)
    return shared_dir


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config. The original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import local_session
from tests.support.tables import sample_folder, write_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_root():
    """Sample data for two leagues."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_root():
    """Sample data for twenty leagues."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates and invalid values."""
    return write_root(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    return write_root(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_root(request):
    """Parametrize a test over the sample, edge-case and empty data roots."""
    return request.getfixturevalue(f"{request.param}_root")


@pytest.fixture
def make_root(tmp_path_factory):
    """Return a factory that builds a data root from rows per table; omitted tables are empty."""
    return lambda **tables: write_root(tmp_path_factory.mktemp("records"), **tables)

"""Shared fixtures for the Spark session and input table directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from playhead.runtime import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Results must be in UTC regardless of the session time zone, so use an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about 15,000 events."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a realistic dataset that is large enough for model evaluation."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path to small edge-case tables covering ties, boundaries and unusual values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes input tables to a new directory, leaving omitted ones empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture(scope="module")
def cases(request, spark):
    """Yield a function that submits `check(session, **params)` for each selected test in a module.

    Query planning dominates jobs on small tables, so running them concurrently saves minutes. The
    function returns a mapping from test node ID to future.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    # PySpark initializes its callback server lazily, and that initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda check: {
        test.nodeid: pool.submit(check, spark.newSession(), **test.callspec.params)
        for test in tests
    }
    pool.shutdown(cancel_futures=True)

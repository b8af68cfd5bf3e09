"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from starmart.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys, beside the sized folders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="starmart-tests-")
    session = build_session(
        "local[4]",
        app_name="starmart-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=checkpoint,
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="starmart-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con

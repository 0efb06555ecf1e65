"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

PROJECT_TABLES = ("feed_actions", "message_actions", "feed_deliveries", "message_deliveries", "tsv_extracts", "cube_history", "experiments")


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from feedpulse.session import build_session

    session = build_session("feedpulse-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedpulse-tests-"))
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con

import glob
import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from vitrina.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("vitrina-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-tests-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="vitrina-test-", dir="/tmp")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file of ``root``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(frame) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in frame.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()]

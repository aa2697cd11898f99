"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders.  Checkpoints and artifacts go to a fresh folder under the
session's configured checkpoint folder, or under a new temporary folder when
none is configured.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

import pandas as pd
import pytest
from pyspark import SparkConf

from basinflow.session import build_session


def _checkpoint_base() -> str:
    configured = SparkConf().get("spark.checkpoint.dir", None)
    base = configured or tempfile.mkdtemp(prefix="basinflow-tests-")
    return f"{base.rstrip('/')}/basinflow-tests-{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app="basinflow-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": _checkpoint_base(),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def tmp_root(tmp_path) -> str:
    """A fresh folder for tables a test builds."""
    return str(tmp_path)


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 6) -> list[tuple]:
    """Rows of a pandas frame as sorted tuples, floats rounded, arrays as tuples."""
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(None if (x is None or (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x))) else _norm(x, digits) for x in rec))
    return sorted(out, key=repr)


def duckdb_result(root: str, sql: str, tables) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()

"""Shared fixtures: a local Spark session and DuckDB views over the source tables."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitchlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pitchlake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df) -> Counter:
    """Multiset of a Spark DataFrame's rows, doubles rounded to 6 places."""
    cols = df.columns
    return Counter(tuple(_norm(r[c], 6) for c in cols) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(x, 6) for x in r) for r in rel.fetchall())


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The DataFrame holds exactly the rows of ``sql`` run by DuckDB over ``folder``."""
    names, expected = sql_rows(duck(folder), sql)
    assert df.columns == names
    got = rows_of(df)
    assert got == expected, (
        f"only in Spark: {list((got - expected).items())[:3]}; "
        f"only in SQL: {list((expected - got).items())[:3]}")


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()

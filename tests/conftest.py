"""Shared fixtures: one local Spark session, the test table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package too (pandas state functions, stream sinks).
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)
if REPO not in sys.path:
    sys.path.insert(0, REPO)

INPUT_TABLES = [
    "post_captures", "listing_responses", "landing_files", "watch_list", "holiday_rules", "quality_checks", "hourly_listings", "capture_files"
]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy with NULLs, repeated rows and repeated keys, beside the scale folders."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from forum_warehouse.session import configure

    session = (
        SparkSession.builder.master("local[*]")
        .appName("forum_warehouse_tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fw-checkpoints-"))
    session.conf.set("forum_warehouse.root", tempfile.mkdtemp(prefix="fw-warehouse-"))
    yield session


@pytest.fixture()
def tmp_dir():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="fw-test-")


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (x is None, f"{x:.12g}" if isinstance(x, float) else str(x)) for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), doubles compared with a relative tolerance."""
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g.sort(key=_sort_key)
        e.sort(key=_sort_key)
    bad = [(x, y) for x, y in zip(g, e) if not _same(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

"""Shared fixtures: one local Spark session, the test-data folder, and a
comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from cohort_risk.session import build_session

TABLES = ("case_records", "score_uploads", "model_scores", "boost_rounds", "tree_nodes",
          "cluster_model")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app="cohort_risk_tests", master="local[4]", checkpoint_dir=f"{scratch}/checkpoints",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in os.listdir(folder):
        if t.endswith(".parquet"):
            con.execute(f"CREATE VIEW {t[:-8]} AS SELECT * FROM read_parquet('{folder}/{t}')")
    return con.execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    if isinstance(v, bool):
        return int(v)
    return v


def normalize(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same(spark_df, expected_rows, places=6):
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    want = normalize(expected_rows, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"

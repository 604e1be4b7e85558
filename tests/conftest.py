"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from adtrail.session import build_session

TABLES = [
    "impression_events",
    "click_events",
    "request_log",
    "topic_records",
    "impression_store",
    "pending_clicks",
    "ad_index",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="adtrail-test-")
    session = build_session(
        "local[4]",
        app_name="adtrail-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": work,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order with dates, lists and missing values made comparable."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.strftime("%Y-%m-%d")
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: v.isoformat()
                if isinstance(v, datetime.date)
                else (tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            )
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = normalise(got[list(expected.columns)])
    e = normalise(expected)
    for c in e.columns:
        gc, ec = g[c], e[c]
        if gc.dtype.kind == "f" or ec.dtype.kind == "f":
            same = np.isclose(gc.astype(float), ec.astype(float), equal_nan=True, rtol=1e-9, atol=1e-9)
        else:
            same = (gc.astype(object).where(gc.notna(), None) == ec.astype(object).where(ec.notna(), None)) | (
                gc.isna() & ec.isna()
            )
        assert bool(np.all(same)), f"column {c}: {int((~np.asarray(same)).sum())} rows differ"

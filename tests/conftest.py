"""Shared fixtures: one local Spark session, DuckDB over the same tables,
and an order-insensitive, tolerance-aware row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from cohortcast.session import build_session

TABLES = ("snapshots", "outcomes", "forecasts", "calendar", "cohort_rules", "events")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortcast-test-"))
    yield s


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def get(sf: str):
        if sf not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(sf)}/{t}.parquet'")
            cons[sf] = con
        return cons[sf]
    return get


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.6e}")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.6e}")
    return (5, str(v))


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, key=None, rel=1e-7):
    """Compare two lists of row tuples regardless of order. ``key`` (column
    positions) orders both sides; the default is every column."""
    got, want = [tuple(r) for r in got], [tuple(r) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    k = (lambda r: tuple(_norm(r[i]) for i in key)) if key else (lambda r: tuple(_norm(x) for x in r))
    got, want = sorted(got, key=k), sorted(want, key=k)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert _close(list(g), list(w), rel), f"rows differ:\n got {str(g)[:600]}\nwant {str(w)[:600]}"

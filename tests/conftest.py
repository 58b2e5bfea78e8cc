"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from hsledger.session import local_session
from hsledger.sources.tables import TABLES, table_path


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="hsledger-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="hsledger-test-ckpt-"))
    yield session
    session.stop()


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return _Approx(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


class _Approx:
    """A float that groups by a coarse key and compares with a relative tolerance."""

    def __init__(self, v: float):
        self.v = v

    def __repr__(self):
        return repr(self.v)


def _split(row):
    exact = tuple(None if isinstance(v, _Approx) else v for v in row)
    approx = tuple(v.v if isinstance(v, _Approx) else None for v in row)
    return exact, approx


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def compare_rows(got_rows, expected_rows):
    """Multiset comparison; floats compare with a tolerance. Returns (missing, unexpected)."""
    groups_g, groups_e = {}, {}
    for rows, groups in ((got_rows, groups_g), (expected_rows, groups_e)):
        for row in rows:
            exact, approx = _split(tuple(_norm(v) for v in row))
            groups.setdefault(exact, []).append(approx)
    missing, extra = [], []
    for key in set(groups_g) | set(groups_e):
        g = sorted(groups_g.get(key, []), key=lambda t: tuple((x is None, x or 0.0) for x in t))
        e = sorted(groups_e.get(key, []), key=lambda t: tuple((x is None, x or 0.0) for x in t))
        remaining = list(e)
        for item in g:
            for i, cand in enumerate(remaining):
                if all(_close(a, b) for a, b in zip(item, cand)):
                    del remaining[i]
                    break
            else:
                extra.append((key, item))
        missing.extend((key, item) for item in remaining)
    return missing, extra


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Compare a Spark result with expected rows as multisets, floats within a relative tolerance."""
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    missing, extra = compare_rows(got, expected_rows)
    if missing or extra:
        raise AssertionError(
            f"rows differ: spark={len(got)} expected={len(expected_rows)}\n"
            f"expected but missing: {missing[:5]}\nunexpected: {extra[:5]}"
        )
    return got

"""Shared fixtures: one local Spark session, the snapshot folders and a DuckDB helper.

The folder holding the sf0.001, sf0.01 and sf0.1 snapshots comes from the
environment variable TEST_DATA_DIR; tests that need it are skipped without it.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from marketlens.session import local_session
from marketlens.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=8, shuffle_partitions=8, app="marketlens-tests")
    # Tables written by the load, report and stream jobs go to a folder of this test run.
    session.conf.set("spark.marketlens.output.dir", str(tmp_path_factory.mktemp("output")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with every input table of ``folder`` registered as a view."""
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """The small snapshot with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def snapshots(data_dir):
    """Lazily opened DuckDB connections per snapshot name."""
    opened = {}

    def get(name: str):
        if name not in opened:
            opened[name] = duck_views(os.path.join(data_dir, name))
        return opened[name]

    yield get
    for con in opened.values():
        con.close()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_match(actual, expected, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert that two lists of row tuples are equal as bags (or lists), floats within tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x!r} != {y!r}"
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"

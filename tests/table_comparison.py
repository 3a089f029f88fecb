"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("listings", "listing_updates", "extract_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the listing tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(value):
    """Make a value hashable and comparable: lists to tuples, dicts/rows to tuples, floats kept."""
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_rows, duck_rows, float_tol: bool = True):
    """The two row lists hold the same rows, repeats included, in any order."""
    left = [norm(r) for r in spark_rows]
    right = [norm(r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    cl, cr = Counter(left), Counter(right)
    if cl == cr:
        return
    if not float_tol:
        raise AssertionError(f"differ: {list((cl - cr).items())[:3]} vs {list((cr - cl).items())[:3]}")
    rest_l = sorted((cl - cr).elements(), key=repr)
    rest_r = sorted((cr - cl).elements(), key=repr)
    unmatched = []
    for row in rest_l:
        hit = next((i for i, other in enumerate(rest_r) if _close(row, other)), None)
        if hit is None:
            unmatched.append(row)
        else:
            rest_r.pop(hit)
    assert not unmatched, f"rows only in Spark: {unmatched[:3]}; only in DuckDB: {rest_r[:3]}"


def compare_with_sql(df, folder: str, query: str):
    """Run ``query`` in DuckDB over ``folder`` and compare its rows with ``df`` as bags."""
    con = duck(folder)
    expected = con.execute(query).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == [d[0] for d in con.execute(query).description], "column names differ"
    assert_same_bag(actual, expected)

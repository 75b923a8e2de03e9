"""Comparing a Spark result with a DuckDB statement over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["pet_feed", "dim_customer", "dim_product", "dim_store", "dim_date", "dim_supplier",
          "fact_sales", "pet_feed_next"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits)
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "as_tuple") or hasattr(b, "as_tuple"):
        return a is not None and b is not None and float(a) == float(b)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """Rows equal as multisets (or lists), floats within a relative tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        key = lambda r: tuple((x is None, str(_norm(x, 6))) for x in r)
        actual = sorted(actual, key=key)
        expected = sorted(expected, key=key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert _close(x, y, rel), (a, e)


def multiset(rows):
    return Counter(tuple(r) for r in rows)

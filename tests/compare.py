"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(values, ordered: bool = False):
    out = [norm(tuple(r)) for r in values]
    return out if ordered else sorted(out, key=_key)


def assert_same(got, expected, ordered: bool = False):
    g, e = rows(got, ordered), rows(expected, ordered)
    if g != e:
        gs, es = set(map(_key, g)), set(map(_key, e))
        only_got = [r for r in g if _key(r) not in es][:5]
        only_exp = [r for r in e if _key(r) not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only in result: {only_got}; "
                             f"only expected: {only_exp}")

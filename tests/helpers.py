"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["points", "param_sets", "events", "point_lines", "areas", "area_labels", "label_lists", "links"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(tables_dir, sql)
    extra, missing = got - want, want - got
    assert not extra and not missing, f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]}"

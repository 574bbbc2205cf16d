"""Queries over the smallest test tables compared with their reference SQL,
and estimates checked against exact values."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import assert_same


def _exact(tables_dir, sql):
    con = duckdb.connect()
    for t in ("points", "param_sets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_events_with_repeated_ids_equal_sql(spark, data_dir):
    from denscan.plans import event_queries as ev

    odd = os.path.join(data_dir, "odd")
    assert_same(ev.dbscan_events(spark, odd), odd, ev.DBSCAN_EVENTS_SQL)

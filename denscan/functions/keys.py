"""Helpers for joins on group keys that may hold nulls.

Group keys (a dataset name, a free-text group key, an event type) can be
null, and a null key forms a group of its own.  Joins on them therefore use
null-safe equality, which Spark still plans as an equi-join (hash or
sort-merge on the key columns).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefixed(df: DataFrame, prefix: str, keep: list[str] | tuple = ()) -> DataFrame:
    """Rename every column except ``keep`` to ``prefix + name``."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])


def same_keys(left_cols: list[str], right_cols: list[str]) -> Column | None:
    """Null-safe equality of two column lists (None when both are empty)."""
    conds = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_cols, right_cols)]
    if not conds:
        return None
    return reduce(lambda a, b: a & b, conds)


def and_all(*conds: Column | None) -> Column:
    parts = [c for c in conds if c is not None]
    return reduce(lambda a, b: a & b, parts) if parts else F.lit(True)


def join_on(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on equally named columns with null-safe equality.

    The key columns of the result are the left side's.  Non-key column
    names must differ between the two sides.
    """
    tmp = {c: f"__r_{c}" for c in on}
    r = right.select(*[F.col(c).alias(tmp[c]) if c in tmp else F.col(c) for c in right.columns])
    cond = and_all(*[F.col(c).eqNullSafe(F.col(tmp[c])) for c in on])
    return left.join(r, cond, how).drop(*tmp.values())

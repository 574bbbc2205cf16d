"""Deterministic samples: the first n rows per group by a key.

``row_number() <= n`` over a group is planned by Spark with a group limit
applied before the shuffle (each task keeps at most n rows per group), so a
group holding a third of the table never moves more than n rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_n_by_key(df: DataFrame, groups: list[str], order: str, n: int) -> DataFrame:
    """Rows with the n smallest ``order`` values of each group (all of them
    when a group has fewer)."""
    w = Window.partitionBy(*groups).orderBy(order)
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__r")

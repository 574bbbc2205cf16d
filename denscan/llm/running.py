"""Running sums within groups of any size, without one task for a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from denscan.functions.keys import join_on


def running_start(
    df: DataFrame, groups: list[str], key: list[str], amount: Column, out: str, chunks: int = 1024
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows before a row in its group.

    The order is fixed but arbitrary: rows are dealt into ``chunks`` by a
    hash of ``key`` and sorted by ``key`` in each.  Every chunk is summed on
    its own, and the sums of whole chunks, at most ``chunks`` rows a group,
    give each chunk its start.  With an amount of one this numbers rows
    without gaps from 0.  Rows equal in ``key`` must be equal in ``amount``.
    """
    dealt = df.withColumns({"_chunk": F.pmod(F.xxhash64(*key), F.lit(chunks)), "_amount": amount.cast("long")})
    before = (Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(*before)
    starts = (
        dealt.groupBy(*groups, "_chunk")
        .agg(F.sum("_amount").alias("_sum"))
        .select(*groups, "_chunk", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*groups, "_chunk").orderBy(*key).rowsBetween(*before)
    rows = dealt.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return (
        join_on(rows, starts, [*groups, "_chunk"])
        .withColumn(out, F.col("_start") + F.col("_within"))
        .drop("_chunk", "_amount", "_start", "_within")
    )

"""Deal records into shards that hardly change when a shard is added.

Rendezvous hashing: every shard draws a number for the record's key, scaled
by the shard's weight, and the highest draw gets the record.  A new shard
takes exactly the records whose highest draw it now holds; no record moves
between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denscan.llm.running import running_start


def _draw(key: str, shard: int, weight: float) -> Column:
    """The shard's draw: -weight / ln(u), u uniform in (0, 1) by the key's hash."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))


def _winner(key: str, weights: Sequence[float]) -> Column:
    draws = [_draw(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0]).getField("shard")


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], added: float | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, and with ``added`` also ``grown_shard``.

    ``weights`` has one positive number for each shard; a shard gets its
    part of the records in proportion.  ``slot`` numbers a shard's records
    from 0 without gaps.  ``grown_shard`` is where the record would lie with
    one more shard of weight ``added``.  Equal keys share a shard, null keys
    too; an empty table stays empty.  Columns of these three names are
    replaced, all others are kept.
    """
    made = records.drop("shard", "slot", "grown_shard").withColumn("shard", _winner(key, weights))
    if added is not None:
        made = made.withColumn("grown_shard", _winner(key, [*weights, added]))
    return running_start(made, ["shard"], [key], F.lit(1), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write records with ``shard`` as one folder of Parquet files a shard."""
    sharded.write.partitionBy("shard").parquet(path)

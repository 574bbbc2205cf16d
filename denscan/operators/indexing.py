"""Dense 0-based positions within groups, computed without one task per group.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends a whole
group to one task; a group holding a third of the table would then run on
one core.  Instead:

1. range-partition by (keys, order) and checkpoint, so every partition holds
   a contiguous, stable slice of the order (a lost executor recomputes from
   the checkpoint, never re-samples the ranges);
2. number rows within each (partition, key) slice, whose size is bounded by
   the partition size;
3. count rows per (key, partition) – a table of at most partitions x keys
   rows – and turn the counts into offsets by a running sum over partitions;
4. position = offset of the slice + position inside the slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denscan.functions.keys import join_on
from denscan.session import checkpoint_root


def dense_index(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 0-based position of each row within its ``keys`` group
    in ``order`` (which must be unique within a group)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cached = df.repartitionByRange(n, *keys, *order).persist()
    ranged = cached.checkpoint(eager=True)
    cached.unpersist()
    ranged = ranged.withColumn("__pid", F.spark_partition_id())
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid", *keys).orderBy(*order)) - 1
    )
    counts = ranged.groupBy(*keys, "__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    res = join_on(local, offsets, keys + ["__pid"])
    return res.withColumn(out, (F.col("__off") + F.col("__local")).cast("bigint")).drop("__pid", "__local", "__off")

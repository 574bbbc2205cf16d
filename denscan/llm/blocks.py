"""Compare the rows of a group in blocks that fit one task.

Candidate searches deal rows into groups by a key and compare those that
share one.  A group can hold a third of all rows, so it is cut: its rows are
spread over blocks of bounded size, and every block of one side meets every
block of the other in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from denscan.session import materialize


def compare_blocks(
    homes: DataFrame,
    guests: DataFrame | None,
    keys: list[str],
    spread: str,
    compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    rows: int = 4096,
) -> DataFrame:
    """Bring together the ``homes`` and ``guests`` that agree in ``keys``.

    Both sides have the same columns.  ``compare`` gets a table of whole
    groups, one after the other, with a boolean column ``home``, and the
    first row of each group plus the table's length.  ``spread`` is the
    column whose hash deals the rows of a large group into blocks of about
    ``rows``; every home meets every guest of its keys exactly once.  Without
    ``guests`` the homes meet each other, those of one block repeatedly.
    """
    both = homes.withColumn("home", F.lit(True))
    if guests is not None:
        both = both.unionByName(guests.withColumn("home", F.lit(False)))
    counts = both.groupBy(*keys).agg(
        F.count_if("home").alias("_homes"), F.count_if(~F.col("home")).alias("_guests")
    )
    large = counts.where(F.greatest("_homes", "_guests") > rows).select(
        *keys, *[F.ceil(F.col(c) / rows).cast("int").alias(c) for c in ("_homes", "_guests")]
    )
    # At most one key for every `rows` rows; written, so that its size is known when the join is planned.
    large = materialize(large, "large_groups")
    blocks = {c: F.greatest(F.coalesce(F.col(c), F.lit(1)), F.lit(1)) for c in ("_homes", "_guests")}
    own_blocks, other_blocks = blocks["_homes"], blocks["_homes" if guests is None else "_guests"]
    if guests is not None:
        own_blocks = F.when(F.col("home"), own_blocks).otherwise(other_blocks)
        other_blocks = F.when(F.col("home"), other_blocks).otherwise(blocks["_homes"])
    dealt = both.join(large, keys, "left").select(
        *both.columns,
        F.pmod(F.xxhash64(spread), own_blocks).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias("_other"),
    )
    pair = (F.least("_own", "_other"), F.greatest("_own", "_other"))
    if guests is not None:
        pair = [F.when(F.col("home"), F.col(a)).otherwise(F.col(b)) for a, b in (("_own", "_other"), ("_other", "_own"))]
    dealt = dealt.withColumns({"_home_block": pair[0], "_guest_block": pair[1]}).drop("_own", "_other")
    group = [*keys, "_home_block", "_guest_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, group):
            yield from compare(table, starts)

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of whole groups, with the groups' bounds."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        rest = table.slice(starts[-1])
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def unite(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge linked rows: ``root`` names the first row of each row's component."""
    while True:
        a, b = root[one], root[other]
        apart = a != b
        if not apart.any():
            return
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up

"""Exact search for the highest inner products through a pivot-distance index.

Vectors of any length become points at one distance from the origin by an
added coordinate.  For a query, which gets 0 there, the highest product is
then the smallest distance.  Each vector is filed under its nearest pivot and
its distance from it, in rings of equally many vectors.  A query first looks
into the ring that holds itself.  The k-th best score so far bounds the distance
that can still matter.  Around every pivot the query then opens rings inwards
and outwards from its own distance, twice as many each time, and stops where the
triangle inequality rules out the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denscan.llm.blocks import compare_blocks
from denscan.llm.vectors import complete, matrix
from denscan.operators.indexing import dense_index
from denscan.session import materialize

#: Pivots are this many vectors, drawn by a hash of their keys.
PIVOTS = 32
#: Vectors of a ring.
RING_ROWS = 2048
#: Part of a distance that rounding may cost.
ROUNDING = 1e-9
#: Exact integers of double precision.
EXACT = 2.0**53


def quantized(vectors: DataFrame, scale: int, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` as whole numbers: floor(scale * x), x as double.

    Leaves out null and empty vectors and those with missing or non-finite
    components.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    return vectors.where(complete(vector)).select(F.col(key).alias("id"), whole.alias("vector"))


def _distances(points: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From the pivots, all with ``lift`` as the added coordinate (the last one of a pivot)."""
    squares = (points**2).sum(1) + lift**2
    products = points @ pivots[:, :-1].T + lift[:, None] * pivots[:, -1]
    return np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(1) - 2 * products, 0))


def _lift(points: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(longest - (points**2).sum(1), 0))


def build_index(vectors: DataFrame) -> tuple[DataFrame, np.ndarray, float]:
    """The index of ``vectors`` (id, vector), its pivots and the largest squared length.

    Adds ``pivot``, ``radius`` and ``ring``.  All vectors have one length.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.agg(F.max(squared)).first()[0] or 0.0
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    points = np.array([row["vector"] for row in drawn], float)
    pivots = np.column_stack([points, _lift(points, longest)]) if len(points) else np.zeros((1, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column(1)).astype(float)
            far = _distances(points, _lift(points, longest), pivots)
            nearest = far.argmin(1)
            columns = [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(far.min(1))]
            yield pa.record_batch(columns, names=["id", "vector", "pivot", "radius"])

    filed = vectors.mapInArrow(run, "id long, vector array<long>, pivot int, radius double")
    ranked = dense_index(filed, ["pivot"], ["radius", "id"], "rank")
    ring = F.floor(F.col("rank") / RING_ROWS).cast("int").alias("ring")
    return materialize(ranked.select("id", "vector", "pivot", "radius", ring), "pivot_index"), pivots, longest


def _best_in_group(table: pa.Table, starts: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best guests of every home of a group: query_id, vec_id, score."""
    ids, home = table.column("id").to_numpy(), table.column("home").to_numpy()
    for start, end in zip(starts[:-1], starts[1:]):
        own = home[start:end]
        if own.all() or not own.any():
            continue
        vectors, group = matrix(table.column("vector").slice(start, end - start)), ids[start:end]
        largest = np.abs(vectors.astype(float)).max() ** 2 * vectors.shape[1]
        vectors = vectors.astype(float) if largest < EXACT else vectors
        guests = np.flatnonzero(~own)
        guests = guests[np.argsort(group[guests], kind="stable")]
        queries = np.flatnonzero(own)
        for low in range(0, len(queries), 512):
            part = queries[low : low + 512]
            scores = (vectors[part] @ vectors[guests].T).astype(np.int64)
            scores[group[part][:, None] == group[guests]] = np.iinfo(np.int64).min
            best = np.argsort(~scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, 1)
            keep = found > np.iinfo(np.int64).min
            query = np.broadcast_to(group[part][:, None], best.shape)
            columns = [pa.array(x[keep]) for x in (query, group[guests][best], found)]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product.

    Both tables have ``id`` (a unique long) and ``vector`` (longs, one length
    for all); queries are rows of ``vectors`` and don't find themselves.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by the smaller id.  With fewer than ``k`` others, all return.
    """
    index, pivots, longest = build_index(vectors)
    keys = ["pivot", "ring"]
    search = {"keys": keys, "spread": "id", "schema": "query_id long, vec_id long, score long"}
    search["compare"] = lambda table, starts: _best_in_group(table, starts, k)
    filed = index.drop("radius")
    asked = filed.join(queries.select("id"), "id", "left_semi")
    first = materialize(compare_blocks(asked, filed, **search), "first_ring")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column(1)).astype(float)
            far = _distances(points, np.zeros(len(points)), pivots)
            columns = [np.repeat(batch.column(0).to_numpy(), len(pivots)), np.tile(np.arange(len(pivots), dtype=np.int32), len(points))]
            columns += [far.ravel(), np.repeat((points**2).sum(1), len(pivots))]
            yield pa.record_batch([pa.array(c) for c in columns], names=["id", "pivot", "far", "squared"])

    # The rings of a pivot cut all distances from it into ranges, one of which holds the query's.
    outwards = Window.partitionBy("pivot").orderBy("ring")
    rings = index.groupBy(*keys).agg(F.min("radius").alias("inner"), F.max("radius").alias("outer"))
    rings = materialize(rings.withColumn("next_inner", F.lead("inner").over(outwards)), "rings")
    starts = rings.select(F.col("pivot").alias("at"), F.col("ring").alias("start"), "inner", "next_inner")
    here = (F.col("start") == 0) | (F.col("far") >= F.col("inner"))
    here &= F.col("next_inner").isNull() | (F.col("far") < F.col("next_inner"))
    near = asked.select("id", "vector").mapInArrow(measure, "id long, pivot int, far double, squared double")
    near = near.join(starts, (F.col("pivot") == F.col("at")) & here)
    near = materialize(near.select("id", "pivot", "far", "squared", "start"), "pivot_distances")

    askers = asked.select("id", "vector", F.col("pivot").alias("own_pivot"), F.col("ring").alias("own_ring"))
    best = materialize(_ranked(first, k), "best")
    for step in count():
        floors = best.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        # Without k scores nothing is ruled out.
        limit = F.when(F.col("n") == k, F.sqrt(F.greatest(F.lit(0.0), F.col("squared") + longest - 2 * F.col("floor"))))
        slack = ROUNDING * (1 + F.col("far") + F.col("limit")) + 1e-6
        away = F.sequence(F.lit(2**step - 1), F.lit(2 ** (step + 1) - 2))
        ahead = near.join(floors, "id", "left").withColumn("limit", limit).withColumn("slack", slack)
        ahead = ahead.withColumn("away", F.explode(away)).withColumn(
            "ring", F.explode(F.array_distinct(F.array(F.col("start") - F.col("away"), F.col("start") + F.col("away"))))
        )
        within = (F.col("outer") >= F.col("far") - F.col("limit") - F.col("slack")) & (
            F.col("inner") <= F.col("far") + F.col("limit") + F.col("slack")
        )
        opened = ahead.join(rings, keys).where(F.col("limit").isNull() | within).select("id", *keys)
        opened = materialize(opened, "opened_rings")
        if opened.isEmpty():
            return best.select("query_id", "rank", "vec_id", "score")
        # Farther rings matter only around pivots where some ring was still near enough.
        near = materialize(near.join(opened.select("id", "pivot"), ["id", "pivot"], "left_semi"), "pivot_distances")
        own = (F.col("pivot") == F.col("own_pivot")) & (F.col("ring") == F.col("own_ring"))
        homes = opened.join(askers, "id").where(~own).select("id", "vector", *keys)
        guests = filed.join(opened.select(*keys).distinct(), keys, "left_semi").select("id", "vector", *keys)
        more = compare_blocks(homes, guests, **search)
        best = materialize(_ranked(best.drop("rank").unionByName(more), k), "best")

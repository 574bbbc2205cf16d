"""Mine hard negatives: rows of another label that come close to a positive.

All vectors are turned by one random rotation and kept as one bit for each
component, its sign, with the alignment: the cosine between the vector and
its signs.  For a query, counting bits gives the part of the inner product
that lies along the signs.  The rest is bounded by Cauchy-Schwarz, from the
lengths of what is left of both vectors, so every candidate has an interval
that surely holds its score.  Only candidates whose interval reaches the best
scores found so far are scored in whole numbers.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denscan.llm.blocks import compare_blocks
from denscan.llm.vectors import list_column, matrix
from denscan.session import materialize

#: Bits of a query's components.
QUERY_BITS = 6
#: Candidates with the highest estimates, scored first to learn what the others must reach.
PROBED = 64
#: Part of an interval that rounding may cost.
ROUNDING = 1e-9
#: Exact integers of double precision.
EXACT = 2.0**53


def rotation(length: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same for every call."""
    turned, scale = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))
    return turned * np.sign(np.diag(scale))


@dataclass(frozen=True)
class Codes:
    """One-bit codes of vectors: sign bits in words of 64, lengths, and alignments."""

    bits: np.ndarray
    norm: np.ndarray
    alignment: np.ndarray


def encode(vectors: np.ndarray, turn: np.ndarray) -> Codes:
    turned = vectors.astype(float) @ turn
    length = turned.shape[1]
    norm = np.sqrt((turned**2).sum(1))
    along = np.abs(turned).sum(1) / np.sqrt(length)
    signs = np.zeros((len(turned), -(-length // 64) * 64), np.uint8)
    signs[:, :length] = turned > 0
    bits = np.packbits(signs, axis=1, bitorder="little").view(np.uint64)
    return Codes(bits, norm, along / np.where(norm > 0, norm, 1))


def intervals(query: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimates of the inner products of a rotated ``query`` with coded vectors, and what bounds them.

    The query's components are rounded to a few bits, which are held as
    planes: a vector's sum over its positive signs is then a weighted count
    of bits.  The rounding is part of the bounds.
    """
    length = len(query)
    low, step = query.min(), max(np.ptp(query), 1e-300) / (2**QUERY_BITS - 1)
    levels = np.rint((query - low) / step).astype(np.uint64)
    rounded = low + step * levels
    planes = np.zeros((QUERY_BITS, codes.bits.shape[1] * 64), np.uint8)
    planes[:, :length] = levels >> np.arange(QUERY_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    positive = low * np.bitwise_count(codes.bits).sum(1, dtype=np.int64)
    for power, plane in enumerate(planes):
        positive = positive + step * 2**power * np.bitwise_count(codes.bits & plane).sum(1, dtype=np.int64)
    along = (2 * positive - rounded.sum()) / np.sqrt(length)

    size, lost = np.sqrt((query**2).sum()), np.sqrt(((query - rounded) ** 2).sum())
    aside = np.sqrt(np.maximum(size**2 - np.maximum(np.abs(along) - lost, 0) ** 2, 0))
    rest = np.sqrt(np.maximum(1 - codes.alignment**2, 0))
    estimate = codes.norm * codes.alignment * along
    slack = codes.norm * (codes.alignment * lost + rest * aside) + ROUNDING * (1 + codes.norm * size)
    return estimate, estimate - slack, estimate + slack


def scored(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; by floating point only where that is exact."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if largest < EXACT:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def best_within(
    query: np.ndarray, turned: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: Codes,
    ranges: list[tuple[float, float]], k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores the ``k`` rows with the highest scores in it: their places and scores.

    Equal scores go by the smaller id.
    """
    estimate, low, high = intervals(turned, codes)
    score = np.full(len(ids), np.iinfo(np.int64).min)
    open_ = np.zeros(len(ids), bool)
    for bottom, top in ranges:
        open_ |= (high >= bottom) & (low <= top)
    first = np.flatnonzero(open_)
    if len(first) > PROBED:
        first = first[np.argpartition(-estimate[first], PROBED)[:PROBED]]
    score[first] = scored(vectors[first], query)
    open_[first] = False
    needed = np.zeros(len(ids), bool)
    for bottom, top in ranges:
        inside = np.sort(score[first][(score[first] >= bottom) & (score[first] <= top)])
        floor = inside[-k] if len(inside) >= k else bottom
        needed |= open_ & (high >= floor) & (low <= top)
    rest = np.flatnonzero(needed)
    score[rest] = scored(vectors[rest], query)
    rows = np.concatenate([first, rest])
    found = []
    for bottom, top in ranges:
        inside = rows[(score[rows] >= bottom) & (score[rows] <= top)]
        inside = inside[np.lexsort((ids[inside], -score[inside]))[:k]]
        found.append((inside, score[inside]))
    return found


def _compare(turn: np.ndarray, k: int, percent: tuple[int, int] | None):
    """Compares anchors (homes) with all rows of a block.

    Without ``percent`` it finds the best rows of the anchor's label, else the
    best of other labels whose scores are that part of each positive's.
    """
    def run(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = {name: table.column(name).to_numpy() for name in ("id", "label", "home", "norm", "alignment")}
        positives = table.column("positives")
        for start, end in zip(starts[:-1], starts[1:]):
            ids, label, home, norm, alignment = (values[start:end] for values in columns.values())
            homes, guests = np.flatnonzero(home), np.flatnonzero(~home)
            if not len(homes) or not len(guests):
                continue
            vectors = matrix(table.column("vector").slice(start, end - start))
            bits = matrix(table.column("bits").slice(start, end - start)).view(np.uint64)
            codes = Codes(bits[guests], norm[guests], alignment[guests])
            turned = vectors[homes].astype(float) @ turn
            near, guest_ids, guest_label = vectors[guests], ids[guests], label[guests]
            out = []
            for i, query in enumerate(homes):
                if percent is None:
                    mine, targets = guest_ids != ids[query], [None]
                    ranges = [(-np.inf, np.inf)]
                else:
                    mine, targets = guest_label != label[query], positives[start + int(query)].as_py() or []
                    # Whole scores s with least * p <= 100 * s <= most * p.
                    ranges = [(-(-percent[0] * p // 100), percent[1] * p // 100) for p in targets]
                if not len(targets):
                    continue
                pick = np.flatnonzero(mine)
                own = Codes(codes.bits[pick], codes.norm[pick], codes.alignment[pick])
                best = best_within(vectors[query], turned[i], near[pick], guest_ids[pick], own, ranges, k)
                for positive, (rows, score) in zip(targets, best):
                    out += [(ids[query], positive, other, s) for other, s in zip(guest_ids[pick][rows], score)]
            if out:
                found = [pa.array(values, pa.int64()) for values in zip(*out)]
                yield pa.record_batch(found, names=["anchor_id", "positive_score", "other_id", "score"])

    return run


FOUND = "anchor_id long, positive_score long, other_id long, score long"


def coded(vectors: DataFrame, turn: np.ndarray) -> DataFrame:
    """``vectors`` (id, label, vector) with their codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = encode(matrix(batch.column(2)), turn)
                columns = [*batch.columns, list_column(codes.bits.view(np.int64)), pa.array(codes.norm), pa.array(codes.alignment)]
                yield pa.record_batch(columns, names=["id", "label", "vector", "bits", "norm", "alignment"])

    schema = "id long, label long, vector array<long>, bits array<long>, norm double, alignment double"
    return vectors.select("id", F.col("label").cast("long"), "vector").mapInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``vectors`` has ``id`` (a unique long), ``label`` and ``vector`` (longs,
    one length for all); ``anchors`` has the ``id`` of the rows to mine for.
    An anchor's positives are the ``positives`` other rows of its label with
    the highest inner product.  Its negatives are the ``negatives`` best rows
    of other labels whose product is ``least`` to ``most`` percent of the
    positive's.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without a label take no
    part.  Anchors without positives, and positives without negatives, have
    no rows.
    """
    vectors = vectors.where(F.col("label").isNotNull())
    first = vectors.select(F.size("vector")).first()
    turn = rotation(first[0] if first else 1)
    index = materialize(coded(vectors, turn), "sign_codes").withColumn("positives", F.lit(None).cast("array<long>"))
    asked = index.join(anchors.select("id"), "id", "left_semi")

    same = compare_blocks(asked, index, ["label"], "id", _compare(turn, positives, None), FOUND)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    same = same.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    same = materialize(same.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives with one score have the same negatives, so each score is asked for once.
    wanted = same.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives"))
    asked = asked.drop("positives").join(wanted, "id").withColumn("all", F.lit(0))
    other = compare_blocks(
        asked.select(*index.columns, "all"), index.withColumn("all", F.lit(0)), ["all"], "id", _compare(turn, negatives, (least, most)), FOUND
    )
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "other_id")
    other = other.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return same.join(other, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

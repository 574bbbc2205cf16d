"""Grids, greedy boxes, k-th neighbour distances and the partitioned jobs
on small made-up point sets, checked against brute-force versions."""

from __future__ import annotations

import math
import random
from time import process_time

import numpy as np
from pyspark.sql import functions as F
from denscan.operators.discs import kth_squared


def _points(spark, coords, eps, min_pts, unit=100.0, dataset="d"):
    rows = [(i, dataset, int(x), int(y)) for i, (x, y) in enumerate(coords)]
    df = spark.createDataFrame(rows, "point_id bigint, dataset string, x bigint, y bigint")
    return (df.withColumn("eps", F.lit(float(eps))).withColumn("min_pts", F.lit(int(min_pts)))
            .withColumn("grid_unit", F.lit(float(unit))))


def _brute_kdist(coords, k):
    out = []
    for i, (x, y) in enumerate(coords):
        d = sorted(math.hypot(x - a, y - b) for j, (a, b) in enumerate(coords) if j != i)
        out.append(None if len(d) < k else (0.0 if k == 0 else d[k - 1]))
    return out


def test_kth_distances_compare_dense_points_without_shuffling_pairs():
    rng = np.random.default_rng(8)
    x, y = np.unique(rng.integers(0, 3000, (60_000, 2)), axis=0).T
    began = process_time()
    squared = kth_squared(x, y, x, y, np.ones(len(x), int), 4, 1000.0)
    assert process_time() - began < 20  # all pairs within reach would be 1e9
    some = np.arange(0, len(x), 997)
    assert np.array_equal(squared[some], np.sort((x - x[some, None]) ** 2 + (y - y[some, None]) ** 2, axis=1)[:, 4])

"""Text folders to labels, strict loading and cluster outlines, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pytest

from denscan.operators.outlines import convex_outlines


def test_outlines(spark):
    rng = np.random.default_rng(3)
    cloud = [(1, int(x), int(y)) for x, y in rng.integers(-3000, 3000, (400, 2))]
    rows = cloud + [(2, i, 2 * i) for i in range(-5, 2000, 7)] + [(3, 4, 4)] * 3 + [(4, x, y) for x in range(3) for y in range(3)]
    got = convex_outlines(spark.createDataFrame(rows, "c long, x long, y long"), ["c"]).orderBy("c", "vertex_no").collect()
    corners = {c: [(r.x, r.y) for r in got if r.c == c] for c in range(1, 5)}
    assert corners[2] == [(-5, -10), (1997, 3994)]
    assert corners[3] == [(4, 4)] and corners[4] == [(0, 0), (2, 0), (2, 2), (0, 2)]
    hull = corners[1]
    assert hull[0] == min((x, y) for _, x, y in cloud)
    for (ax, ay), (bx, by) in zip(hull, hull[1:] + hull[:1]):  # every other point lies to the left of an edge
        sides = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for _, x, y in cloud if (x, y) not in ((ax, ay), (bx, by))]
        assert min(sides) >= 0
        assert all(s > 0 for s, p in zip(sides, [p[1:] for p in cloud if p[1:] not in ((ax, ay), (bx, by))]) if p in hull)

"""Convex outlines of clusters.

The hull of a set is the hull of the hulls of its parts.  So each cluster is
first cut into strips of bounded width, where only the lowest and highest
point on every x can be a corner, and the few corners of all strips give the
outline.  No task sees a whole cluster.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Different x values of a strip.
STRIP = 1024


def _hulls(points: DataFrame, groups: list[str]) -> DataFrame:
    """Corners of each group's hull: groups, vertex_no, x, y."""
    schema = StructType([points.schema[g] for g in groups]).add("vertex_no", "integer").add("x", "long").add("y", "long")

    def hull(rows: pd.DataFrame) -> pd.DataFrame:
        def chain(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
            corners: list[tuple[int, int]] = []
            for x, y in points:
                while len(corners) > 1:
                    (ax, ay), (bx, by) = corners[-2:]
                    if (bx - ax) * (y - ay) > (by - ay) * (x - ax):  # a turn to the left
                        break
                    corners.pop()
                corners.append((x, y))
            return corners

        points = sorted(set(zip(rows["x"].tolist(), rows["y"].tolist())))
        corners = chain(points)[:-1] + chain(points[::-1])[:-1] or points
        out = pd.DataFrame(corners, columns=["x", "y"])
        out.insert(0, "vertex_no", range(len(out)))
        for g in reversed(groups):
            out.insert(0, g, [rows[g].iloc[0]] * len(out))
        return out

    return points.groupBy(*groups).applyInPandas(hull, schema)


def convex_outlines(members: DataFrame, keys: list[str]) -> DataFrame:
    """Corners of the convex hull of each group of ``members`` (keys, x, y).

    Returns keys, vertex_no, x, y: counter-clockwise from the corner with the
    smallest x, then y.  Points along an edge are no corners; points on one
    line give its two ends, a single coordinate gives one row.
    """
    ends = members.groupBy(*keys, "x").agg(F.min("y").alias("low"), F.max("y").alias("high"))
    ends = ends.select(*keys, F.floor(F.col("x") / STRIP).alias("strip"), "x", F.explode(F.array("low", "high")).alias("y"))
    return _hulls(_hulls(ends, [*keys, "strip"]).select(*keys, "x", "y"), keys)

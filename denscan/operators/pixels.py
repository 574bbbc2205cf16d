"""A labelled scatter plot as coloured pixels at several zoom levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denscan.functions.keys import join_on
from denscan.operators.areas import extents
from denscan.operators.dbscan import NOISE

#: Pixels a side at zoom 0; each further zoom has twice as many.
PLOT_PIXELS = 256


def cluster_pixels(labels: DataFrame, keys: list[str], zooms: int = 6) -> DataFrame:
    """Pixels with points: keys, zoom, px, py, cluster_id, n_points, n_noise.

    ``labels``: keys, x, y, cluster_id.  A group's plot is the square from its
    least x and y that just holds all its points.  A pixel shows the cluster
    with most points in it (ties: the smallest), or -1 if all are noise.

    Points are counted once, on the finest pixels.  Pixels nest, so the coarser
    ones follow from those counts.
    """
    frame = extents(labels, keys)
    side = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min")) + 1
    placed = join_on(labels, frame.select(*keys, "x_min", "y_min", side.alias("side")), keys)
    width = PLOT_PIXELS << (zooms - 1)
    fine = [F.expr(f"({axis} - {axis}_min) * {width}L div side").alias(f"p{axis}") for axis in "xy"]
    counts = placed.select(*keys, *fine, "cluster_id").groupBy(*keys, "px", "py", "cluster_id").agg(F.count("*").alias("n"))

    levels = F.array(*[
        F.struct(F.lit(zoom).alias("zoom"), *[F.shiftright(p, zooms - 1 - zoom).cast("int").alias(p) for p in ("px", "py")]) for zoom in range(zooms)
    ])
    pixel = [*keys, "zoom", "px", "py"]
    counts = counts.select(*keys, "cluster_id", "n", F.inline(levels)).groupBy(*pixel, "cluster_id").agg(F.sum("n").alias("n"))
    noise = F.col("cluster_id") == NOISE
    most = F.max(F.when(~noise, F.struct("n", (-F.col("cluster_id")).alias("minus_id"))))
    pixels = counts.groupBy(*pixel).agg(most.alias("most"), F.sum("n").alias("n_points"), F.sum(F.when(noise, F.col("n")).otherwise(0)).alias("n_noise"))
    return pixels.select(*pixel, F.coalesce(-F.col("most.minus_id"), F.lit(NOISE)).cast("bigint").alias("cluster_id"), "n_points", "n_noise")

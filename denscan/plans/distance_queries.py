"""How far clusters and noise lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.functions.keys import join_on
from denscan.operators.nearest import nearest_other
from denscan.plans.point_queries import labeled_points
from denscan.plans.sql_blocks import CLEAN_POINTS_CTE, CLEAN_PTS, dbscan_ctes, with_ctes
from denscan.session import materialize

KEYS = ["dataset"]


def _labels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All labelled points, and the cores among them."""
    labels = labeled_points(spark, tables_dir).select("point_id", "dataset", "x", "y", "cluster_id", "is_core")
    labels = materialize(labels, "labels")
    return labels, labels.where("is_core")


def noise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every noise point with the nearest cluster of its dataset and how far
    its nearest core is; both null where a dataset has no core."""
    labels, cores = _labels(spark, tables_dir)
    noise = labels.where("cluster_id = -1").drop("cluster_id", "is_core")
    # Points on one coordinate ask once.
    asked = noise.select("dataset", "x", "y").distinct().withColumn("ask", F.struct("x", "y"))
    near = nearest_other(asked.withColumn("own", F.lit(None).cast("bigint")), cores, KEYS)
    near = near.select("dataset", F.col("ask.x").alias("x"), F.col("ask.y").alias("y"), "cluster_id", F.sqrt("squared").alias("dist"))
    return join_on(noise, near, ["dataset", "x", "y"], "left").select("point_id", "dataset", "x", "y", "cluster_id", "dist")


NOISE_DISTANCES_SQL = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes(CLEAN_PTS)) + """
, core AS (SELECT p.g, p.x, p.y, l.cluster_id FROM pts p JOIN labels l USING (pk) WHERE l.is_core),
noise AS (SELECT p.* FROM pts p JOIN labels l USING (pk) WHERE l.cluster_id = -1),
near AS (
  SELECT n.pk, min({'d': (n.x - c.x) * (n.x - c.x) + (n.y - c.y) * (n.y - c.y), 'c': c.cluster_id}) AS m
  FROM noise n JOIN core c ON c.g = n.g GROUP BY n.pk)
SELECT n.id AS point_id, n.g AS dataset, n.x, n.y, m.c AS cluster_id, sqrt(m.d) AS dist FROM noise n LEFT JOIN near USING (pk)"""


def cluster_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cluster with the nearest other cluster of its dataset and the
    least distance between their cores; both null for an only cluster."""
    _, cores = _labels(spark, tables_dir)
    own = F.col("cluster_id")
    near = nearest_other(cores.select("dataset", own.alias("ask"), own.alias("own"), "x", "y"), cores, KEYS)
    near = near.select("dataset", F.col("ask").alias("asked"), F.col("cluster_id").alias("nearest_id"), F.sqrt("squared").alias("gap"))
    clusters = cores.select("dataset", "cluster_id", own.alias("asked")).distinct()
    return join_on(clusters, near, ["dataset", "asked"], "left").select("dataset", "cluster_id", "nearest_id", "gap")


CLUSTER_GAPS_SQL = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes(CLEAN_PTS)) + """
, core AS (SELECT DISTINCT p.g, p.x, p.y, l.cluster_id AS c FROM pts p JOIN labels l USING (pk) WHERE l.is_core),
near AS (
  SELECT a.c, min({'d': (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), 'c': b.c}) AS m
  FROM core a JOIN core b ON a.g = b.g AND a.c <> b.c GROUP BY a.c)
SELECT k.g AS dataset, k.c AS cluster_id, m.c AS nearest_id, sqrt(m.d) AS gap
FROM (SELECT DISTINCT g, c FROM core) k LEFT JOIN near USING (c)"""

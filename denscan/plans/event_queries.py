"""Queries over the shared event table seen as 2-D points.

An event becomes the point (minutes since 2024-01-01, value in cents); the
points are the distinct (event_id, x, y).  eps = 200 and min_pts = 4.
Cluster ids are the smallest core event_id of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.operators import summary
from denscan.operators.dbscan import dbscan
from denscan.plans.sql_blocks import EVENT_POINTS_CTE, dbscan_ctes, with_ctes
from denscan.sources.points import event_points, read_table

EVENT_EPS = 200.0
EVENT_MIN_PTS = 4


def _points(spark: SparkSession, tables_dir: str, by_type: bool) -> DataFrame:
    pts = event_points(read_table(spark, tables_dir, "events"))
    cols = ["event_type", "event_id", "x", "y"] if by_type else ["event_id", "x", "y"]
    return (
        pts.select(*cols).distinct()
        .withColumn("eps", F.lit(EVENT_EPS))
        .withColumn("min_pts", F.lit(EVENT_MIN_PTS))
    )


def dbscan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clustering of all events as points of time versus value."""
    out = dbscan(_points(spark, tables_dir, False), [], "event_id")
    return out.select("event_id", "x", "y", "cluster_id", "is_core")


_EV_PTS = f"""
  SELECT row_number() OVER (ORDER BY event_id, x, y) AS pk, 1 AS g, event_id AS id, x, y,
         {EVENT_EPS} AS eps, {EVENT_MIN_PTS} AS min_pts
  FROM (SELECT DISTINCT event_id, x, y FROM ev)"""

DBSCAN_EVENTS_SQL = with_ctes(EVENT_POINTS_CTE, dbscan_ctes(_EV_PTS)) + """
SELECT p.id AS event_id, p.x, p.y, l.cluster_id, l.is_core FROM pts p JOIN labels l USING (pk)"""


def dbscan_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent clustering of the events of each event type (a null
    type forms its own group)."""
    out = dbscan(_points(spark, tables_dir, True), ["event_type"], "event_id")
    return out.select("event_type", "event_id", "x", "y", "cluster_id", "is_core")


_EV_TYPE_PTS = f"""
  SELECT row_number() OVER (ORDER BY event_type, event_id, x, y) AS pk, event_type AS g, event_id AS id, x, y,
         {EVENT_EPS} AS eps, {EVENT_MIN_PTS} AS min_pts
  FROM (SELECT DISTINCT event_type, event_id, x, y FROM ev)"""

DBSCAN_EVENTS_BY_TYPE_SQL = with_ctes(EVENT_POINTS_CTE, dbscan_ctes(_EV_TYPE_PTS)) + """
SELECT p.g AS event_type, p.id AS event_id, p.x, p.y, l.cluster_id, l.is_core
FROM pts p JOIN labels l USING (pk)"""


def events_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event cluster: representative core (most neighbours, ties to the
    smallest event_id, then x, y), its neighbour count and member count."""
    members = dbscan(_points(spark, tables_dir, False), [], "event_id", border="all", exact_counts=True)
    return summary.cluster_summary(members, [], "event_id")


EVENTS_CLUSTER_SUMMARY_SQL = with_ctes(EVENT_POINTS_CTE, dbscan_ctes(_EV_PTS)) + """
, members AS (
  SELECT p.pk, p.id, p.x, p.y, c.lbl AS cluster_id, TRUE AS is_core, n.n AS n_neighbors
  FROM pts p JOIN cc c USING (pk) JOIN counts n USING (pk)
  UNION ALL
  SELECT p.pk, p.id, p.x, p.y, b.cluster_id, FALSE, n.n
  FROM pts p JOIN blinks b USING (pk) JOIN counts n USING (pk))
SELECT cluster_id,
       arg_max(id, (n_neighbors, -id, -x, -y)) FILTER (WHERE is_core) AS rep_id,
       arg_max(x, (n_neighbors, -id, -x, -y)) FILTER (WHERE is_core) AS rep_x,
       arg_max(y, (n_neighbors, -id, -x, -y)) FILTER (WHERE is_core) AS rep_y,
       max(n_neighbors) FILTER (WHERE is_core) AS n_neighbors,
       count(DISTINCT (id, x, y)) AS n_points
FROM members GROUP BY cluster_id"""

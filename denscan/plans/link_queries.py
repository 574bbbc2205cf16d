"""Queries over the point link graph (links: src, dst).

Edges are undirected; repeated rows, reversed copies and self-loops add
nothing to connectivity, and a row with a null dst still makes its src a
vertex.  A few hub vertices are linked from everywhere, so every step is an
aggregation or a join that Spark splits by key (with adaptive skew
handling), never a per-vertex list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.operators.components import connected_components
from denscan.session import new_work_dir
from denscan.sources.points import read_table

HUB_DEGREE = 1000


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a < b) of the link graph."""
    e = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _vertices(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("src").alias("vertex")).unionByName(links.select(F.col("dst").alias("vertex")))
    return ends.where(F.col("vertex").isNotNull()).distinct()


def _degrees(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("a").alias("vertex")).unionByName(pairs.select(F.col("b").alias("vertex")))
    return both.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def link_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree (distinct other vertices) and row count of every vertex."""
    links = read_table(spark, tables_dir, "links")
    rows = links.select(F.col("src").alias("vertex")).unionByName(
        links.where(F.col("dst") != F.col("src")).select(F.col("dst").alias("vertex"))
    ).where(F.col("vertex").isNotNull())
    n_rows = rows.groupBy("vertex").agg(F.count(F.lit(1)).alias("n_rows"))
    deg = _degrees(_pairs(links))
    out = n_rows.join(deg, "vertex", "left")
    return out.select(
        F.col("vertex").alias("vertex_id"), F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"), "n_rows"
    )


LINK_DEGREES_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
d AS (SELECT v, count(*) AS degree FROM (SELECT a AS v FROM p UNION ALL SELECT b FROM p) GROUP BY v),
r AS (SELECT v, count(*) AS n_rows FROM (
        SELECT src AS v FROM links UNION ALL SELECT dst FROM links WHERE dst <> src) WHERE v IS NOT NULL GROUP BY v)
SELECT r.v AS vertex_id, coalesce(d.degree, 0) AS degree, r.n_rows FROM r LEFT JOIN d USING (v)"""


def link_components(links: DataFrame, state_dir: str | None = None) -> DataFrame:
    """vertex, component (smallest vertex of its component) for every vertex."""
    return connected_components(
        links.select("src", "dst"), vertices=_vertices(links), state_dir=state_dir
    )


def link_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connected component: vertices, distinct edges, whether it holds
    a hub (a vertex with more than 1000 distinct neighbours)."""
    links = read_table(spark, tables_dir, "links")
    comp = link_components(links)
    pairs = _pairs(links)
    deg = _degrees(pairs)
    per_vertex = comp.join(deg, "vertex", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.max(F.coalesce(F.col("degree"), F.lit(0)) > HUB_DEGREE).alias("has_hub"),
    )
    edges = pairs.join(comp.select(F.col("vertex").alias("a"), "component"), "a").groupBy("component").agg(
        F.count(F.lit(1)).alias("n_edges")
    )
    out = per_vertex.join(edges, "component", "left")
    return out.select(
        F.col("component").alias("component_id"), "n_vertices",
        F.coalesce(F.col("n_edges"), F.lit(0)).cast("bigint").alias("n_edges"), "has_hub",
    )


_LINK_CC = """
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
und AS (SELECT a, b FROM p UNION ALL SELECT b, a FROM p),
verts AS (SELECT src AS v FROM links UNION SELECT dst FROM links WHERE dst IS NOT NULL),
cc(v, lbl) USING KEY (v) AS (
  SELECT v, v FROM verts
  UNION
  SELECT u.b AS v, min(w.lbl) AS lbl
  FROM cc w JOIN und u ON u.a = w.v
  JOIN recurring.cc r ON r.v = u.b
  GROUP BY u.b, r.lbl HAVING min(w.lbl) < r.lbl)"""

LINK_COMPONENT_SIZES_SQL = "WITH RECURSIVE " + _LINK_CC + """
, d AS (SELECT a AS v, count(*) AS degree FROM und GROUP BY a),
pv AS (SELECT cc.lbl, count(*) AS n_vertices, bool_or(coalesce(d.degree, 0) > 1000) AS has_hub
       FROM cc LEFT JOIN d ON d.v = cc.v GROUP BY cc.lbl),
pe AS (SELECT cc.lbl, count(*) AS n_edges FROM p JOIN cc ON cc.v = p.a GROUP BY cc.lbl)
SELECT pv.lbl AS component_id, n_vertices, coalesce(n_edges, 0) AS n_edges, has_hub
FROM pv LEFT JOIN pe USING (lbl)"""


def links_components_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Restartable components job: each round's labels are written to
    ``state_dir`` (a rerun with the same folder resumes from the last
    finished round), and the vertex-to-component table is written to
    ``output_dir`` (replaced on rerun).  Returns the written table."""
    links = read_table(spark, tables_dir, "links")
    state_dir = state_dir or new_work_dir(spark, "links_components_state")
    output_dir = output_dir or new_work_dir(spark, "links_components")
    comp = link_components(links, state_dir)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = comp.join(sizes, "component").select(
        F.col("vertex").alias("vertex_id"), F.col("component").alias("component_id"), "component_size"
    )
    out.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


LINKS_COMPONENTS_JOB_SQL = "WITH RECURSIVE " + _LINK_CC + """
SELECT v AS vertex_id, lbl AS component_id, count(*) OVER (PARTITION BY lbl) AS component_size FROM cc"""

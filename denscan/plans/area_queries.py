"""Runnable queries about spatial partitioning: uniform grids, data-driven
boxes and how many points each area holds.

Grids are derived per parameter set from the extent of its dataset's clean
points; the stored ``areas`` table holds ready-made rectangles (grid and
box layouts) that are matched by a bucketed range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.operators.areas import assign_grid, extents, grid_areas, grid_shape, range_join_areas
from denscan.operators.boxes import box_bounds as box_rectangles
from denscan.operators.boxes import eps_boxes
from denscan.plans.common import clean_points_of, clustering_input
from denscan.plans.sql_blocks import BOXES_CTE, CLEAN_POINTS_CTE, with_ctes
from denscan.sources.points import read_table

_PARAM_COLS = ["param_id", "dataset", "eps", "grid_unit"]


def _shapes_per_param(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid shape of every parameter set whose dataset has clean points."""
    ext = extents(clean_points_of(spark, tables_dir), ["dataset"])
    params = read_table(spark, tables_dir, "param_sets").select(*_PARAM_COLS)
    return grid_shape(params.join(ext, "dataset"))


def grid_areas_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform overlapping grid of each parameter set over its dataset's
    extent: cells of side grid_unit from (x_min, y_min), widened by eps."""
    areas = grid_areas(_shapes_per_param(spark, tables_dir), ["param_id"])
    return areas.select("param_id", "area_index", "x_start", "x_end", "y_start", "y_end")


_GRID_CTE = """
ext AS (SELECT dataset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
        FROM clean GROUP BY dataset),
shape AS (
  SELECT p.param_id, p.dataset, p.eps, p.grid_unit AS u, e.x_min, e.y_min,
         greatest(1, CAST(ceil((e.x_max - e.x_min) / p.grid_unit) AS BIGINT)) AS nx,
         greatest(1, CAST(ceil((e.y_max - e.y_min) / p.grid_unit) AS BIGINT)) AS ny
  FROM param_sets p JOIN ext e USING (dataset)),
grid AS (
  SELECT s.param_id, s.dataset, xi * s.ny + yi AS area_index, xi, yi, s.nx, s.ny, s.x_min, s.y_min, s.u,
         s.x_min + xi * s.u - s.eps AS x_start, s.x_min + (xi + 1) * s.u + s.eps AS x_end,
         s.y_min + yi * s.u - s.eps AS y_start, s.y_min + (yi + 1) * s.u + s.eps AS y_end
  FROM shape s, range(s.nx) t1(xi), range(s.ny) t2(yi))"""

GRID_AREAS_SQL = with_ctes(CLEAN_POINTS_CTE, _GRID_CTE) + """
SELECT param_id, area_index, x_start, x_end, y_start, y_end FROM grid"""


def _memberships(spark: SparkSession, tables_dir: str, first_only: bool) -> DataFrame:
    if first_only:
        pts = clustering_input(spark, tables_dir)
        ext = extents(pts, ["dataset"])
        pts = grid_shape(pts.join(ext.drop("n_points"), "dataset"))
    else:
        pts = clean_points_of(spark, tables_dir).join(_shapes_per_param(spark, tables_dir).drop("n_points"), "dataset")
    return assign_grid(pts)


def assign_grid_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean point with each area of its dataset's first grid that
    holds it (halo copies included, so a point can appear up to 4 times
    when the halo is under half a cell)."""
    return _memberships(spark, tables_dir, True).select("param_id", "area_index", "point_id")


ASSIGN_GRID_AREAS_SQL = with_ctes(CLEAN_POINTS_CTE, _GRID_CTE) + """
SELECT g.param_id, g.area_index, c.point_id
FROM grid g JOIN first_params f ON f.param_id = g.param_id
JOIN clean c ON c.dataset = g.dataset
 AND c.x >= g.x_start AND c.x <= g.x_end AND c.y >= g.y_start AND c.y <= g.y_end"""


def grid_area_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per grid area of every parameter set, halo copies included,
    and how many of them have the area as their home cell; empty areas are
    listed with zeros."""
    members = _memberships(spark, tables_dir, False)
    load = members.groupBy("param_id", "area_index").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("home"), 1)).alias("n_home"),
    )
    areas = grid_areas(_shapes_per_param(spark, tables_dir), ["param_id"]).select("param_id", "area_index")
    return areas.join(load, ["param_id", "area_index"], "left").select(
        "param_id", "area_index",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("n_home", F.lit(0)).cast("bigint").alias("n_home"),
    )


GRID_AREA_LOAD_SQL = with_ctes(CLEAN_POINTS_CTE, _GRID_CTE) + """
SELECT g.param_id, g.area_index, count(c.point_id) AS n_points,
       count(c.point_id) FILTER (
         WHERE least(g.nx - 1, CAST(floor((c.x - g.x_min) / g.u) AS BIGINT)) = g.xi
           AND least(g.ny - 1, CAST(floor((c.y - g.y_min) / g.u) AS BIGINT)) = g.yi) AS n_home
FROM grid g LEFT JOIN clean c ON c.dataset = g.dataset
 AND c.x >= g.x_start AND c.x <= g.x_end AND c.y >= g.y_start AND c.y <= g.y_end
GROUP BY g.param_id, g.area_index"""


def assign_box_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range join of clean points with the stored boxes of their dataset's
    box layout (closed bounds; a box listed twice matches twice)."""
    pts = clean_points_of(spark, tables_dir).select(
        "point_id", F.concat(F.lit("boxes_"), F.col("dataset")).alias("layout"), "x", "y"
    )
    areas = read_table(spark, tables_dir, "areas").where(F.col("layout").startswith("boxes_"))
    return range_join_areas(pts, areas, "layout", "layout").select("area_id", "point_id")


ASSIGN_BOX_AREAS_SQL = with_ctes(CLEAN_POINTS_CTE) + """
SELECT a.area_id, c.point_id FROM clean c JOIN areas a ON a.layout = 'boxes_' || c.dataset
 AND c.x >= a.x_start AND c.x <= a.x_end AND c.y >= a.y_start AND c.y <= a.y_end"""

# The dataset an area layout belongs to: grid_<dataset>_u..._h... or boxes_<dataset>.
LAYOUT_DATASET = r"^(?:boxes|grid)_(ds[0-9]+)"


def area_point_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points and distinct coordinates inside every stored area of
    any layout; areas holding nothing are listed with zeros."""
    areas = read_table(spark, tables_dir, "areas")
    keyed = areas.withColumn("area_dataset", F.regexp_extract("layout", LAYOUT_DATASET, 1))
    pts = clean_points_of(spark, tables_dir).select(F.col("dataset").alias("area_dataset"), "x", "y")
    hits = range_join_areas(pts, keyed, "area_dataset", "area_dataset")
    load = hits.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("x", "y").alias("n_coords")
    )
    return areas.join(load, "area_id", "left").select(
        "area_id", "layout",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("n_coords", F.lit(0)).cast("bigint").alias("n_coords"),
    )


AREA_POINT_STATS_SQL = with_ctes(CLEAN_POINTS_CTE) + """
SELECT a.area_id, a.layout, count(c.point_id) AS n_points, count(DISTINCT (c.x, c.y)) FILTER (WHERE c.point_id IS NOT NULL) AS n_coords
FROM areas a LEFT JOIN clean c ON c.dataset = regexp_extract(a.layout, '^(?:boxes|grid)_(ds[0-9]+)', 1)
 AND c.x >= a.x_start AND c.x <= a.x_end AND c.y >= a.y_start AND c.y <= a.y_end
GROUP BY a.area_id, a.layout"""


# -------------------------------------------------- data-driven boxes --


def _boxed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = clustering_input(spark, tables_dir).select("point_id", "dataset", "x", "y", "eps")
    return eps_boxes(pts, ["dataset"])


def eps_boxes_greedy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean point with its greedy strip and box (side eps / sqrt(2),
    eps of the dataset's first parameter set)."""
    return _boxed_points(spark, tables_dir).select("point_id", "dataset", "strip_no", "box_no")


def box_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding rectangle of every greedy box widened by eps, with its
    point count: data-driven areas for the partitioned job."""
    return box_rectangles(_boxed_points(spark, tables_dir), ["dataset"]).select(
        "dataset", "strip_no", "box_no", F.col("x_start").cast("double"), F.col("x_end").cast("double"),
        F.col("y_start").cast("double"), F.col("y_end").cast("double"), "n_points",
    )


EPS_BOXES_GREEDY_SQL = with_ctes(CLEAN_POINTS_CTE, BOXES_CTE) + """
SELECT point_id, dataset, CAST(strip_no AS BIGINT) AS strip_no, CAST(box_no AS BIGINT) AS box_no FROM pb"""

BOX_BOUNDS_SQL = with_ctes(CLEAN_POINTS_CTE, BOXES_CTE) + """
SELECT dataset, CAST(strip_no AS BIGINT) AS strip_no, CAST(box_no AS BIGINT) AS box_no,
       CAST(min(x) - max(eps) AS DOUBLE) AS x_start, CAST(max(x) + max(eps) AS DOUBLE) AS x_end,
       CAST(min(y) - max(eps) AS DOUBLE) AS y_start, CAST(max(y) + max(eps) AS DOUBLE) AS y_end,
       count(*) AS n_points
FROM pb GROUP BY dataset, strip_no, box_no"""

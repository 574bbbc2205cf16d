"""Runnable queries over the point tables (points, param_sets).

Every function takes the session and the folder holding the tables and
returns a DataFrame; nothing is collected.  Unless stated otherwise a
dataset is clustered with its first parameter set (smallest param_id), over
its clean points (latest delivery per point_id, both coordinates present).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from denscan.functions.geometry import cell_index, small_cell_side
from denscan.operators import summary
from denscan.operators.dbscan import cluster_coordinates, dbscan
from denscan.operators.nearest import nearest_within
from denscan.operators.neighbors import coordinate_table, core_flags, neighbor_counts, point_pairs
from denscan.operators.outlines import convex_outlines
from denscan.operators.sampling import first_n_by_key
from denscan.plans.common import clean_points_of, clustering_input, clustering_table
from denscan.plans.sql_blocks import CLEAN_POINTS_CTE, CLEAN_PTS, dbscan_ctes, with_ctes
from denscan.session import materialize
from denscan.sources.points import latest_versions, missing_coordinates, read_table

KEYS = ["dataset"]


# ---------------------------------------------------------------- points --


def clean_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid point set: latest version of each point with both
    coordinates present."""
    return clean_points_of(spark, tables_dir)


CLEAN_POINTS_SQL = with_ctes(CLEAN_POINTS_CTE) + """
SELECT point_id, dataset, x, y, group_key, observed_at FROM clean"""


def missing_coordinate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: points whose latest version lacks a coordinate."""
    return missing_coordinates(latest_versions(read_table(spark, tables_dir, "points")))


MISSING_COORDINATE_POINTS_SQL = with_ctes(CLEAN_POINTS_CTE) + """
SELECT point_id, dataset,
       CASE WHEN x IS NULL AND y IS NULL THEN 'xy' WHEN x IS NULL THEN 'x' ELSE 'y' END AS missing,
       ingested_at
FROM ranked WHERE rn = 1 AND (x IS NULL OR y IS NULL)"""


def extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding extent and size of each dataset's clean points."""
    return clean_points_of(spark, tables_dir).groupBy("dataset").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
        F.count(F.lit(1)).alias("n_points"),
    )


EXTENT_SQL = with_ctes(CLEAN_POINTS_CTE) + """
SELECT dataset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
       count(*) AS n_points
FROM clean GROUP BY dataset"""


def take_prefix(spark: SparkSession, tables_dir: str, n: int = 800) -> DataFrame:
    """Deterministic first-n sample per dataset by point id, for trial runs.

    The n-th smallest id per dataset is found with a top-n per dataset
    (bounded state per task), then every point at or below it is kept.
    """
    pts = clean_points_of(spark, tables_dir).select("point_id", "dataset", "x", "y")
    return first_n_by_key(pts, ["dataset"], "point_id", n)


TAKE_PREFIX_SQL = with_ctes(CLEAN_POINTS_CTE) + """
SELECT point_id, dataset, x, y FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY point_id) AS r FROM clean)
WHERE r <= 800"""


# ----------------------------------------------------------------- cells --


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = clustering_input(spark, tables_dir)
    side = small_cell_side("eps")
    return pts.withColumn("cell_x", cell_index("x", side)).withColumn("cell_y", cell_index("y", side))


def eps_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean point's small cell (all points of a cell are mutual
    neighbours) and the number of clean points in that cell."""
    pts = _cells(spark, tables_dir)
    counts = pts.groupBy("dataset", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("cell_points"))
    return pts.join(counts, ["dataset", "cell_x", "cell_y"]).select(
        "point_id", "dataset", "cell_x", "cell_y", "cell_points"
    )


_CELLS_CTE = """
cells AS (
  SELECT c.point_id, c.dataset, c.x, c.y,
         CAST(floor(c.x / (p.eps / 1.4142136)) AS BIGINT) AS cell_x,
         CAST(floor(c.y / (p.eps / 1.4142136)) AS BIGINT) AS cell_y, p.min_pts
  FROM clean c JOIN first_params p USING (dataset))"""

EPS_CELLS_SQL = with_ctes(CLEAN_POINTS_CTE, _CELLS_CTE) + """
SELECT point_id, dataset, cell_x, cell_y,
       count(*) OVER (PARTITION BY dataset, cell_x, cell_y) AS cell_points
FROM cells"""


def dense_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small cells holding at least min_pts points: all their points are core."""
    pts = _cells(spark, tables_dir)
    out = pts.groupBy("dataset", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("x", "y").alias("n_coords"),
        F.max("min_pts").alias("min_pts"),
    )
    return out.where(F.col("n_points") >= F.col("min_pts")).drop("min_pts")


DENSE_CELLS_SQL = with_ctes(CLEAN_POINTS_CTE, _CELLS_CTE) + """
SELECT dataset, cell_x, cell_y, count(*) AS n_points, count(DISTINCT (x, y)) AS n_coords
FROM cells GROUP BY dataset, cell_x, cell_y HAVING count(*) >= max(min_pts)"""


def top_dense_cells(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n most crowded small cells over all datasets with their share of
    the dataset's points (a top-n report: Spark keeps n rows per task)."""
    pts = _cells(spark, tables_dir)
    cells = pts.groupBy("dataset", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_points"))
    totals = pts.groupBy("dataset").agg(F.count(F.lit(1)).alias("total"))
    top = cells.orderBy(F.desc("n_points"), "dataset", "cell_x", "cell_y").limit(n)
    top = top.join(totals, "dataset")
    w = Window.orderBy(F.desc("n_points"), "dataset", "cell_x", "cell_y")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "dataset", "cell_x", "cell_y", "n_points",
        (F.col("n_points") / F.col("total")).alias("share"),
    )


TOP_DENSE_CELLS_SQL = with_ctes(CLEAN_POINTS_CTE, _CELLS_CTE) + """
, per_cell AS (SELECT dataset, cell_x, cell_y, count(*) AS n_points FROM cells GROUP BY ALL),
totals AS (SELECT dataset, count(*) AS total FROM cells GROUP BY dataset)
SELECT CAST(row_number() OVER (ORDER BY n_points DESC, dataset, cell_x, cell_y) AS INT) AS rank,
       dataset, cell_x, cell_y, n_points, n_points / total AS share
FROM per_cell JOIN totals USING (dataset)
ORDER BY n_points DESC, dataset, cell_x, cell_y LIMIT 100"""


# ------------------------------------------------------- neighbourhoods --


def eps_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered pairs of clean points of one dataset closer than eps,
    each point with itself too."""
    pts = clustering_table(spark, tables_dir)
    return point_pairs(pts, KEYS, "point_id").select("point_id", "neighbor_id")


_PAIRS_CTE = """
pts AS (SELECT c.point_id, c.dataset, c.x, c.y, p.eps, p.min_pts FROM clean c JOIN first_params p USING (dataset)),
pairs AS MATERIALIZED (
  SELECT a.point_id, b.point_id AS neighbor_id, a.dataset, a.min_pts
  FROM pts a JOIN pts b ON a.dataset = b.dataset
   AND b.x > a.x - a.eps AND b.x < a.x + a.eps
   AND (b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) < a.eps * a.eps)"""

EPS_NEIGHBORS_SQL = with_ctes(CLEAN_POINTS_CTE, _PAIRS_CTE) + """
SELECT point_id, neighbor_id FROM pairs"""


def _point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = clustering_table(spark, tables_dir)
    counts = neighbor_counts(materialize(coordinate_table(pts, KEYS, "point_id"), "coordinates"), KEYS)
    return pts.join(counts.select("dataset", "x", "y", "n_neighbors"), ["dataset", "x", "y"])


def neighbor_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of eps-neighbours of every clean point, itself included."""
    return _point_counts(spark, tables_dir).select("point_id", "dataset", "n_neighbors")


NEIGHBOR_COUNTS_SQL = with_ctes(CLEAN_POINTS_CTE, _PAIRS_CTE) + """
SELECT point_id, dataset, count(*) AS n_neighbors FROM pairs GROUP BY point_id, dataset"""


def core_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points with at least min_pts neighbours within eps."""
    c = _point_counts(spark, tables_dir)
    return c.where(F.col("n_neighbors") >= F.col("min_pts")).select(
        "point_id", "dataset", "x", "y", "n_neighbors"
    )


CORE_POINTS_SQL = with_ctes(CLEAN_POINTS_CTE, _PAIRS_CTE) + """
SELECT p.point_id, p.dataset, p.x, p.y, c.n AS n_neighbors
FROM pts p JOIN (SELECT point_id, count(*) AS n FROM pairs GROUP BY point_id) c USING (point_id)
WHERE c.n >= p.min_pts"""


def core_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of distinct core neighbours (src < dst): the graph
    whose components are the clusters."""
    pts = clustering_table(spark, tables_dir)
    flags = core_flags(materialize(coordinate_table(pts, KEYS, "point_id"), "coordinates"), KEYS)
    core_coords = flags.where("is_core").select("dataset", "x", "y")
    cores = materialize(pts.join(core_coords, ["dataset", "x", "y"], "left_semi"), "cores")
    pairs = point_pairs(cores, KEYS, "point_id", both_ways=False)
    return pairs.select(F.col("point_id").alias("src"), F.col("neighbor_id").alias("dst"))


CORE_EDGES_SQL = with_ctes(CLEAN_POINTS_CTE, _PAIRS_CTE) + """
, cores AS (SELECT p.point_id FROM pts p JOIN (SELECT point_id, count(*) AS n FROM pairs GROUP BY point_id) c
            USING (point_id) WHERE c.n >= p.min_pts)
SELECT point_id AS src, neighbor_id AS dst FROM pairs
WHERE point_id < neighbor_id AND point_id IN (SELECT point_id FROM cores)
  AND neighbor_id IN (SELECT point_id FROM cores)"""


# ----------------------------------------------------------- clustering --


def labeled_points(spark: SparkSession, tables_dir: str, border: str = "first", exact_counts: bool = False) -> DataFrame:
    """Clean points with cluster_id and is_core (see ``operators.dbscan``)."""
    return dbscan(clustering_table(spark, tables_dir), KEYS, "point_id", border, exact_counts)


def dbscan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset clustered with its first parameter set."""
    return labeled_points(spark, tables_dir).select("point_id", "dataset", "x", "y", "cluster_id", "is_core")


_LABELS = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes(CLEAN_PTS))

DBSCAN_POINTS_SQL = _LABELS + """
SELECT p.id AS point_id, p.g AS dataset, p.x, p.y, l.cluster_id, l.is_core
FROM pts p JOIN labels l USING (pk)"""


def dbscan_all_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering that lists a border point once per cluster whose cores
    reach it."""
    return labeled_points(spark, tables_dir, border="all").select("point_id", "cluster_id", "is_core")


DBSCAN_ALL_MEMBERSHIPS_SQL = _LABELS + """
SELECT p.id AS point_id, coalesce(c.lbl, b.cluster_id, -1) AS cluster_id, c.lbl IS NOT NULL AS is_core
FROM pts p LEFT JOIN cc c USING (pk) LEFT JOIN blinks b ON b.pk = p.pk AND c.lbl IS NULL"""


def dbscan_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent clustering within each (dataset, group_key); the group
    key is compared exactly as stored and null forms its own group."""
    pts = clustering_table(spark, tables_dir)
    out = dbscan(pts, ["dataset", "group_key"], "point_id")
    return out.select("point_id", "dataset", "group_key", "cluster_id", "is_core")


DBSCAN_BY_GROUP_SQL = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes("""
  SELECT point_id AS pk, dataset || '|' || coalesce('v' || group_key, 'null') AS g, point_id AS id,
         x, y, eps, min_pts, group_key
  FROM clean JOIN first_params USING (dataset)""")) + """
SELECT p.id AS point_id, split_part(p.g, '|', 1) AS dataset, p.group_key, l.cluster_id, l.is_core
FROM pts p JOIN labels l USING (pk)"""


def relabel_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters renumbered 1..K per dataset in cluster_id order (the
    numbering a sequential pass in id order gives); noise -1."""
    labels = dbscan_points(spark, tables_dir)
    return summary.dense_rank_clusters(labels, KEYS).select("point_id", "dataset", "cluster_no")


RELABEL_DENSE_SQL = _LABELS + """
SELECT p.id AS point_id, p.g AS dataset,
       CASE WHEN l.cluster_id = -1 THEN -1
            ELSE dense_rank() OVER (PARTITION BY p.g, l.cluster_id = -1 ORDER BY l.cluster_id) END AS cluster_no
FROM pts p JOIN labels l USING (pk)"""


def _members(spark: SparkSession, tables_dir: str, exact_counts: bool = False) -> DataFrame:
    return labeled_points(spark, tables_dir, border="all", exact_counts=exact_counts)


def check_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cluster with its cores, members and whether it reaches min_pts."""
    return summary.check_clusters(_members(spark, tables_dir), KEYS).select(
        "dataset", "cluster_id", "n_core", "n_members", "ok"
    )


_MEMBERS = """
, members AS (
  SELECT p.pk, p.g, p.id, p.x, p.y, p.min_pts, c.lbl AS cluster_id, TRUE AS is_core, n.n AS n_neighbors
  FROM pts p JOIN cc c USING (pk) JOIN counts n USING (pk)
  UNION ALL
  SELECT p.pk, p.g, p.id, p.x, p.y, p.min_pts, b.cluster_id, FALSE, n.n
  FROM pts p JOIN blinks b USING (pk) JOIN counts n USING (pk))"""

CHECK_CLUSTERS_SQL = _LABELS + _MEMBERS + """
SELECT g AS dataset, cluster_id, count(*) FILTER (WHERE is_core) AS n_core, count(*) AS n_members,
       count(*) >= max(min_pts) AS ok
FROM members GROUP BY g, cluster_id"""


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster its representative core (most neighbours, ties to the
    smallest id), that count and the member count."""
    members = _members(spark, tables_dir, exact_counts=True)
    return summary.cluster_summary(members, KEYS).select(
        "dataset", "cluster_id", "rep_id", "rep_x", "rep_y", "n_neighbors", "n_points"
    )


CLUSTER_SUMMARY_SQL = _LABELS + _MEMBERS + """
SELECT g AS dataset, cluster_id,
       arg_max(id, (n_neighbors, -id)) FILTER (WHERE is_core) AS rep_id,
       arg_max(x, (n_neighbors, -id)) FILTER (WHERE is_core) AS rep_x,
       arg_max(y, (n_neighbors, -id)) FILTER (WHERE is_core) AS rep_y,
       max(n_neighbors) FILTER (WHERE is_core) AS n_neighbors,
       count(DISTINCT id) AS n_points
FROM members GROUP BY g, cluster_id"""


def cluster_member_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster with the ascending list of its member point ids."""
    return summary.member_lists(_members(spark, tables_dir), KEYS).select(
        "dataset", "cluster_id", "member_ids", "n_points"
    )


CLUSTER_MEMBER_LISTS_SQL = _LABELS + _MEMBERS + """
SELECT g AS dataset, cluster_id, list(DISTINCT id ORDER BY id) AS member_ids, count(DISTINCT id) AS n_points
FROM members GROUP BY g, cluster_id"""


def core_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every core point with its cluster and neighbour count."""
    out = labeled_points(spark, tables_dir, exact_counts=True)
    return out.where(F.col("is_core")).select("point_id", "dataset", "cluster_id", "n_neighbors")


CORE_CLUSTERS_SQL = _LABELS + """
SELECT p.id AS point_id, p.g AS dataset, l.cluster_id, l.n_neighbors
FROM pts p JOIN labels l USING (pk) WHERE l.is_core"""


def label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and label (noise -1 included): size and position."""
    return summary.label_profile(dbscan_points(spark, tables_dir), KEYS)


LABEL_PROFILE_SQL = _LABELS + """
SELECT p.g AS dataset, l.cluster_id, count(*) AS n_points, avg(p.x) AS avg_x, avg(p.y) AS avg_y,
       min(p.x) AS min_x, max(p.x) AS max_x, min(p.y) AS min_y, max(p.y) AS max_y
FROM pts p JOIN labels l USING (pk) GROUP BY p.g, l.cluster_id"""


def cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: points, cores, clusters, border, ambiguous border, noise."""
    return summary.cluster_counts(_members(spark, tables_dir), KEYS)


CLUSTER_COUNTS_SQL = _LABELS + """
, nb AS (SELECT pk, count(DISTINCT cluster_id) AS k FROM blinks GROUP BY pk)
SELECT p.g AS dataset, count(*) AS n_points, count(*) FILTER (WHERE l.is_core) AS n_core,
       count(DISTINCT l.cluster_id) FILTER (WHERE l.is_core) AS n_clusters,
       count(*) FILTER (WHERE NOT l.is_core AND nb.k >= 1) AS n_border,
       count(*) FILTER (WHERE NOT l.is_core AND nb.k >= 2) AS n_ambiguous,
       count(*) FILTER (WHERE NOT l.is_core AND nb.k IS NULL) AS n_noise
FROM pts p JOIN labels l USING (pk) LEFT JOIN nb USING (pk) GROUP BY p.g"""


def border_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Border points reachable from two or more clusters."""
    return summary.border_ambiguity(_members(spark, tables_dir), KEYS).select(
        "point_id", "dataset", "cluster_ids", "n_clusters", "chosen"
    )


BORDER_AMBIGUITY_SQL = _LABELS + """
SELECT p.id AS point_id, p.g AS dataset, list(DISTINCT b.cluster_id ORDER BY b.cluster_id) AS cluster_ids,
       CAST(count(DISTINCT b.cluster_id) AS INT) AS n_clusters, min(b.cluster_id) AS chosen
FROM pts p JOIN blinks b USING (pk) GROUP BY p.id, p.g HAVING count(DISTINCT b.cluster_id) >= 2"""


def cluster_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last observation and active days of every cluster."""
    labels = labeled_points(spark, tables_dir)
    return (
        labels.where(F.col("cluster_id") != -1)
        .groupBy("dataset", "cluster_id")
        .agg(
            F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
            F.count_distinct(F.to_date("observed_at")).alias("n_days"), F.count(F.lit(1)).alias("n_points"),
        )
    )


CLUSTER_TIME_SPAN_SQL = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes("""
  SELECT point_id AS pk, dataset AS g, point_id AS id, x, y, eps, min_pts, observed_at
  FROM clean JOIN first_params USING (dataset)""")) + """
SELECT p.g AS dataset, l.cluster_id, min(p.observed_at) AS first_seen, max(p.observed_at) AS last_seen,
       count(DISTINCT CAST(p.observed_at AS DATE)) AS n_days, count(*) AS n_points
FROM pts p JOIN labels l USING (pk) WHERE l.cluster_id <> -1 GROUP BY p.g, l.cluster_id"""


def daily_window_dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering of each dataset within each calendar day of observation
    (tumbling daily windows; late arrivals join the day they were observed)."""
    pts = clustering_table(spark, tables_dir).withColumn("day", F.to_date("observed_at"))
    out = dbscan(pts, ["dataset", "day"], "point_id")
    return out.select("point_id", "dataset", "day", "cluster_id", "is_core")


DAILY_WINDOW_DBSCAN_SQL = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes("""
  SELECT point_id AS pk, dataset || '|' || CAST(CAST(observed_at AS DATE) AS VARCHAR) AS g,
         point_id AS id, x, y, eps, min_pts, dataset, CAST(observed_at AS DATE) AS day
  FROM clean JOIN first_params USING (dataset)""")) + """
SELECT p.id AS point_id, p.dataset, p.day, l.cluster_id, l.is_core
FROM pts p JOIN labels l USING (pk)"""


# ------------------------------------------------------- deliveries --


def point_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points delivered more than once (as distinct rows), with how far the
    latest delivery moved from the earliest.

    One grouped aggregation per point_id with map-side partial aggregation:
    the earliest and latest rows are picked with ``min`` over ordered
    structs (earliest / latest ingested_at, ties to the smallest x, y, note,
    nulls lowest), so no window gathers a point's rows.
    """
    pts = read_table(spark, tables_dir, "points")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ingested_at)")
    first = F.min(F.struct(micros.alias("t"), "x", "y", "note"))
    last = F.min(F.struct((-micros).alias("t"), "x", "y", "note"))
    agg = pts.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*pts.columns)).alias("n_distinct"),
        first.alias("f"), last.alias("l"),
    )
    dx = F.col("l.x") - F.col("f.x")
    dy = F.col("l.y") - F.col("f.y")
    return agg.where(F.col("n_distinct") >= 2).select(
        "point_id", "n_rows", "n_distinct",
        F.col("f.x").alias("first_x"), F.col("f.y").alias("first_y"),
        F.col("l.x").alias("last_x"), F.col("l.y").alias("last_y"),
        F.sqrt((dx * dx + dy * dy).cast("double")).alias("moved"),
    )


POINT_CORRECTIONS_SQL = """
WITH g AS (
  SELECT point_id, count(*) AS n_rows, count(DISTINCT points) AS n_distinct,
         arg_min((x, y), (ingested_at, x IS NOT NULL, x, y IS NOT NULL, y, note IS NOT NULL, note)) AS f,
         arg_min((x, y), (-epoch_us(ingested_at), x IS NOT NULL, x, y IS NOT NULL, y, note IS NOT NULL, note)) AS l
  FROM points GROUP BY point_id)
SELECT point_id, n_rows, n_distinct, f[1] AS first_x, f[2] AS first_y, l[1] AS last_x, l[2] AS last_y,
       sqrt(CAST((l[1] - f[1]) * (l[1] - f[1]) + (l[2] - f[2]) * (l[2] - f[2]) AS DOUBLE)) AS moved
FROM g WHERE n_distinct >= 2"""


# ------------------------------------------------- incremental labels --

# Observations before this day are clustered; later ones are assigned.
SPLIT_DAY = "2024-04-01"


def assign_new_points(spark: SparkSession, tables_dir: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Cluster the points observed before ``split_day``, then give every
    later point the cluster of its nearest earlier core closer than eps
    (ties to the smallest cluster_id), without clustering again.

    New coordinates meet the old cores of nearby cells tile by tile (see
    ``operators.nearest``).
    """
    pts = clustering_table(spark, tables_dir)
    cut = F.to_timestamp_ntz(F.lit(split_day))
    old = pts.where(F.col("observed_at") < cut)
    new = pts.where(F.col("observed_at") >= cut)
    cores, _ = cluster_coordinates(old, KEYS, "point_id")
    new_coords = coordinate_table(new, KEYS, "point_id").select("dataset", "x", "y", "eps", "cx", "cy")
    best = nearest_within(new_coords, cores, KEYS).withColumnRenamed("cluster_id", "near_id")
    out = new.join(best, ["dataset", "x", "y"], "left")
    return out.select(
        "point_id", F.coalesce("near_id", F.lit(-1)).cast("bigint").alias("cluster_id"),
        F.sqrt(F.col("squared").cast("double")).alias("dist"),
    )


ASSIGN_NEW_POINTS_SQL = with_ctes(CLEAN_POINTS_CTE, dbscan_ctes("""
  SELECT point_id AS pk, dataset AS g, point_id AS id, x, y, eps, min_pts
  FROM clean JOIN first_params USING (dataset) WHERE observed_at < TIMESTAMP '2024-04-01'""")) + """
, newp AS (SELECT c.point_id, c.dataset, c.x, c.y, f.eps FROM clean c JOIN first_params f USING (dataset)
           WHERE c.observed_at >= TIMESTAMP '2024-04-01'),
oldc AS (SELECT p.g AS dataset, p.x, p.y, l.cluster_id FROM pts p JOIN labels l USING (pk) WHERE l.is_core),
best AS (
  SELECT n.point_id, min(((o.x - n.x) * (o.x - n.x) + (o.y - n.y) * (o.y - n.y), o.cluster_id)) AS m
  FROM newp n JOIN oldc o ON o.dataset = n.dataset AND o.x > n.x - n.eps AND o.x < n.x + n.eps
   AND (o.x - n.x) * (o.x - n.x) + (o.y - n.y) * (o.y - n.y) < n.eps * n.eps
  GROUP BY n.point_id)
SELECT n.point_id, coalesce(b.m[2], -1) AS cluster_id, sqrt(CAST(b.m[1] AS DOUBLE)) AS dist
FROM newp n LEFT JOIN best b USING (point_id)"""


def cluster_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline of every cluster, border points included, as a convex polygon:
    one row per corner, counter-clockwise."""
    members = labeled_points(spark, tables_dir, border="all").where(F.col("cluster_id") != summary.NOISE)
    return convex_outlines(members, ["dataset", "cluster_id"])

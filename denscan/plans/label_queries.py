"""Queries over area labels and label lists: the merge step of the
partitioned clustering job.

``area_labels`` holds (area_id, point_id, local_label) rows as produced by
clustering each area alone; ``label_lists`` holds the global labels
collected per point.  Noise is -2; -1 (never visited) counts as noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.operators import labels as lab
from denscan.sources.points import read_table

# Largest area id, the stride of the label encoding.
_S_CTE = "s AS (SELECT max(area_id) AS s FROM areas)"

# Label propagation over the label link graph (stars from each list's
# smallest clean label), as a recursive CTE keyed by label.
_MERGE_CTES = """
clean AS (
  SELECT point_id, list_sort(list_distinct(list_filter(labels, lambda v: v IS NOT NULL AND v <> -2))) AS l
  FROM label_lists),
edges AS (
  SELECT l[1] AS a, unnest(l) AS b FROM clean WHERE len(l) >= 1),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
cc(label, lbl) USING KEY (label) AS (
  SELECT DISTINCT a, a FROM und
  UNION
  SELECT u.b AS label, min(w.lbl) AS lbl
  FROM cc w JOIN und u ON u.a = w.label
  JOIN recurring.cc r ON r.label = u.b
  GROUP BY u.b, r.lbl HAVING min(w.lbl) < r.lbl)"""


def encode_area_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-local labels made unique across areas; noise stays noise."""
    return lab.encoded_area_labels(read_table(spark, tables_dir, "area_labels"), read_table(spark, tables_dir, "areas"))


ENCODE_AREA_LABELS_SQL = f"WITH {_S_CTE}" + """
SELECT DISTINCT area_id, point_id, local_label,
       CASE WHEN local_label >= 1 THEN (local_label - 1) * s.s + area_id ELSE -2 END AS global_label
FROM area_labels, s"""


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area and local label recovered from every distinct encoded label in
    the label lists (noise gives nulls)."""
    s = lab.largest_area_id(read_table(spark, tables_dir, "areas"))
    lists = read_table(spark, tables_dir, "label_lists")
    values = lists.select(F.explode("labels").alias("label")).where(F.col("label").isNotNull()).distinct()
    return values.select("label", lab.decode_area("label", s).alias("area_id"), lab.decode_local("label", s).alias("local_label"))


DECODE_LABELS_SQL = f"WITH {_S_CTE}" + """
, v AS (SELECT DISTINCT unnest(labels) AS label FROM label_lists)
SELECT label,
       CASE WHEN label >= 1 THEN ((label - 1) % s.s) + 1 END AS area_id,
       CASE WHEN label >= 1 THEN CAST(floor((label - 1) / s.s) + 1 AS BIGINT) END AS local_label
FROM v, s WHERE label IS NOT NULL"""


def area_label_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's distinct global labels from all areas it was seen in."""
    enc = lab.encoded_area_labels(read_table(spark, tables_dir, "area_labels"), read_table(spark, tables_dir, "areas"))
    return enc.groupBy("point_id").agg(
        F.sort_array(F.collect_set("global_label")).alias("labels"),
        F.count_distinct("area_id").alias("n_areas"),
    )


AREA_LABEL_LISTS_SQL = f"WITH {_S_CTE}" + """
, g AS (SELECT point_id, area_id,
               CASE WHEN local_label >= 1 THEN (local_label - 1) * s.s + area_id ELSE -2 END AS gl
        FROM area_labels, s)
SELECT point_id, list(DISTINCT gl ORDER BY gl) AS labels, count(DISTINCT area_id) AS n_areas
FROM g GROUP BY point_id"""


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points carrying two or more distinct non-noise labels."""
    lists = read_table(spark, tables_dir, "label_lists")
    clean = lists.select("point_id", F.array_sort(lab.clean_label_list("labels")).alias("labels"))
    return clean.withColumn("n_labels", F.size("labels")).where(F.col("n_labels") >= 2)


LABEL_CONFLICTS_SQL = """
SELECT point_id, l AS labels, CAST(len(l) AS INT) AS n_labels FROM (
  SELECT point_id, list_sort(list_distinct(list_filter(labels, lambda v: v IS NOT NULL AND v <> -2))) AS l
  FROM label_lists) WHERE len(l) >= 2"""


def pick_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per point: the largest of its list, noise losing."""
    return lab.pick_label(read_table(spark, tables_dir, "label_lists"))


PICK_LABEL_SQL = """
SELECT point_id, list_max(labels) AS label FROM label_lists WHERE list_max(labels) IS NOT NULL"""


def merge_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label sets sharing a label merged; every label mapped to its set's
    smallest label, with the set size."""
    return lab.merge_label_sets(read_table(spark, tables_dir, "label_lists"))


MERGE_LABEL_SETS_SQL = "WITH RECURSIVE " + _MERGE_CTES + """
SELECT label, lbl AS merged_label, count(*) OVER (PARTITION BY lbl) AS set_size FROM cc"""


def apply_label_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final label per point: picked label replaced by its set's representative."""
    return lab.apply_label_map(read_table(spark, tables_dir, "label_lists"))


APPLY_LABEL_MAP_SQL = "WITH RECURSIVE " + _MERGE_CTES + """
, picked AS (SELECT point_id, list_max(labels) AS label FROM label_lists WHERE list_max(labels) IS NOT NULL)
SELECT p.point_id, CASE WHEN p.label = -2 THEN -2 ELSE coalesce(c.lbl, p.label) END AS cluster_label
FROM picked p LEFT JOIN cc c ON c.label = p.label"""


def area_merge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitioned job's merge step from raw area labels: globalise,
    merge labels linked through shared points, label each point by the
    representative of its largest non-noise label (or -2)."""
    enc = lab.encoded_area_labels(read_table(spark, tables_dir, "area_labels"), read_table(spark, tables_dir, "areas"))
    lists = enc.groupBy("point_id").agg(F.collect_set("global_label").alias("labels"))
    return lab.apply_label_map(lists)


AREA_MERGE_LABELS_SQL = f"WITH RECURSIVE {_S_CTE}," + """
g AS (SELECT point_id, CASE WHEN local_label >= 1 THEN (local_label - 1) * s.s + area_id ELSE -2 END AS gl
      FROM area_labels, s),
label_lists AS (SELECT point_id, list(DISTINCT gl) AS labels FROM g GROUP BY point_id),""" + _MERGE_CTES + """
, picked AS (SELECT point_id, list_max(labels) AS label FROM label_lists)
SELECT p.point_id, CASE WHEN p.label = -2 THEN -2 ELSE coalesce(c.lbl, p.label) END AS cluster_label
FROM picked p LEFT JOIN cc c ON c.label = p.label"""

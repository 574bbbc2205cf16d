"""Reference SQL building blocks (DuckDB dialect) that state query results.

Each runnable query may carry a plain-SQL statement of what it returns,
written directly from the definitions and run over the same tables
registered as views.  The tests compare the Spark plans with them.  They
are brute force on purpose (all pairs of a group, label propagation in a
recursive CTE) and meant for small tables only.
"""

from __future__ import annotations

# Current valid points: latest delivery per point_id, ties to the largest
# x, then y (nulls lowest), then the remaining columns; drop null x or y.
CLEAN_POINTS_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY point_id
    ORDER BY ingested_at DESC, x DESC NULLS LAST, y DESC NULLS LAST,
             note DESC NULLS LAST, dataset DESC NULLS LAST,
             group_key DESC NULLS LAST, observed_at DESC NULLS LAST) AS rn
  FROM points),
clean AS (
  SELECT point_id, dataset, x, y, group_key, observed_at
  FROM ranked WHERE rn = 1 AND x IS NOT NULL AND y IS NOT NULL),
first_params AS (
  SELECT dataset, arg_min(eps, param_id) AS eps, arg_min(min_pts, param_id) AS min_pts,
         arg_min(grid_unit, param_id) AS grid_unit, min(param_id) AS param_id
  FROM param_sets GROUP BY dataset)"""

# Event points: minutes since 2024-01-01 versus cents.
EVENT_POINTS_CTE = """
ev AS (
  SELECT DISTINCT event_type, event_id,
         date_sub('minute', TIMESTAMP '2024-01-01 00:00:00', ts) AS x,
         CAST(round(value * 100) AS BIGINT) AS y
  FROM events WHERE ts IS NOT NULL AND value IS NOT NULL)"""


# The greedy strips and boxes of the clean points.
BOXES_CTE = """
bp AS (SELECT c.point_id, c.dataset, c.x, c.y, f.eps, f.eps / sqrt(2) AS w
       FROM clean c JOIN first_params f USING (dataset)),
xs AS (SELECT DISTINCT dataset, x, w FROM bp),
strips AS (
  SELECT dataset, min(x) AS start, 0 AS strip_no, any_value(w) AS w FROM xs GROUP BY dataset
  UNION ALL
  SELECT s.dataset, n.start, s.strip_no + 1, s.w
  FROM strips s, LATERAL (SELECT min(x) AS start FROM xs WHERE xs.dataset = s.dataset AND xs.x > s.start + s.w) n
  WHERE n.start IS NOT NULL),
ps AS (SELECT b.*, s.strip_no FROM bp b JOIN strips s ON s.dataset = b.dataset AND b.x >= s.start AND b.x <= s.start + s.w),
ys AS (SELECT DISTINCT dataset, strip_no, y, w FROM ps),
boxes AS (
  SELECT dataset, strip_no, min(y) AS start, 0 AS box_no, any_value(w) AS w FROM ys GROUP BY dataset, strip_no
  UNION ALL
  SELECT b.dataset, b.strip_no, n.start, b.box_no + 1, b.w
  FROM boxes b, LATERAL (SELECT min(y) AS start FROM ys
                         WHERE ys.dataset = b.dataset AND ys.strip_no = b.strip_no AND ys.y > b.start + b.w) n
  WHERE n.start IS NOT NULL),
pb AS (SELECT p.*, b.box_no FROM ps p JOIN boxes b ON b.dataset = p.dataset AND b.strip_no = p.strip_no
       AND p.y >= b.start AND p.y <= b.start + b.w)"""


def dbscan_ctes(pts: str) -> str:
    """CTEs clustering ``pts`` (pk, g, id, x, y, eps, min_pts).

    ``pk`` identifies a point, ``g`` is the group (nulls form a group),
    ``id`` the value whose minimum over a component's cores names it.
    Defines: pairs, counts, cores, cedges, cc (core pk -> cluster),
    blinks (non-core pk -> adjacent cluster), labels (pk, cluster_id,
    is_core, n_neighbors) with border points on their smallest cluster.
    """
    return f"""
pts AS ({pts}),
pairs AS MATERIALIZED (
  SELECT a.pk, b.pk AS npk
  FROM pts a JOIN pts b
    ON a.g IS NOT DISTINCT FROM b.g
   AND b.x > a.x - a.eps AND b.x < a.x + a.eps
   AND (b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) < a.eps * a.eps),
counts AS (SELECT pk, count(*) AS n FROM pairs GROUP BY pk),
cores AS MATERIALIZED (
  SELECT p.pk, p.id FROM pts p JOIN counts c USING (pk) WHERE c.n >= p.min_pts),
cedges AS MATERIALIZED (
  SELECT pr.pk, pr.npk FROM pairs pr
  JOIN cores a ON a.pk = pr.pk JOIN cores b ON b.pk = pr.npk
  WHERE pr.pk <> pr.npk),
cc(pk, lbl) USING KEY (pk) AS (
  SELECT pk, id FROM cores
  UNION
  SELECT e.npk AS pk, min(w.lbl) AS lbl
  FROM cc w JOIN cedges e ON e.pk = w.pk
  JOIN recurring.cc r ON r.pk = e.npk
  GROUP BY e.npk, r.lbl HAVING min(w.lbl) < r.lbl),
blinks AS (
  SELECT DISTINCT pr.pk, c.lbl AS cluster_id
  FROM pairs pr JOIN cc c ON c.pk = pr.npk
  WHERE pr.pk NOT IN (SELECT pk FROM cores)),
labels AS (
  SELECT p.pk,
         coalesce(c.lbl, (SELECT min(b.cluster_id) FROM blinks b WHERE b.pk = p.pk), -1) AS cluster_id,
         c.lbl IS NOT NULL AS is_core,
         n.n AS n_neighbors
  FROM pts p LEFT JOIN cc c USING (pk) LEFT JOIN counts n USING (pk))"""


def with_ctes(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(p.strip("\n") for p in parts)


# Clean points of every dataset with its first parameter set, as pts rows.
CLEAN_PTS = """
  SELECT point_id AS pk, dataset AS g, point_id AS id, x, y, eps, min_pts
  FROM clean JOIN first_params USING (dataset)"""

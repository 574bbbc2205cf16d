"""DBSCAN as a plan of joins, aggregations and one component loop.

Semantics (the classic definition):

* neighbours of p: points q of the same group with distance(p, q) < eps
  (strict), p itself included, coinciding points counted separately;
* p is core when it has at least min_pts neighbours;
* clusters are the connected components of core points under the
  neighbour relation; ``cluster_id`` is the smallest core id in the
  component;
* a non-core point with a core neighbour is a border point and takes the
  smallest cluster_id among its core neighbours (``border="first"``) or is
  listed once per such cluster (``border="all"``); all others are noise
  with cluster_id -1.

Plan, all on distinct coordinates of a group (points on one coordinate
share neighbourhood, core flag and cluster):

1. core flags: cells of side eps/1.4142136 with at least min_pts points are
   core as a whole; the others count neighbours through the cell join;
2. every small cell holding a core becomes one vertex (its cores are
   mutual neighbours); two cells are linked when some core pair across
   them is within eps;
3. components over the cell graph; a component's cluster id is its
   smallest core id;
4. non-core coordinates (only in cells with fewer than min_pts points)
   look up the clusters of their own cell and of core neighbours in nearby
   cells;
5. the coordinate labels are joined back to the points.

Groups are given by ``keys`` (for example the dataset, a group key or a
day); ``eps`` and ``min_pts`` are columns, constant within a group, so one
plan clusters many groups with different parameters at once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denscan.functions.geometry import TILE_LEVEL, squared_gap, tiles_around, within_eps
from denscan.functions.keys import join_on, prefixed
from denscan.operators.components import connected_components
from denscan.operators.neighbors import cell_parts, coordinate_table, core_flags, in_cut_parts, near_parts
from denscan.session import materialize

NOISE = -1


def cluster_coordinates(
    points: DataFrame,
    keys: list[str],
    id_col: str = "point_id",
    exact_counts: bool = False,
    core_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the distinct coordinates of ``points``.

    Returns ``(cores, others)``:

    * cores: keys, x, y, w, min_id, cluster_id (one row per core
      coordinate; ``n_neighbors`` too with ``exact_counts``);
    * others: keys, x, y, w, min_id, cx, cy, cell_cluster, plus the
      coordinate columns needed to find their core neighbours: one row per
      non-core coordinate.

    ``core_col`` names precomputed core flags on ``points`` to use instead
    of counting neighbours.
    """
    # Tables written to the shared checkpoint folder at the points that
    # later steps read several times: they keep every plan small and let a
    # lost executor recompute from there instead of from the scan.
    coords = materialize(coordinate_table(points, keys, id_col, core_col), "coordinates")
    flags = materialize(core_flags(coords, keys, exact_counts), "core_flags")

    cores = flags.where(F.col("is_core"))
    # Every core cell is one graph vertex.  Its id is made unique here and
    # written out, rather than taken from the points: ids need not be unique
    # across coordinates (an event seen at two places), and the cluster id
    # is derived afterwards as the smallest core id of the component.
    core_cells = cores.groupBy(*keys, "cx", "cy").agg(F.min("min_id").alias("cell_min"), F.max("eps").alias("eps"), *extremes())
    core_cells = materialize(core_cells.withColumn("vid", F.monotonically_increasing_id()), "core_cells")
    cells = join_on(core_cells, cell_components(cores, core_cells, keys), keys + ["vid"])
    names = cells.groupBy(*keys, "component").agg(F.min("cell_min").alias("cluster_id"))
    cell_cluster = join_on(cells, names, keys + ["component"]).select(*keys, "cx", "cy", "cluster_id")
    cell_cluster = materialize(cell_cluster, "cell_clusters")

    core_cols = [*keys, "x", "y", "w", "min_id", "eps", "min_pts", "cx", "cy", "cluster_id"]
    if exact_counts:
        core_cols.append("n_neighbors")
    labeled_cores = materialize(join_on(cores, cell_cluster, keys + ["cx", "cy"]).select(*core_cols), "labeled_cores")

    others = flags.where(~F.col("is_core"))
    others = join_on(
        others, cell_cluster.withColumnRenamed("cluster_id", "cell_cluster"), keys + ["cx", "cy"], "left"
    )
    other_cols = [*keys, "x", "y", "w", "min_id", "eps", "min_pts", "cx", "cy", "cell_cluster"]
    if exact_counts:
        other_cols.append("n_neighbors")
    return labeled_cores, others.select(*other_cols)


def nearest_rows(cells: DataFrame, keys: list[str], axis: str, toward_plus: bool, extra: list[str]) -> DataFrame:
    """Per cell and per value of the other axis, the one coordinate nearest
    the neighbouring cell in direction ``axis`` (+ or -).

    Two cells offset along ``axis`` hold a pair closer than eps exactly when
    these reduced rows do: for a fixed value of the other axis, the
    coordinate nearest the other cell is closest to every point there.  A
    cell keeps at most one row per grid line, however dense it is.
    """
    other = "y" if axis == "x" else "x"
    pick = F.max(axis) if toward_plus else F.min(axis)
    return cells.groupBy(*keys, "cx", "cy", other).agg(
        pick.alias(axis), F.max("eps").alias("eps"), *[F.max(c).alias(c) for c in extra]
    )


def extremes() -> list[Column]:
    """Aggregates of a cell: its bounds x0, x1, y0, y1 and, on each of them, the other coordinate of a point there."""
    found = []
    for axis, other in ("xy", "yx"):
        found += [F.min(axis).alias(f"{axis}0"), F.max(axis).alias(f"{axis}1")]
        found += [F.min_by(other, axis).alias(f"{axis}0_{other}"), F.max_by(other, axis).alias(f"{axis}1_{other}")]
    return found


def cell_components(cores: DataFrame, core_cells: DataFrame, keys: list[str]) -> DataFrame:
    """The component of every core cell: keys, vid, component.

    Two cells are linked when a core of one is closer than eps to a core of the
    other.  The outermost cores of the cells show most links.  Cells that are
    near each other but still in different components are then compared by all
    cores that matter, and the links found there join the components.
    """
    a = prefixed(core_cells.drop("cell_min"), "a_", keys).withColumn("tile", F.explode(tiles_around("a_cx", "a_cy")))
    a = a.withColumns({"tx": F.col("tile.tx"), "ty": F.col("tile.ty")}).drop("tile")
    b = prefixed(core_cells.drop("cell_min", "eps"), "b_", keys)
    b = b.withColumns({f"t{c}": F.shiftright(f"b_c{c}", TILE_LEVEL) for c in "xy"})
    right = F.col("b_cx") > F.col("a_cx")
    ahead = right | ((F.col("b_cx") == F.col("a_cx")) & (F.col("b_cy") > F.col("a_cy")))
    ends = [[(F.col(f"{s}_x{i}"), F.col(f"{s}_x{i}_y")) for i in "01"] + [(F.col(f"{s}_y{i}_x"), F.col(f"{s}_y{i}")) for i in "01"] for s in "ab"]
    linked = reduce(or_, [within_eps(*p, *q, "a_eps") for p in ends[0] for q in ends[1]])
    near = join_on(a, b, [*keys, "tx", "ty"]).where(ahead & (squared_gap("a_", "b_") < F.col("a_eps") * F.col("a_eps")))
    near = near.select(
        *keys, F.col("a_vid").alias("src"), F.col("b_vid").alias("dst"), right.alias("right"), linked.alias("linked")
    )
    near = materialize(near, "near_core_cells")
    first = connected_components(
        near.where("linked"), keys, vertices=core_cells.select(*keys, F.col("vid").alias("vertex"))
    ).withColumnRenamed("vertex", "vid")

    apart = near.where(~F.col("linked")).drop("linked")
    for end in ("src", "dst"):
        apart = join_on(apart, first.select(*keys, F.col("vid").alias(end), F.col("component").alias(f"{end}_component")), [*keys, end])
    apart = materialize(apart.where("src_component != dst_component"), "cells_apart")
    links = materialize(facing_links(apart, cores, core_cells, keys), "component_links")
    if links.isEmpty():
        return first
    joined = connected_components(links, keys).select(*keys, F.col("vertex").alias("component"), F.col("component").alias("joined"))
    return join_on(first, joined, [*keys, "component"], "left").select(*keys, "vid", F.coalesce("joined", "component").alias("component"))


def facing_links(apart: DataFrame, cores: DataFrame, core_cells: DataFrame, keys: list[str]) -> DataFrame:
    """Which of the cell pairs ``apart`` hold cores closer than eps: keys, src, dst (their components).

    Cells to the right are compared along x, cells straight above along y, with
    one core for each grid line of a cell: the one nearest the other cell.
    """
    ends = apart.select(*keys, F.explode(F.array("src", "dst")).alias("vid")).distinct()
    cells = join_on(core_cells.select(*keys, "cx", "cy", "vid"), ends, [*keys, "vid"], "left_semi")
    cores = materialize(join_on(cores.select(*keys, "x", "y", "eps", "cx", "cy"), cells, [*keys, "cx", "cy"]), "cores_apart")
    links = []
    for axis, pairs in (("x", apart.where("right")), ("y", apart.where(~F.col("right")))):
        a, b = (nearest_rows(cores, keys, axis, plus, ["vid"]) for plus in (True, False))
        pairs = join_on(pairs, a.select(*keys, "x", "y", "eps", F.col("vid").alias("src")), [*keys, "src"])
        pairs = join_on(pairs, b.select(*keys, F.col("x").alias("b_x"), F.col("y").alias("b_y"), F.col("vid").alias("dst")), [*keys, "dst"])
        links.append(pairs.where(within_eps("x", "y", "b_x", "b_y", "eps")))
    return links[0].unionByName(links[1]).select(
        *keys, F.col("src_component").alias("src"), F.col("dst_component").alias("dst")
    ).distinct()


def border_links(others: DataFrame, cores: DataFrame, keys: list[str]) -> DataFrame:
    """Every (non-core coordinate, cluster of a core neighbour) pair, distinct.

    Includes the cluster of the coordinate's own cell (all points of a cell
    are neighbours) and those of cores in the 24 surrounding cells.  Cores are
    compared one by one only where eps cuts through parts of a cluster's cells
    and none of its parts lies wholly within it.
    """
    place = [*keys, "x", "y", "cluster_id"]
    same = others.where(F.col("cell_cluster").isNotNull()).select(*keys, "x", "y", F.col("cell_cluster").alias("cluster_id"))
    parts = materialize(cell_parts(cores, keys, ["cluster_id"]), "core_parts")
    near = near_parts(others, parts, keys, ["cluster_id"]).groupBy(*place).agg(F.max("whole").alias("whole"))
    near = materialize(near, "near_clusters")
    unsure = near.where(~F.col("whole")).select(*place)
    probes = join_on(others, unsure.select(*keys, "x", "y").distinct(), [*keys, "x", "y"], "left_semi")
    cut = join_on(near_parts(probes, parts, keys, ["cluster_id"]), unsure, place, "left_semi")
    cut = in_cut_parts(cut, cores, keys, ["cluster_id"])
    return same.unionByName(near.where("whole").select(*place)).unionByName(cut).distinct()


def dbscan_coordinates(
    points: DataFrame,
    keys: list[str],
    id_col: str = "point_id",
    border: str = "first",
    exact_counts: bool = False,
    core_col: str | None = None,
) -> DataFrame:
    """Coordinate-level labels: keys, x, y, cluster_id, is_core (+ n_neighbors).

    With ``border="all"`` a border coordinate has one row per cluster.
    """
    cores, others = cluster_coordinates(points, keys, id_col, exact_counts, core_col)
    extra = ["n_neighbors"] if exact_counts else []
    links = border_links(others, cores, keys)
    if border == "first":
        links = links.groupBy(*keys, "x", "y").agg(F.min("cluster_id").alias("cluster_id"))
    elif border != "all":
        raise ValueError("border must be 'first' or 'all'")
    labeled_others = join_on(others.select(*keys, "x", "y", *extra), links, keys + ["x", "y"], "left")
    labeled_others = labeled_others.select(
        *keys, "x", "y", F.coalesce(F.col("cluster_id"), F.lit(NOISE)).cast("bigint").alias("cluster_id"),
        F.lit(False).alias("is_core"), *extra,
    )
    core_rows = cores.select(*keys, "x", "y", F.col("cluster_id").cast("bigint"), F.lit(True).alias("is_core"), *extra)
    return core_rows.unionByName(labeled_others)


def dbscan(
    points: DataFrame,
    keys: list[str] | tuple = (),
    id_col: str = "point_id",
    border: str = "first",
    exact_counts: bool = False,
    eps: float | None = None,
    min_pts: int | None = None,
) -> DataFrame:
    """Label every point: its columns plus cluster_id and is_core.

    ``points`` needs the group ``keys``, ``id_col``, ``x`` and ``y``, and the
    columns ``eps`` and ``min_pts`` unless given as arguments for all groups.  ``border="all"`` lists a border point once per cluster
    whose cores reach it.  ``exact_counts`` adds ``n_neighbors``.
    """
    keys = list(keys)
    if eps is not None:
        points = points.withColumn("eps", F.lit(float(eps)))
    if min_pts is not None:
        points = points.withColumn("min_pts", F.lit(int(min_pts)))
    labels = dbscan_coordinates(points, keys, id_col, border, exact_counts)
    return join_on(points, labels, [*keys, "x", "y"])

"""Eps-neighbourhoods as equi-joins on grid cells.

A distance join has no equality key, so Spark would plan it as a nested
loop.  Instead every point gets a square cell of side ``eps / 1.4142136``:

* two points of the same cell are always neighbours (the cell diagonal is
  shorter than eps), so a cell's own contribution to a neighbour count is
  just its size and never needs pairs;
* a neighbour can only lie in one of the 24 surrounding cells with
  ``|dx|, |dy| <= 2``, so one side of the join is exploded over those cell
  offsets and joined on ``(group keys, cell)``; a residual squared-distance
  filter keeps the true pairs.

The join runs over distinct coordinates with a weight (how many points sit
there), not over points, so a pile of points on one coordinate costs one
row.  Exploding over one offset of each ``(o, -o)`` pair finds every
cross-cell pair exactly once, halving the join.

Where exact counts are asked for, whole squares are added up and points are
compared only along the circle of radius eps (see ``neighbor_counts``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denscan.functions.geometry import (
    HALF_OFFSETS,
    NEAR_OFFSETS,
    TILE_LEVEL,
    cell_index,
    offsets_column,
    small_cell_side,
    squared_gap,
    squared_span,
    tiles_around,
    within_eps,
)
from denscan.functions.keys import and_all, join_on, prefixed, same_keys
from denscan.operators.discs import disc_counts
from denscan.session import materialize

#: Parts in which the points of a crowded cell are looked up.
SPREAD = 64
#: Halvings of a small cell's side that give the side of its parts.
PART_LEVEL = 2
#: Coordinates that one call counts, more or less.
LOT = 1 << 16


def coordinate_table(points: DataFrame, keys: list[str], id_col: str, core_col: str | None = None) -> DataFrame:
    """Distinct coordinates per group with their weight and smallest id.

    ``points`` needs the group ``keys``, ``id_col``, ``x``, ``y`` and the
    group's ``eps`` and ``min_pts`` columns.  Output columns: keys, x, y,
    eps, min_pts, w (points on the coordinate), min_id, cx, cy (small cell),
    and ``given_core`` when ``core_col`` names precomputed core flags.
    """
    aggs = [
        F.count(F.lit(1)).alias("w"),
        F.min(id_col).alias("min_id"),
        F.max("eps").alias("eps"),
        F.max("min_pts").alias("min_pts"),
    ]
    if core_col:
        aggs.append(F.max(core_col).alias("given_core"))
    coords = points.groupBy(*keys, "x", "y").agg(*aggs)
    side = small_cell_side("eps")
    return coords.withColumn("cx", cell_index("x", side)).withColumn("cy", cell_index("y", side))


def cell_pairs(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    offsets: list[tuple[int, int]],
    a_cols: list[str] = (),
    b_cols: list[str] = (),
) -> DataFrame:
    """Pairs of coordinates (a in one cell, b in a cell at one of ``offsets``)
    of the same group with distance < eps.

    Output: keys, x, y, eps, ``a_cols`` from a; b_x, b_y and ``b_`` +
    ``b_cols`` from b.
    """
    o = offsets_column(offsets)
    left = (
        a.select(*keys, "x", "y", "eps", "cx", "cy", *a_cols)
        .withColumn("o", F.explode(o))
        .select(
            *keys, "x", "y", "eps", *a_cols,
            (F.col("cx") + F.col("o.ox")).alias("ncx"),
            (F.col("cy") + F.col("o.oy")).alias("ncy"),
        )
    )
    right = b.select(
        *[F.col(k).alias("b_" + k) for k in keys],
        F.col("x").alias("b_x"), F.col("y").alias("b_y"),
        F.col("cx").alias("b_cx"), F.col("cy").alias("b_cy"),
        *[F.col(c).alias("b_" + c) for c in b_cols],
    )
    cond = and_all(
        same_keys(keys, ["b_" + k for k in keys]),
        F.col("ncx") == F.col("b_cx"),
        F.col("ncy") == F.col("b_cy"),
    )
    return (
        left.join(right, cond, "inner")
        .where(within_eps("x", "y", "b_x", "b_y", "eps"))
        .drop(*["b_" + k for k in keys], "ncx", "ncy", "b_cx", "b_cy")
    )


def cell_weights(coords: DataFrame, keys: list[str]) -> DataFrame:
    """Points per small cell: keys, cx, cy, cell_w."""
    return coords.groupBy(*keys, "cx", "cy").agg(F.sum("w").alias("cell_w"))


def _nodes(coords: DataFrame, keys: list[str], level: int, prefix: str) -> DataFrame:
    """The occupied cells whose side is that of the small cells halved
    ``level`` times: keys, qx, qy, coordinates n, points w and bounds."""
    nodes = _at_level(coords, level).groupBy(*keys, "qx", "qy").agg(
        F.count("*").alias("n"), F.sum("w").alias("w"), F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"), F.max("eps").alias("eps"),
    )
    return prefixed(nodes, prefix, keys)


def _at_level(coords: DataFrame, level: int) -> DataFrame:
    side = small_cell_side("eps") / 2**level
    return coords.withColumns({"qx": cell_index("x", side), "qy": cell_index("y", side)})


def _reached(pairs: DataFrame, keys: list[str], listed: int) -> DataFrame:
    """Of pairs of cells a and b, those whose bounds come closer than eps.

    Adds ``whole`` (every coordinate of one is a neighbour of every one of
    the other) and ``few`` (at most ``listed`` pairs of coordinates)."""
    limit = F.col("a_eps") * F.col("a_eps")
    return pairs.where(squared_gap("a_", "b_") < limit).select(
        *keys, *[f"{side}_{c}" for side in "ab" for c in ("qx", "qy", "w", "n")],
        (squared_span("a_", "b_") < limit).alias("whole"), (F.col("a_n") * F.col("b_n") <= listed).alias("few"),
    )


def near_cells(coords: DataFrame, keys: list[str], listed: int = 1024) -> list[DataFrame]:
    """Pairs of cells with neighbours across them, one table for each level.

    Level 0 holds the pairs of nearby small cells.  A pair that is neither
    wholly within eps nor has few coordinates is replaced by the pairs of its
    quarters on the next level.  So of two crowded cells only the parts that
    eps cuts through are ever taken apart.
    """
    a, b = _nodes(coords, keys, 0, "a_"), _nodes(coords, keys, 0, "b_")
    a = a.withColumn("o", F.explode(offsets_column(HALF_OFFSETS)))
    a = a.withColumns({"b_qx": F.col("a_qx") + F.col("o.ox"), "b_qy": F.col("a_qy") + F.col("o.oy")}).drop("o")
    levels = []
    while True:
        pairs = join_on(a, b, [*keys, "b_qx", "b_qy"])
        levels.append(materialize(_reached(pairs, keys, listed), "near_cells"))
        crowded = levels[-1].where(~F.col("whole") & ~F.col("few"))
        if crowded.isEmpty():
            return levels
        crowded = crowded.select(*keys, *[F.col(f"{side}_{q}").alias(f"{side}_{q}_up") for side in "ab" for q in ("qx", "qy")])
        a, b = (
            _nodes(coords, keys, len(levels), f"{side}_").withColumns(
                {f"{side}_{q}_up": F.shiftright(f"{side}_{q}", 1) for q in ("qx", "qy")}
            )
            for side in "ab"
        )
        a = join_on(a, crowded, [*keys, "a_qx_up", "a_qy_up"])
        a = join_on(a, b.select(*keys, "b_qx_up", "b_qy_up", "b_qx", "b_qy"), [*keys, "b_qx_up", "b_qy_up"])
        b = b.drop("b_qx_up", "b_qy_up")


def crowded_counts(coords: DataFrame, keys: list[str]) -> DataFrame:
    """``neighbor_counts`` by pairs of cells, for regions too crowded to count in one task.

    n_neighbors = points in the own cell + points of the cells wholly within
    eps + weights of the coordinates within eps in the cells that eps cuts
    through.  Only the last are paired one by one, and never two crowded
    cells.
    """
    parts = []
    for level, near in enumerate(near_cells(coords, keys)):
        placed = _at_level(coords, level).select(*keys, "x", "y", "w", "eps", "qx", "qy")
        # Each pair counts for both of its ends, in one pass.
        ends = F.array(*[F.struct(F.col(f"{s}_qx").alias("qx"), F.col(f"{s}_qy").alias("qy"), F.col(f"{o}_w").alias("c")) for s, o in ("ab", "ba")])
        whole = near.where("whole").select(*keys, F.inline(ends)).groupBy(*keys, "qx", "qy").agg(F.sum("c").alias("c"))
        parts.append(join_on(placed.select(*keys, "x", "y", "qx", "qy"), whole, [*keys, "qx", "qy"]).select(*keys, "x", "y", "c"))
        cut = near.where(~F.col("whole") & F.col("few")).select(*keys, "a_qx", "a_qy", "b_qx", "b_qy")
        for side in "ab":
            cut = join_on(cut, prefixed(placed, f"{side}_", keys), [*keys, f"{side}_qx", f"{side}_qy"])
        ends = F.array(*[F.struct(F.col(f"{s}_x").alias("x"), F.col(f"{s}_y").alias("y"), F.col(f"{o}_w").alias("c")) for s, o in ("ab", "ba")])
        parts.append(cut.where(within_eps("a_x", "a_y", "b_x", "b_y", "a_eps")).select(*keys, F.inline(ends)))
    cross = reduce(DataFrame.unionByName, parts).groupBy(*keys, "x", "y").agg(F.sum("c").alias("cross_w"))
    out = join_on(coords, cell_weights(coords, keys), keys + ["cx", "cy"])
    out = join_on(out, cross, keys + ["x", "y"], "left")
    return out.withColumn(
        "n_neighbors", (F.col("cell_w") + F.coalesce(F.col("cross_w"), F.lit(0))).cast("bigint")
    ).drop("cross_w", "cell_w")


def neighbor_counts(coords: DataFrame, keys: list[str], held: int = 1 << 20) -> DataFrame:
    """Exact neighbour count ``n_neighbors`` (self included) of every coordinate.

    The plane is cut into tiles of small cells, and the coordinates of a tile
    are counted in one task together with those around it.  Tiles with more than
    ``held`` coordinates in and around them are spread over many tasks (see
    ``crowded_counts``).
    """
    tile, place = [*keys, "tx", "ty"], [*keys, "x", "y"]
    sizes = coords.groupBy(*keys, "cx", "cy").agg(F.count("*").alias("n")).select(*keys, "n", F.inline(tiles_around()))
    sizes = materialize(sizes.groupBy(*tile).agg(F.sum("n").alias("n")), "tile_sizes")
    crowded = sizes.where(F.col("n") > held).drop("n")
    own = {f"t{c}": F.shiftright(f"c{c}", TILE_LEVEL) for c in "xy"}
    inner = (F.col("tx") == F.col("own_tx")) & (F.col("ty") == F.col("own_ty"))
    around = coords.select(*place, "w", "eps", *[c.alias(f"own_{t}") for t, c in own.items()], F.inline(tiles_around()))
    around = around.select(*place, "w", "eps", inner.alias("inner"), "tx", "ty")
    few = around if crowded.isEmpty() else join_on(around, crowded, tile, "left_anti")

    def count(rows: pa.Table) -> pa.Table:
        x, y, w, inner, tx, ty = (rows[c].to_numpy() for c in ("x", "y", "w", "inner", "tx", "ty"))
        eps, counts = rows["eps"][0].as_py(), np.zeros(len(x), np.int64)
        order = np.lexsort((ty, tx))
        borders = np.flatnonzero(np.diff(tx[order]) | np.diff(ty[order])) + 1
        for one in np.split(order, borders):
            counts[one] = disc_counts(x[one], y[one], w[one], inner[one], eps)
        return rows.select(place).append_column("n_neighbors", pa.array(counts)).filter(rows["inner"])

    # Most tiles hold few coordinates, so a group's tiles are handed over in lots.
    largest = sizes.groupBy(*keys).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
    lots = F.pmod(F.xxhash64("tx", "ty"), F.lit(largest // LOT + 1))
    # Counting takes long for the size of the rows: deal them to all tasks.
    tasks = int(coords.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = few.withColumn("lot", lots).repartition(tasks, *keys, "lot")
    schema = coords.select(*place).schema.add("n_neighbors", "long")
    counts = dealt.groupBy(*keys, "lot").applyInArrow(count, schema)
    if few is not around:
        region = join_on(around, crowded, tile, "left_semi").select(*place).distinct()
        region = materialize(join_on(coords, region, place, "left_semi"), "crowded_region")
        rest = join_on(crowded_counts(region, keys).withColumns(own), crowded, tile, "left_semi")
        counts = counts.unionByName(rest.select(*place, "n_neighbors"))
    return join_on(coords, counts, place)


def cell_parts(coords: DataFrame, keys: list[str], cols: list[str] = ()) -> DataFrame:
    """The occupied parts of the small cells: keys, cx, cy, qx, qy, points w, bounds and ``cols``, constant in a cell.

    A cell has at most 16 of them, however many points it holds.
    """
    bounds = [f(axis).alias(f"{axis}{i}") for axis in "xy" for i, f in enumerate((F.min, F.max))]
    return _at_level(coords, PART_LEVEL).groupBy(*keys, "cx", "cy", "qx", "qy").agg(
        F.sum("w").alias("w"), *bounds, *[F.max(c).alias(c) for c in cols]
    )


def near_parts(probes: DataFrame, parts: DataFrame, keys: list[str], cols: list[str] = ()) -> DataFrame:
    """Each coordinate of ``probes`` with the parts of other cells that come closer to it than eps.

    Output: keys, x, y, eps, qx, qy, w and ``cols`` of the part, and ``whole``
    (all of the part is closer than eps; always so where it has one coordinate).
    """
    a = probes.select(*keys, "x", "y", "eps", "cx", "cy", F.inline(tiles_around()))
    b = parts.select(
        *keys, F.shiftright("cx", TILE_LEVEL).alias("tx"), F.shiftright("cy", TILE_LEVEL).alias("ty"),
        F.col("cx").alias("b_cx"), F.col("cy").alias("b_cy"), "x0", "x1", "y0", "y1", "qx", "qy", "w", *cols,
    )
    pairs = join_on(a, b, [*keys, "tx", "ty"]).where((F.col("cx") != F.col("b_cx")) | (F.col("cy") != F.col("b_cy")))
    near = [F.greatest(F.lit(0), F.col(f"{c}0") - F.col(c), F.col(c) - F.col(f"{c}1")) for c in "xy"]
    far = [F.greatest(F.col(f"{c}1") - F.col(c), F.col(c) - F.col(f"{c}0")) for c in "xy"]
    limit = F.col("eps") * F.col("eps")
    pairs = pairs.where(near[0] * near[0] + near[1] * near[1] < limit)
    return pairs.select(*keys, "x", "y", "eps", "qx", "qy", "w", *cols, (far[0] * far[0] + far[1] * far[1] < limit).alias("whole"))


def in_cut_parts(near: DataFrame, coords: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Of the parts that eps cuts through (see ``near_parts``), the coordinates within it: keys, x, y and their ``cols``."""
    members = _at_level(coords, PART_LEVEL).select(*keys, "qx", "qy", F.col("x").alias("b_x"), F.col("y").alias("b_y"), *cols)
    pairs = join_on(near.where(~F.col("whole")).select(*keys, "x", "y", "eps", "qx", "qy"), members, [*keys, "qx", "qy"])
    return pairs.where(within_eps("x", "y", "b_x", "b_y", "eps")).select(*keys, "x", "y", *cols)


def core_flags(coords: DataFrame, keys: list[str], exact_counts: bool = False) -> DataFrame:
    """Add ``is_core`` (and ``n_neighbors`` when exact) per coordinate.

    ``coords`` is read several times.  Without exact counts, a cell holding at
    least min_pts points is core as a whole.  The coordinates of sparser cells
    count the parts of nearby cells, which tells at least and at most how many
    neighbours they have.  Only where min_pts lies between the two are points
    compared, and only those in parts that eps cuts through.
    """
    if exact_counts:
        out = neighbor_counts(coords, keys)
        return out.withColumn("is_core", F.col("n_neighbors") >= F.col("min_pts"))
    with_w = join_on(coords, cell_weights(coords, keys), keys + ["cx", "cy"])
    if "given_core" in coords.columns:
        # Flags computed elsewhere (for example over a point's whole
        # neighbourhood while ``coords`` is one partial area).
        return with_w.withColumnRenamed("given_core", "is_core")
    dense = with_w.where(F.col("cell_w") >= F.col("min_pts")).withColumn("is_core", F.lit(True))
    sparse = materialize(with_w.where(F.col("cell_w") < F.col("min_pts")), "sparse_coordinates")
    parts = materialize(cell_parts(coords, keys), "cell_parts")
    place = [*keys, "x", "y"]
    bounds = near_parts(sparse, parts, keys).groupBy(*place).agg(
        F.sum(F.when(F.col("whole"), F.col("w")).otherwise(0)).alias("least"), F.sum("w").alias("most")
    )
    bounds = join_on(sparse, bounds, place, "left").withColumns(
        {c: F.col("cell_w") + F.coalesce(c, F.lit(0)) for c in ("least", "most")}
    )
    bounds = materialize(bounds, "neighbor_bounds")
    open_ = (F.col("least") < F.col("min_pts")) & (F.col("most") >= F.col("min_pts"))
    cut = in_cut_parts(near_parts(bounds.where(open_), parts, keys), coords.withColumnRenamed("w", "b_w"), keys, ["b_w"])
    cut = cut.groupBy(*place).agg(F.sum("b_w").alias("cut_w"))
    sparse = join_on(bounds, cut, place, "left").withColumn(
        "is_core", F.col("least") + F.coalesce("cut_w", F.lit(0)) >= F.col("min_pts")
    )
    return dense.unionByName(sparse.drop("least", "most", "cut_w"))


def point_blocks(points: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """The points of every small cell in blocks: keys, cx, cy, block, members.

    ``cells`` names the number of ``blocks`` of each cell.  Only the crowded ones
    are looked up, and each is repeated for all ``SPREAD`` parts of its points, so
    no task gets all points of one cell.
    """
    crowded = cells.where("blocks > 1").select(*keys, "cx", "cy", "blocks", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    digest = F.xxhash64("id", "x", "y")
    placed = points.withColumns({"digest": digest, "part": F.pmod(digest, F.lit(SPREAD))})
    placed = join_on(placed, crowded, [*keys, "cx", "cy", "part"], "left")
    block = F.coalesce(F.pmod(F.shiftright("digest", 8), F.col("blocks")), F.lit(0)).cast("bigint")
    return placed.groupBy(*keys, "cx", "cy", block.alias("block")).agg(F.collect_list(F.struct("id", "x", "y")).alias("members"))


def point_pairs(points: DataFrame, keys: list[str], id_col: str, both_ways: bool = True, block_ids: int = 1024) -> DataFrame:
    """All ordered pairs (point_id, neighbor_id) of points of one group closer
    than eps, each point paired with itself, coinciding points paired too.
    Without ``both_ways`` each pair of different points comes once, the smaller
    id first.

    The points of a small cell travel in blocks of about ``block_ids``.  Cells
    are paired first, then their blocks, and the points of two blocks are
    compared where these meet.  So the shuffles move blocks and never pairs, and
    the pairs of a crowded cell are made by many tasks.  The output is as large
    as the neighbour relation.
    """
    side = small_cell_side("eps")
    placed = points.select(*keys, F.col(id_col).alias("id"), "x", "y", "eps", cell_index("x", side).alias("cx"), cell_index("y", side).alias("cy"))
    bounds = [f(axis).alias(f"{axis}{i}") for axis in "xy" for i, f in enumerate((F.min, F.max))]
    cells = placed.groupBy(*keys, "cx", "cy").agg(F.ceil(F.count("*") / block_ids).alias("blocks"), F.max("eps").alias("eps"), *bounds)
    cells = materialize(cells, "pair_cells")
    blocks = materialize(point_blocks(placed.drop("eps"), cells, keys), "point_blocks")

    a = prefixed(cells, "a_", keys).withColumn("o", F.explode(offsets_column(NEAR_OFFSETS if both_ways else [(0, 0), *HALF_OFFSETS])))
    a = a.withColumns({"b_cx": F.col("a_cx") + F.col("o.ox"), "b_cy": F.col("a_cy") + F.col("o.oy")}).drop("o")
    pairs = join_on(a, prefixed(cells, "b_", keys), [*keys, "b_cx", "b_cy"])
    pairs = pairs.where(squared_gap("a_", "b_") < F.col("a_eps") * F.col("a_eps"))
    pairs = pairs.select(*keys, F.col("a_eps").alias("eps"), *[f"{s}_{c}" for s in "ab" for c in ("cx", "cy", "blocks")])
    for s in "ab":
        pairs = pairs.withColumn(f"{s}_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{s}_blocks") - 1)))
    # These rows are few and small, and what they make is large: deal them to all tasks.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks, *[f"{s}_{c}" for s in "ab" for c in ("cx", "cy", "block")])
    for s in "ab":
        pairs = join_on(pairs, prefixed(blocks, f"{s}_", keys), [*keys, f"{s}_cx", f"{s}_cy", f"{s}_block"])
    same = (F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy"))
    out = pairs.select(*keys, "eps", same.alias("same"), "b_members", F.inline("a_members").alias("a_id", "a_x", "a_y"))
    out = out.select(*keys, "eps", "same", "a_id", "a_x", "a_y", F.inline("b_members").alias("b_id", "b_x", "b_y"))
    out = out.where(within_eps("a_x", "a_y", "b_x", "b_y", "eps"))
    if both_ways:
        return out.select(*keys, F.col("a_id").alias("point_id"), F.col("b_id").alias("neighbor_id"))
    # Within a cell both orders of a pair turn up.
    first, second = (F.struct(*[F.col(f"{s}_{c}").alias(c) for c in ("x", "y", "id")]) for s in "ab")
    out = out.where(~F.col("same") | (first < second))
    return out.select(*keys, F.least("a_id", "b_id").alias("point_id"), F.greatest("a_id", "b_id").alias("neighbor_id"))

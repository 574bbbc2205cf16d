"""Column expressions for grid cells and distances.

Distances are compared squared, so integer inputs never go through a square
root: ``dx*dx + dy*dy < eps*eps`` is the strict neighbour test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A little more than the square root of two: a square cell of side
# eps / ROOT_TWO_UP has a diagonal strictly shorter than eps, so any two
# points of one half-open cell are neighbours under the strict test.
ROOT_TWO_UP = 1.4142136

# Cell offsets (dx, dy) that can hold a neighbour of a point when the cell
# side is eps / ROOT_TWO_UP: every offset with |dx| <= 2 and |dy| <= 2.
NEAR_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
OTHER_OFFSETS = [o for o in NEAR_OFFSETS if o != (0, 0)]
# One of each (offset, -offset) pair: a join over these finds every
# unordered pair of points in different cells exactly once.
HALF_OFFSETS = [(dx, dy) for dx, dy in OTHER_OFFSETS if dx > 0 or (dx == 0 and dy > 0)]

# Tiles have 2 ** TILE_LEVEL small cells a side.  A cell's neighbours then lie in
# four of them, so a row is repeated 4 times to meet its surroundings, not 24.
TILE_LEVEL = 2


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def small_cell_side(eps) -> Column:
    """Side of the cell in which all points are mutual eps-neighbours."""
    return _c(eps) / F.lit(ROOT_TWO_UP)


def cell_index(coord, side) -> Column:
    """Grid index of a coordinate: floor, so negative values get negative cells."""
    return F.floor(_c(coord) / _c(side)).cast("bigint")


def squared_distance(ax, ay, bx, by) -> Column:
    dx = _c(bx) - _c(ax)
    dy = _c(by) - _c(ay)
    return dx * dx + dy * dy


def within_eps(ax, ay, bx, by, eps) -> Column:
    """Strict neighbour test: distance < eps."""
    e = _c(eps)
    return squared_distance(ax, ay, bx, by) < e * e


def offsets_column(offsets) -> Column:
    """An array of (ox, oy) structs to explode a row over nearby cells."""
    return F.array(*[F.struct(F.lit(dx).alias("ox"), F.lit(dy).alias("oy")) for dx, dy in offsets])


def tiles_around(cx: str = "cx", cy: str = "cy") -> Column:
    """The four tiles (tx, ty) that hold all cells up to two away from a small cell."""
    sides = [[F.shiftright(F.col(c) + F.lit(d), TILE_LEVEL) for d in (-2, 2)] for c in (cx, cy)]
    return F.array(*[F.struct(tx.alias("tx"), ty.alias("ty")) for tx in sides[0] for ty in sides[1]])


def squared_gap(a: str, b: str) -> Column:
    """Least squared distance between two boxes, given by columns x0, x1, y0, y1 with the prefixes ``a`` and ``b``."""
    def gap(axis: str) -> Column:
        return F.greatest(F.lit(0), F.col(f"{b}{axis}0") - F.col(f"{a}{axis}1"), F.col(f"{a}{axis}0") - F.col(f"{b}{axis}1"))

    return gap("x") * gap("x") + gap("y") * gap("y")


def squared_span(a: str, b: str) -> Column:
    """Largest squared distance between points of two boxes (see ``squared_gap``)."""
    def span(axis: str) -> Column:
        return F.greatest(F.col(f"{b}{axis}1") - F.col(f"{a}{axis}0"), F.col(f"{a}{axis}1") - F.col(f"{b}{axis}0"))

    return span("x") * span("x") + span("y") * span("y")

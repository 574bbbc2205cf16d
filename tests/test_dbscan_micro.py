"""DBSCAN on small hand-made point sets and against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from denscan.operators import discs
from denscan.operators.dbscan import dbscan
from denscan.operators.neighbors import cell_parts, coordinate_table, core_flags, near_cells, near_parts, neighbor_counts


def make_points(spark, coords, eps, min_pts, dataset="d"):
    rows = [(i, dataset, int(x), int(y)) for i, (x, y) in enumerate(coords)]
    df = spark.createDataFrame(rows, "point_id bigint, dataset string, x bigint, y bigint")
    return df.withColumn("eps", F.lit(float(eps))).withColumn("min_pts", F.lit(int(min_pts)))


def labels(spark, coords, eps, min_pts, border="first", exact=False):
    out = dbscan(make_points(spark, coords, eps, min_pts), ["dataset"], "point_id", border, exact)
    cols = ["point_id", "cluster_id", "is_core"] + (["n_neighbors"] if exact else [])
    return sorted(tuple(r) for r in out.select(*cols).collect())


def brute_force(coords, eps, min_pts):
    """Sequential reference: neighbours by scanning all points."""
    n = len(coords)
    nb = [[j for j in range(n) if (coords[i][0] - coords[j][0]) ** 2 + (coords[i][1] - coords[j][1]) ** 2 < eps * eps]
          for i in range(n)]
    core = [len(nb[i]) >= min_pts for i in range(n)]
    comp = [-1] * n
    for i in range(n):
        if core[i] and comp[i] == -1:
            stack, members = [i], []
            comp[i] = i
            while stack:
                u = stack.pop()
                members.append(u)
                for v in nb[u]:
                    if core[v] and comp[v] == -1:
                        comp[v] = i
                        stack.append(v)
            root = min(members)
            for u in members:
                comp[u] = root
    out = []
    for i in range(n):
        if core[i]:
            out.append((i, comp[i], True))
        else:
            adj = [comp[j] for j in nb[i] if core[j]]
            out.append((i, min(adj) if adj else -1, False))
    return sorted(out)


def test_strict_radius(spark):
    pts = [(0, 0), (3, 4), (6, 8)]
    assert labels(spark, pts, 5, 2) == [(0, -1, False), (1, -1, False), (2, -1, False)]


def test_chain_all_core_and_counts(spark):
    pts = [(0, 0), (3, 4), (6, 8)]
    assert labels(spark, pts, 6, 2, exact=True) == [(0, 0, True, 2), (1, 0, True, 3), (2, 0, True, 2)]


def test_border_below_core_id(spark):
    pts = [(0, 0), (3, 4), (6, 8)]
    assert labels(spark, pts, 6, 3) == [(0, 1, False), (1, 1, True), (2, 1, False)]


AMBIGUOUS = [(x, 0) for x in (0, 0, 2, 4, 8, 12, 14, 16, 16, 100)]


def test_ambiguous_border_first(spark):
    got = labels(spark, AMBIGUOUS, 5, 4, exact=True)
    assert [r[1] for r in got] == [0, 0, 0, 0, 0, 5, 5, 5, 5, -1]
    assert [r[3] for r in got] == [4, 4, 4, 5, 3, 5, 4, 4, 4, 1]
    assert not got[4][2]


def test_ambiguous_border_all(spark):
    got = labels(spark, AMBIGUOUS, 5, 4, border="all")
    assert [(p, c) for p, c, _ in got if p == 4] == [(4, 0), (4, 5)]
    assert len(got) == 11


def test_narrow_halo_case_is_exact(spark):
    pts = [(0, 0), (92, 0), (93, 0), (100, 0), (107, 0), (108, 0), (200, 100)]
    got = labels(spark, pts, 10, 5)
    assert got == [(0, -1, False), (1, 3, False), (2, 3, False), (3, 3, True), (4, 3, False), (5, 3, False), (6, -1, False)]


def test_empty_input(spark):
    df = make_points(spark, [], 5, 2)
    assert dbscan(df, ["dataset"], "point_id").count() == 0


def test_single_point(spark):
    assert labels(spark, [(7, 7)], 5, 2) == [(0, -1, False)]
    assert labels(spark, [(7, 7)], 5, 1) == [(0, 0, True)]


def test_duplicates_form_one_cluster(spark):
    assert labels(spark, [(3, 3)] * 4, 1, 4) == [(i, 0, True) for i in range(4)]
    assert labels(spark, [(3, 3)] * 3, 1, 4) == [(i, -1, False) for i in range(3)]


def test_negative_coordinates_shift_invariant(spark):
    rnd = random.Random(3)
    pts = [(rnd.randint(-40, 40), rnd.randint(-40, 40)) for _ in range(120)]
    moved = [(x + 1000, y + 1000) for x, y in pts]
    assert labels(spark, pts, 9, 4) == labels(spark, moved, 9, 4)


@pytest.mark.parametrize("seed", [1, 2, 5])
def test_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    pts = []
    for _ in range(4):
        cx, cy = rnd.randint(0, 2000), rnd.randint(0, 2000)
        pts += [(int(rnd.gauss(cx, 60)), int(rnd.gauss(cy, 60))) for _ in range(60)]
    pts += [(rnd.randint(0, 2000), rnd.randint(0, 2000)) for _ in range(20)]
    pts += pts[:15]
    eps, min_pts = rnd.choice([(40, 4), (55, 6), (30, 3)])
    assert labels(spark, pts, eps, min_pts) == brute_force(pts, eps, min_pts)


def test_groups_are_independent(spark):
    a = make_points(spark, [(0, 0), (1, 0), (2, 0)], 2, 2, dataset="a")
    b = make_points(spark, [(0, 0), (1, 0), (2, 0)], 2, 2, dataset=None).withColumn("point_id", F.col("point_id") + 10)
    out = dbscan(a.unionByName(b), ["dataset"], "point_id").select("dataset", "point_id", "cluster_id").collect()
    assert sorted((r[0] or "", r[1], r[2]) for r in out) == [
        ("", 10, 10), ("", 11, 10), ("", 12, 10), ("a", 0, 0), ("a", 1, 0), ("a", 2, 0)
    ]


def test_ids_repeated_at_several_coordinates(spark):
    # The same id at two places (as with events delivered twice) must not
    # join the clusters around those places.
    rnd = random.Random(21)
    coords, ids = [], []
    for k, (cx, cy) in enumerate([(0, 0), (60, 0), (0, 60), (60, 60), (30, 30)]):
        for j in range(12):
            coords.append((cx + rnd.randint(-4, 4), cy + rnd.randint(-4, 4)))
            ids.append((len(ids) % 9) + (0 if j < 6 else 100 * k))
    rows = [(ids[i], "d", x, y) for i, (x, y) in enumerate(coords)]
    df = spark.createDataFrame(rows, "point_id bigint, dataset string, x bigint, y bigint").distinct()
    df = df.withColumn("eps", F.lit(4.0)).withColumn("min_pts", F.lit(3))
    got = sorted(tuple(r) for r in dbscan(df, ["dataset"]).select("point_id", "x", "y", "cluster_id", "is_core").collect())
    pts = sorted({(ids[i], x, y) for i, (x, y) in enumerate(coords)})
    by_index = brute_force([(x, y) for _, x, y in pts], 4, 3)
    # Name each brute-force cluster by its smallest core id.
    names = {}
    for i, c, core in by_index:
        if core:
            names[c] = min(names.get(c, pts[i][0]), pts[i][0])
    want = []
    for i, c, core in by_index:
        if core:
            want.append((*pts[i], names[c], True))
    for i, c, core in by_index:
        if not core:
            adj = {names[c2] for j, c2, core2 in by_index if core2 and j in _neighbours(pts, i, 4)}
            want.append((*pts[i], min(adj) if adj else -1, False))
    assert got == sorted(want)


def _neighbours(pts, i, eps):
    return {j for j, p in enumerate(pts) if (p[1] - pts[i][1]) ** 2 + (p[2] - pts[i][2]) ** 2 < eps * eps}


def test_neighbor_counts_of_a_dense_pile_list_few_pairs(spark):
    rng = np.random.default_rng(1)
    pile = rng.normal(0, 40, (6000, 2)).round().astype(int)
    rows = [("a", i, int(x), int(y), 60.0, 5) for i, (x, y) in enumerate(pile)]
    rows += [(None, i, int(x) * 3, int(y), 7.5, 5) for i, (x, y) in enumerate(pile[:500])]
    points = spark.createDataFrame(rows, "dataset string, point_id bigint, x bigint, y bigint, eps double, min_pts int")
    coords = coordinate_table(points, ["dataset"], "point_id").cache()
    got = {(r.dataset, r.x, r.y): r.n_neighbors for r in neighbor_counts(coords, ["dataset"]).collect()}
    for name, eps in (("a", 60.0), (None, 7.5)):
        at = np.array([(x, y) for d, _, x, y, *_ in rows if d == name])
        near = ((at[:, None] - at[None]) ** 2).sum(2) < eps**2
        assert all(got[name, x, y] == n for (x, y), n in zip(at.tolist(), near.sum(1).tolist()))
    levels = near_cells(coords, ["dataset"])
    listed = sum(level.where("few and not whole").selectExpr("coalesce(sum(a_n * b_n), 0)").first()[0] for level in levels)
    n = coords.where("dataset = 'a'").count()
    assert len(levels) > 2 and listed < n * n / 8


def test_neighbor_counts_of_crowded_tiles_equal_those_counted_in_one_task(spark):
    rng = np.random.default_rng(3)
    pile = np.concatenate([rng.normal(0, 30, (1500, 2)), rng.normal(500, 200, (500, 2))]).round().astype(int)
    rows = [(i, int(x), int(y), 60.0, 5) for i, (x, y) in enumerate(pile)]
    points = spark.createDataFrame(rows, "point_id bigint, x bigint, y bigint, eps double, min_pts int")
    coords = coordinate_table(points, [], "point_id").cache()
    near = dict(zip(map(tuple, pile.tolist()), (((pile[:, None] - pile[None]) ** 2).sum(2) < 3600).sum(1).tolist()))
    for held in (1 << 20, 800):
        assert {(r.x, r.y): r.n_neighbors for r in neighbor_counts(coords, [], held).collect()} == near


def test_sparse_points_beside_a_crowded_cell_meet_its_parts(spark):
    rng = np.random.default_rng(4)
    pile = np.concatenate([rng.integers(0, 42, (3000, 2)), rng.integers(-90, 130, (150, 2))])
    rows = [(i, int(x), int(y), 60.0, 40) for i, (x, y) in enumerate(pile)]
    points = spark.createDataFrame(rows, "point_id bigint, x bigint, y bigint, eps double, min_pts int")
    coords = coordinate_table(points, [], "point_id").cache()
    near = (((pile[:, None] - pile[None]) ** 2).sum(2) < 3600).sum(1)
    flags = {(r.x, r.y): r.is_core for r in core_flags(coords, []).collect()}
    assert flags == dict(zip(map(tuple, pile.tolist()), (near >= 40).tolist()))
    assert 0 < sum(flags.values()) < len(flags)
    # However many points the crowded cell holds, a sparse one meets at most 16 rows of it.
    sparse = coords.where("cx != 0 or cy != 0")
    met = near_parts(sparse, cell_parts(coords.where("cx = 0 and cy = 0"), []), [])
    assert met.groupBy("x", "y").count().agg({"count": "max"}).first()[0] <= 16


def test_pairs_of_a_crowded_coordinate_equal_all_pairs(spark):
    from denscan.operators.neighbors import point_pairs

    # Made-up points: forty on one coordinate, some beside it, one out of reach.
    rows = [(i, None if i % 9 == 0 else "a", 5, 5) for i in range(40)] + [(40 + i, "a", 5 + i, 6) for i in range(5)]
    points = spark.createDataFrame(rows, "point_id bigint, g string, x bigint, y bigint").selectExpr("*", "3D eps", "2 min_pts")
    near = sorted((p, q) for p, g, x, y in rows for q, h, u, v in rows if g == h and (x - u) ** 2 + (y - v) ** 2 < 9)
    for block_ids in (3, 1024):
        assert sorted((r.point_id, r.neighbor_id) for r in point_pairs(points, ["g"], "point_id", block_ids=block_ids).collect()) == near
        once = point_pairs(points, ["g"], "point_id", both_ways=False, block_ids=block_ids)
        assert sorted((r.point_id, r.neighbor_id) for r in once.collect()) == [(p, q) for p, q in near if p < q]


def test_points_are_compared_after_the_last_shuffle(spark):
    from denscan.operators.neighbors import point_pairs

    points = spark.range(50).selectExpr("'a' AS g", "id AS point_id", "id % 7 AS x", "id AS y", "3D AS eps", "2 AS min_pts")
    for both_ways in (True, False):
        plan = point_pairs(points, ["g"], "point_id", both_ways)._jdf.queryExecution().executedPlan().toString()
        compared = plan.split("Join")[0]  # the steps that follow the last join
        assert "Exchange" not in compared and "Filter" in compared and "a_x" in compared and "b_x" in compared


def test_disc_counts_take_scattered_coordinates_together(monkeypatch):
    rng = np.random.default_rng(3)
    pile, fringe = rng.normal(0, 60, (9000, 2)), rng.uniform(-600, 600, (3000, 2))
    at, w = np.unique(np.concatenate([pile, fringe]).round().astype(int), axis=0, return_counts=True)
    inner = at[:, 0] < 100
    compared, calls = discs.weights_within, []
    monkeypatch.setattr(discs, "weights_within", lambda *args: calls.append(1) or compared(*args))
    for eps in (150.0, 149.5):
        calls.clear()
        counts = discs.disc_counts(at[:, 0], at[:, 1], w, inner, eps)[inner]
        near = [w[((at - a) ** 2).sum(1) < eps**2].sum() for a in at[inner]]
        assert (counts == near).all()
        assert len(calls) < inner.sum() / 20

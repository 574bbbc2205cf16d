"""Neighbours of many coordinates at once, inside one Spark task."""

from __future__ import annotations

import numpy as np

#: Pairs compared at a time, which bounds the memory.
PAIRS = 1 << 20
#: Pairs in one matrix, few enough for the processor's cache.
BLOCK = 1 << 17


def weights_within(ax: np.ndarray, ay: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, eps: float) -> np.ndarray:
    """For each asker (ax, ay) the summed weight of the coordinates (x, y) that are closer than eps.

    The squared distances come from one matrix product, which is exact for whole
    numbers.  Seen from one of the askers they are often small enough for short floats.
    """
    ax, ay, x, y = ax - ax[0], ay - ay[0], x - ax[0], y - ay[0]
    own, edge = ax * ax + ay * ay, x * x + y * y - eps * eps
    largest = 2 * (abs(ax).max() + abs(ay).max()) * max(abs(x).max(), abs(y).max()) + abs(edge).max() + own.max()
    kind = np.float32 if float(eps).is_integer() and largest < 1 << 24 else np.float64
    askers = np.array([-2 * ax, -2 * ay, np.ones(len(ax))], kind).T
    others, limit = np.array([x, y, edge], kind), -own[:, None].astype(kind)
    piles = np.flatnonzero(w > 1)
    found, step = np.empty(len(ax)), BLOCK // len(x) + 1
    for i in range(0, len(ax), step):
        close = askers[i : i + step] @ others < limit[i : i + step]
        found[i : i + step] = [np.count_nonzero(row) for row in close]
        if len(piles):
            found[i : i + step] += close[:, piles].astype(float) @ (w[piles] - 1)
    return found


def disc_counts(x: np.ndarray, y: np.ndarray, w: np.ndarray, inner: np.ndarray, eps: float) -> np.ndarray:
    """For every coordinate marked ``inner`` the summed weight of all coordinates closer than eps, itself included.

    Few coordinates are all compared.  Of many, squares of side eps / m that lie
    wholly within eps of another square are added up by rows, and only the
    coordinates in squares that the circle cuts are compared one by one.  Each
    coordinate is counted with the largest squares that leave few such pairs.
    """
    x, y, w = (x - x.min()).astype(float), (y - y.min()).astype(float), w.astype(float)
    counts, todo = np.zeros(len(x)), inner.copy()
    if inner.any() and inner.sum() * len(x) <= PAIRS:
        counts[inner] = weights_within(x[inner], y[inner], x, y, w, eps)
        return counts.astype(np.int64)
    for m in (2, 4, 8, 16, 32, 64, 128):
        if not todo.any():
            break
        column, row = ((c * (m / eps)).astype(np.int64) + m + 2 for c in (x, y))
        width = int(column.max()) + m + 3
        square = row * width + column
        order = np.argsort(square, kind="stable")
        held, total = square[order], np.concatenate([[0.0], np.cumsum(w[order])])
        # By row offset: how far the squares reach that lie within eps, and those that touch it.
        away = np.arange(-m - 1, m + 2)
        near, far = np.maximum(np.abs(away) - 1, 0), np.abs(away) + 1
        whole = np.array([np.sum(far[m + 1:] ** 2 + f * f < m * m) for f in far])
        cut = np.array([np.sum(near[m + 1:] ** 2 + n * n <= m * m) for n in near])
        ends = away * width + np.stack([1 - cut, np.where(whole, 1 - whole, 0), whole, cut])
        asking = order[todo[order]]
        squares, first = np.unique(square[asking], return_index=True)
        members = np.split(asking, first[1:])
        for some in np.array_split(np.arange(len(squares)), len(squares) * m // BLOCK + 1):
            left, begin, end, right = np.searchsorted(held, squares[some] + ends[:, :, None])
            sure = (total[end] - total[begin]).sum(axis=0)
            starts, lengths = np.concatenate([left, end]).T, np.concatenate([begin - left, right - end]).T
            for i, start, length, sum_ in zip(some, starts, lengths, sure):
                mine, cuts = members[i], length.sum()
                if len(mine) * cuts > PAIRS and m < 128:
                    continue
                counts[mine], todo[mine] = sum_, False
                if cuts:
                    others = order[np.repeat(start - np.cumsum(length) + length, length) + np.arange(cuts)]
                    counts[mine] += weights_within(x[mine], y[mine], x[others], y[others], w[others], eps)
    return counts.astype(np.int64)


def nearest_targets(
    ax: np.ndarray, ay: np.ndarray, tx: np.ndarray, ty: np.ndarray, name: np.ndarray, eps: float
) -> tuple[np.ndarray, np.ndarray]:
    """For every asker (ax, ay) the nearest target closer than eps: its name and squared distance, -1 where none is.

    Of equally near targets the smallest name counts.  Askers look at the squares
    around their own, first at small ones and then, if nothing is near, at larger ones.
    """
    names, squared = np.full(len(ax), -1), np.full(len(ax), -1)
    if not len(ax) or not len(tx):
        return names, squared
    left, low = min(ax.min(), tx.min()), min(ay.min(), ty.min())
    ax, ay, tx, ty = ((c - start).astype(float) for c, start in ((ax, left), (ay, low), (tx, left), (ty, low)))
    m = 2.0 ** np.clip(np.ceil(np.log2(max(1, len(tx)) / 64) / 2), 0, 6)
    todo = np.arange(len(ax))
    while m >= 1 and len(todo):
        side = eps / m
        width = int(max(ax.max(), tx.max()) // side) + 3
        asked, held = ((y // side + 1).astype(np.int64) * width + (x // side + 1).astype(np.int64) for x, y in ((ax[todo], ay[todo]), (tx, ty)))
        order, turn = np.argsort(held, kind="stable"), np.argsort(asked, kind="stable")
        held, todo = held[order], todo[turn]
        squares, first = np.unique(asked[turn], return_index=True)
        rows = squares[:, None] + np.array([-width, 0, width])
        begin, end = np.searchsorted(held, rows - 1), np.searchsorted(held, rows + 2)
        for mine, starts, ends in zip(np.split(todo, first[1:]), begin, end):
            near = np.concatenate([order[a:b] for a, b in zip(starts, ends)])
            if not len(near):
                continue
            for part in np.array_split(mine, len(mine) * len(near) // PAIRS + 1):
                d = (tx[near] - ax[part, None]) ** 2 + (ty[near] - ay[part, None]) ** 2
                least = d.min(axis=1)
                found = (least <= side * side) & (least < eps * eps)
                squared[part[found]] = least[found]
                names[part[found]] = np.where(d == least[:, None], name[near], np.iinfo(np.int64).max).min(axis=1)[found]
        todo = todo[squared[todo] < 0]
        m /= 2
    return names, squared


def kth_squared(
    ax: np.ndarray, ay: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, k: int, reach: float
) -> np.ndarray:
    """For every asker (ax, ay) the squared distance to its k-th nearest other point, -1 where that is beyond ``reach``.

    The askers are among the coordinates (x, y), which hold w points each.  They
    look at the squares around their own, small ones first; a square's side is
    the distance up to which these are sure to hold all points.
    """
    squared = np.full(len(ax), -1)
    left, low = x.min(), y.min()
    ax, ay, x, y = ((c - start).astype(float) for c, start in ((ax, left), (ay, low), (x, left), (y, low)))
    m = 2.0 ** np.clip(np.ceil(np.log2(len(x) / (8 * k)) / 2), 0, 10)
    todo = np.arange(len(ax))
    while m >= 1 and len(todo):
        side = reach / m
        width = int(x.max() // side) + 3
        asked, held = ((v // side + 1).astype(np.int64) * width + (u // side + 1).astype(np.int64) for u, v in ((ax[todo], ay[todo]), (x, y)))
        order = np.argsort(held, kind="stable")
        held, total = held[order], np.concatenate([[0], np.cumsum(w[order])])
        squares, square = np.unique(asked, return_inverse=True)
        rows = squares[:, None] + np.array([-width, 0, width])
        begin, end = np.searchsorted(held, rows - 1), np.searchsorted(held, rows + 2)
        # A small square is worth a look if its surroundings probably hold k points near enough.
        enough = (total[end] - total[begin]).sum(axis=1) > (k if m == 1 else 3 * k)
        sizes = (end - begin).sum(axis=1)
        bits = np.where(enough, np.ceil(np.log2(np.maximum(sizes, 1))), -1).astype(int)[square]
        for b in np.unique(bits[bits >= 0]):
            mine = np.flatnonzero(bits == b)
            for part in np.array_split(mine, (len(mine) << b) // PAIRS + 1):
                at, near = todo[part], square[part]
                lengths, each = (end - begin)[near].ravel(), sizes[near]
                asker, slot = np.repeat(np.arange(len(at)), each), np.arange(each.sum())
                other = order[np.repeat(begin[near].ravel() - np.cumsum(lengths) + lengths, lengths) + slot]
                slot -= np.repeat(np.cumsum(each) - each, each)
                d, points = np.full((len(at), 1 << b), np.inf), np.zeros((len(at), 1 << b), np.int64)
                d[asker, slot] = (x[other] - ax[at][asker]) ** 2 + (y[other] - ay[at][asker]) ** 2
                points[asker, slot] = w[other] - (d[asker, slot] == 0)
                if k + 1 < 1 << b:  # the asker itself and k others hold enough
                    nearest = np.argpartition(d, k, axis=1)[:, : k + 1]
                    d, points = np.take_along_axis(d, nearest, 1), np.take_along_axis(points, nearest, 1)
                by_distance = np.argsort(d, axis=1)
                reached = np.cumsum(np.take_along_axis(points, by_distance, 1), axis=1) >= k
                last = np.take_along_axis(d, by_distance, 1)[np.arange(len(at)), reached.argmax(axis=1)]
                found = reached[:, -1] & (last <= side * side)
                squared[at[found]] = last[found]
        todo = todo[squared[todo] < 0]
        m /= 2
    return squared

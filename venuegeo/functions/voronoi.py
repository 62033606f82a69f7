"""Voronoi cells of all sites of a tile at once, as numpy arrays.

A cell is clipped until no known site is nearer to one of its corners than its own site.  It is settled once the
circles around its corners through its site lie within the tile: they are empty then, so no site elsewhere can cut it, and it
cuts no cell elsewhere.  Only the others have to meet the sites of neighbouring tiles.
"""

from __future__ import annotations

import numpy as np

# Up to so many sites are compared all with all; more are split in two first.
FEW = 400


def padded(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Corners listed cell after cell as an array of cells by corners by (x, y)."""
    out = np.zeros((len(counts), max(int(counts.max(initial=0)), 1), 2))
    out[_filled(out, counts)] = flat.reshape(-1, 2)
    return out


def _filled(corners: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(corners.shape[1]) < counts[:, None]


def clip(corners: np.ndarray, counts: np.ndarray, nx: np.ndarray, ny: np.ndarray, at: np.ndarray,
         marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each ring's part where ``nx * x + ny * y <= at``, with one unit normal a ring.

    ``marks`` stay with the corners that are left.  Corners within rounding of the line count as inside."""
    x, y = corners[..., 0], corners[..., 1]
    filled = _filled(corners, counts)
    beyond = nx[:, None] * x + ny[:, None] * y - at[:, None]
    out = filled & (beyond > 5e-10 * (1 + np.hypot(x, y)))
    following = np.arange(1, corners.shape[1] + 1) % np.maximum(counts, 1)[:, None]
    following[~filled] = 0
    rows = np.arange(len(corners))[:, None]
    crosses = filled & (out != out[rows, following])
    slots = np.zeros((len(corners), corners.shape[1], 2, 2))
    slots[:, :, 0] = corners
    i, j = np.nonzero(crosses)
    k = following[i, j]
    beyond = np.where(out, beyond, np.minimum(beyond, 0))
    share = beyond[i, j] / (beyond[i, j] - beyond[i, k])
    slots[i, j, 1] = corners[i, j] + share[:, None] * (corners[i, k] - corners[i, j])
    keep = np.stack([filled & ~out, crosses], axis=2)
    left = keep.sum(axis=(1, 2))
    done = np.zeros(keep.shape, bool)
    if marks is not None:
        done[:, :, 0] = marks
    result = padded(slots[keep], left)
    kept = np.zeros(result.shape[:2], bool)
    kept[_filled(result, left)] = done[keep]
    return result, left, kept


def ring_areas(points: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Area of each ring; ``points`` lists them ring after ring."""
    ends = np.cumsum(counts)
    ring = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(ends - counts, counts)
    following = np.arange(1, len(points) + 1)
    following[(ends - 1)[counts > 0]] = (ends - counts)[counts > 0]
    x, y = (points - points[first]).T
    return np.abs(np.bincount(ring, x * y[following] - x[following] * y, len(counts))) / 2


def clipped_ring_areas(points: np.ndarray, counts: np.ndarray, cell_of: np.ndarray, corners: np.ndarray,
                       cell_counts: np.ndarray) -> np.ndarray:
    """Area of each ring within the convex cell ``cell_of`` it; rings and counter-clockwise cells are listed one after the other."""
    areas = np.zeros(len(counts))
    starts = np.cumsum(counts) - counts
    cell_starts = np.cumsum(cell_counts) - cell_counts
    order = np.argsort(counts, kind="stable")
    order = order[(counts[order] >= 3) & (cell_counts[cell_of[order]] >= 3)]
    while len(order):
        # Rings of similar size together, since all take the room of the longest.
        size = 2 * counts[order[0]]
        some = order[:max(1, 200_000 // size)]
        some = some[counts[some] <= size]
        order = order[len(some):]
        n = counts[some]
        cell = cell_of[some]
        origin = corners[cell_starts[cell]]
        listed = np.repeat(starts[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        rings = padded(points[listed] - np.repeat(origin, n, axis=0), n)
        for k in range(cell_counts[cell].max()):
            has = np.flatnonzero((k < cell_counts[cell]) & (n > 0))
            c = cell[has]
            at = corners[cell_starts[c] + k] - origin[has]
            along = corners[cell_starts[c] + (k + 1) % cell_counts[c]] - origin[has] - at
            length = np.hypot(along[:, 0], along[:, 1])
            has, at, along, length = (v[length > 0] for v in (has, at, along, length))
            if len(has):
                nx, ny = along[:, 1] / length, -along[:, 0] / length
                new, left, _ = clip(rings[has], n[has], nx, ny, nx * at[:, 0] + ny * at[:, 1])
                rings = np.pad(rings, ((0, 0), (0, max(0, new.shape[1] - rings.shape[1])), (0, 0)))
                rings[has, :new.shape[1]], n[has] = new, left
        areas[some] = ring_areas(rings[_filled(rings, n)], n)
    return areas


class Tile:
    """Sites with their cells so far; corners are relative to their site."""

    def __init__(self, sites: np.ndarray, corners: np.ndarray, counts: np.ndarray):
        self.sites, self.corners, self.counts = sites - sites.mean(axis=0), corners, counts
        self.origin = sites.mean(axis=0)

    def listed(self) -> np.ndarray:
        """Corners of all cells, one cell after the other."""
        return self.corners[_filled(self.corners, self.counts)]

    def settle(self, box: tuple[float, float, float, float]) -> np.ndarray:
        """Clip the cells by all sites of the tile, which fill ``box``; returns which are settled."""
        x, y = self.origin
        left = self._open(np.arange(len(self.sites)), (box[0] - x, box[1] - y, box[2] - x, box[3] - y))
        return ~np.isin(np.arange(len(self.sites)), left)

    def _open(self, rows: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
        if len(rows) > FEW:
            own = self.sites[rows]
            axis = int(np.argmax(np.ptp(own, axis=0)))
            values = np.sort(own[:, axis])
            cut = values[len(values) // 2]
            if cut == values[0]:
                cut = values[np.searchsorted(values, cut, "right")]
            low, high = list(box), list(box)
            low[axis + 2] = high[axis] = cut
            first = own[:, axis] < cut
            rows = np.concatenate([self._open(rows[first], tuple(low)), self._open(rows[~first], tuple(high))])
            self._clip_among(rows, near=0)
        else:
            self._clip_among(rows, near=8)
        return rows[~self._within(rows, box)]

    def _within(self, rows: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
        corners = self.corners[rows]
        r = np.hypot(corners[..., 0], corners[..., 1]) * (1 + 1e-9) + 1e-6
        x, y = corners[..., 0] + self.sites[rows, 0, None], corners[..., 1] + self.sites[rows, 1, None]
        inside = (x - r > box[0]) & (y - r > box[1]) & (x + r < box[2]) & (y + r < box[3])
        return (inside | ~_filled(corners, self.counts[rows])).all(axis=1)

    def _clip_among(self, rows: np.ndarray, near: int) -> None:
        """Clip the cells of ``rows`` by each other's sites, by the ``near`` nearest ones first."""
        if len(rows) < 2:
            return
        sites, counts = self.sites[rows], self.counts[rows]
        corners = self.corners[rows][:, :max(int(counts.max()), 1)]
        checked = np.zeros(corners.shape[:2], bool)

        def cut(which, by):
            nonlocal corners, checked
            away = sites[by] - sites[which]
            d = np.hypot(away[:, 0], away[:, 1])
            new, n, marks = clip(corners[which], counts[which], away[:, 0] / d, away[:, 1] / d, d / 2, checked[which])
            wider = new.shape[1] - corners.shape[1]
            if wider > 0:
                corners = np.pad(corners, ((0, 0), (0, wider), (0, 0)))
                checked = np.pad(checked, ((0, 0), (0, wider)))
            corners[which, :new.shape[1]], checked[which, :new.shape[1]], counts[which] = new, marks, n

        near = min(near, len(rows) - 1)
        if near:
            apart = ((sites[:, None] - sites) ** 2).sum(axis=2)
            np.fill_diagonal(apart, np.inf)
            nearest = np.argpartition(apart, near - 1, axis=1)[:, :near]
            for k in range(near):
                cut(np.arange(len(rows)), nearest[:, k])
        squares = (sites ** 2).sum(axis=1)
        while True:
            i, j = np.nonzero(_filled(corners, counts) & ~checked)
            if not len(i):
                break
            points = corners[i, j]
            by = np.concatenate([np.argmin(squares - 2 * (part @ sites.T), axis=1)
                                 for part in np.array_split(points + sites[i], len(i) * len(rows) // 2_000_000 + 1)])
            away = sites[by] - sites[i]
            d = np.hypot(away[:, 0], away[:, 1])
            beyond = (away * points).sum(axis=1) / np.where(d > 0, d, 1) - d / 2
            nearer = (d > 0) & (beyond > 1e-9 * (1 + np.hypot(points[:, 0], points[:, 1])))
            checked[i[~nearer], j[~nearer]] = True
            which, first = np.unique(i[nearer], return_index=True)
            if len(which):
                cut(which, by[nearer][first])
        wider = corners.shape[1] - self.corners.shape[1]
        if wider > 0:
            self.corners = np.pad(self.corners, ((0, 0), (0, wider), (0, 0)))
        self.corners[rows, :corners.shape[1]] = corners
        self.counts[rows] = counts

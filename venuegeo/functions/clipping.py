"""Polygons cut by half-planes, with their holes, into separate pieces.

Rings keep the inside on their left: shells run counter-clockwise, holes clockwise.  A cut line meets the rings an even number of
times; sorted along the line, the crossings pair up, and the polygon lies between the two of a pair.  What is left of each ring is a chain from one
crossing to another, and chains are linked where their crossings are partners.  So pieces come out apart, without bridges along the line.
"""

from __future__ import annotations

import numpy as np

from venuegeo.functions.planar import ccw, open_ring, signed_area

Ring = list[tuple[float, float]]


def cut(rings: list[Ring], a: float, b: float, c: float) -> list[Ring]:
    """The part of a polygon where ``a*x + b*y <= c``."""
    whole: list[Ring] = []
    chains: dict[int, tuple[Ring, int]] = {}
    crossings: list[float] = []
    for ring in rings:
        side = [a * x + b * y - c for x, y in ring]
        inside = [s <= 0 for s in side]
        if all(inside):
            whole.append(ring)
            continue
        if not any(inside):
            continue
        n = len(ring)
        start = next(i for i in range(n) if inside[i] and not inside[i - 1])
        chain, entry = [], -1
        for i in range(start, start + n):
            at, before = i % n, (i - 1) % n
            if inside[at] != inside[before]:
                (x0, y0), (x1, y1) = ring[before], ring[at]
                t = side[before] / (side[before] - side[at])
                point = (x0 + t * (x1 - x0), y0 + t * (y1 - y0))
                crossings.append(b * point[0] - a * point[1])
                if inside[at]:
                    chain, entry = [point], len(crossings) - 1
                else:
                    chains[entry] = ([*chain, point], len(crossings) - 1)
            if inside[at]:
                chain.append(ring[at])
    order = sorted(range(len(crossings)), key=crossings.__getitem__)
    partner = {}
    for first, second in zip(order[::2], order[1::2]):
        partner[first], partner[second] = second, first
    while chains:
        entry = first = next(iter(chains))
        ring = []
        while entry in chains:
            chain, leave = chains.pop(entry)
            ring += chain
            entry = partner[leave]
        whole.append(ring)
    return whole


def _tidy(ring: Ring) -> Ring:
    """Without repeated neighbours."""
    return [p for i, p in enumerate(ring) if p != ring[i - 1]]


def _contains(ring: np.ndarray, x: float, y: float) -> bool:
    nx, ny = np.roll(ring[:, 0], -1), np.roll(ring[:, 1], -1)
    straddles = (ring[:, 1] > y) != (ny > y)
    rise = np.where(ny == ring[:, 1], 1.0, ny - ring[:, 1])
    return bool(np.count_nonzero(straddles & (x < ring[:, 0] + (y - ring[:, 1]) * (nx - ring[:, 0]) / rise)) % 2)


def clip_to_cell(geom: list, cell: list) -> tuple[list, float, float]:
    """A multipolygon within a convex cell, both as nested lists of points with ``x`` and ``y``.

    Returns its parts (shell first, then holes, each ring closed), their area and the length of all rings.  Rings without area are
    left out."""
    convex = np.array([(p["x"], p["y"]) for p in cell], float)
    if len(convex) < 3:
        return [], 0.0, 0.0
    origin = convex[0].copy()
    convex = ccw(convex - origin)
    parts, area, length = [], 0.0, 0.0
    for part in geom:
        rings: list[Ring] = []
        for number, points in enumerate(part):
            ring = open_ring(np.array([(p["x"], p["y"]) for p in points], float).reshape(-1, 2)) - origin
            if len(ring) >= 3 and signed_area(ring) != 0:
                turned = ccw(ring) if number == 0 else ccw(ring)[::-1]
                rings.append([tuple(p) for p in turned.tolist()])
        for (px, py), (qx, qy) in zip(convex.tolist(), np.roll(convex, -1, 0).tolist()):
            # The inside of a counter-clockwise edge is on its left.
            rings = cut(rings, qy - py, px - qx, (qy - py) * px - (qx - px) * py)
        arrays = [np.array(r) for r in map(_tidy, rings) if len(r) >= 3]
        arrays = [(signed_area(r), r) for r in arrays]
        shells = [(size, r, [r]) for size, r in arrays if size > 0]
        for size, hole in arrays:
            if size < 0:
                # Of all shells around a hole, the smallest one is its own.
                middle = (hole[0] + hole[1]) / 2
                around = [s for s in shells if _contains(s[1], *middle)] or shells
                if around:
                    min(around, key=lambda s: s[0])[2].append(hole)
        for _, _, kept in shells:
            closed = [np.concatenate([r, r[:1]]) for r in kept]
            area += sum(signed_area(r) for r in kept)
            length += sum(float(np.hypot(*np.diff(r, axis=0).T).sum()) for r in closed)
            parts.append([[{"x": float(x), "y": float(y)} for x, y in r + origin] for r in closed])
    return parts, area, length

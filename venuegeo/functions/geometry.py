"""Geometry as Spark column expressions.

Geometries are plain nested types so that they stay inside the JVM:

* point          ``struct<x:double, y:double>``
* multipoint     ``array<point>``
* multipolygon   ``array<array<array<point>>>`` (parts, rings with the shell
  first, vertices)

Every function here builds a :class:`~pyspark.sql.Column` from built-in
functions and higher-order functions (``transform``, ``aggregate``,
``exists``), so projections and filters using them run in the executors'
JVM without a Python round trip.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuegeo.config import EARTH_RADIUS

POINT_DDL = "struct<x:double,y:double>"
MULTIPOLYGON_DDL = "array<array<array<struct<x:double,y:double>>>>"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------
# Projections (EPSG:4326 <-> EPSG:3857)
# --------------------------------------------------------------------------

def mercator_x(lon) -> Column:
    """Easting of a longitude in degrees."""
    return F.lit(EARTH_RADIUS) * F.radians(_c(lon))


def mercator_y(lat) -> Column:
    """Northing of a latitude in degrees."""
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))


def lon_from_mercator(x) -> Column:
    return F.degrees(_c(x) / F.lit(EARTH_RADIUS))


def lat_from_mercator(y) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_c(y) / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def multipolygon_to_mercator(geom) -> Column:
    """Reproject every vertex, keeping parts, rings and vertex order."""
    return F.transform(_c(geom), lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda p: F.struct(mercator_x(p["x"]).alias("x"), mercator_y(p["y"]).alias("y")))))


# --------------------------------------------------------------------------
# Rings and edges
# --------------------------------------------------------------------------

def _next_vertices(ring: Column) -> Column:
    """The ring rotated by one vertex, so element i pairs vertex i with i+1
    and the last vertex with the first."""
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))


def ring_edges(ring) -> Column:
    """``array<struct<ax,ay,bx,by>>`` of the ring's edges, last joined to first."""
    r = _c(ring)
    return F.zip_with(r, _next_vertices(r), lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))


def ring_area(ring) -> Column:
    """Absolute shoelace area of a ring, measured from its first vertex so
    large Mercator coordinates do not cancel out."""
    r = _c(ring)
    x0 = F.get(r, 0)["x"]
    y0 = F.get(r, 0)["y"]
    terms = F.zip_with(r, _next_vertices(r), lambda a, b: (a["x"] - x0) * (b["y"] - y0)
                       - (b["x"] - x0) * (a["y"] - y0))
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)) / 2


def part_area(part) -> Column:
    """Shell area minus hole areas of one polygon part."""
    p = _c(part)
    holes = F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))
    return ring_area(F.get(p, 0)) - F.aggregate(holes, F.lit(0.0), lambda acc, h: acc + ring_area(h))


def multipolygon_area(geom) -> Column:
    return F.aggregate(_c(geom), F.lit(0.0), lambda acc, part: acc + part_area(part))


def multipolygon_bbox(geom) -> Column:
    """``struct<minx,miny,maxx,maxy>`` of all vertices."""
    pts = F.flatten(F.flatten(_c(geom)))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


# --------------------------------------------------------------------------
# Point predicates and distances
# --------------------------------------------------------------------------

def _on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return ((cross == 0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))


def _crosses(e: Column, px: Column, py: Column) -> Column:
    straddles = (e["ay"] > py) != (e["by"] > py)
    dy = e["by"] - e["ay"]
    safe_dy = F.when(dy == 0, F.lit(1.0)).otherwise(dy)
    x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / safe_dy + e["ax"]
    return straddles & (px < x_at)


def point_on_ring(ring, px, py) -> Column:
    return F.exists(ring_edges(ring), lambda e: _on_edge(e, _c(px), _c(py)))


def point_inside_ring(ring, px, py) -> Column:
    """Crossing-number test: odd number of edge crossings to the right."""
    n = F.aggregate(ring_edges(ring), F.lit(0),
                    lambda acc, e: acc + F.when(_crosses(e, _c(px), _c(py)), 1).otherwise(0))
    return (n % 2) == 1


def point_in_multipolygon(geom, px, py) -> Column:
    """True when the point is inside a part's shell and not strictly inside
    one of its holes; points on any ring count as contained."""
    x, y = _c(px), _c(py)

    def part_contains(part):
        shell = F.coalesce(F.get(part, 0), F.array().cast("array<struct<x:double,y:double>>"))
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        in_shell = point_on_ring(shell, x, y) | point_inside_ring(shell, x, y)
        in_hole = F.exists(holes, lambda h: point_inside_ring(h, x, y) & ~point_on_ring(h, x, y))
        return in_shell & ~in_hole

    return F.exists(_c(geom), part_contains)


def _segment_distance(e: Column, px: Column, py: Column) -> Column:
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / F.when(len2 == 0, F.lit(1.0)).otherwise(len2))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - (e["ax"] + t * dx), py - (e["ay"] + t * dy))


def point_multipolygon_distance(geom, px, py) -> Column:
    """Planar distance from a point to a multipolygon: 0 when contained,
    else the least distance to any ring edge of any part."""
    x, y = _c(px), _c(py)
    edges = F.flatten(F.transform(F.flatten(_c(geom)), lambda ring: ring_edges(ring)))
    edge_min = F.array_min(F.transform(edges, lambda e: _segment_distance(e, x, y)))
    return F.when(point_in_multipolygon(geom, x, y), F.lit(0.0)).otherwise(edge_min)


def point_distance(ax, ay, bx, by) -> Column:
    return F.hypot(_c(ax) - _c(bx), _c(ay) - _c(by))


def truncate_2dp(d) -> Column:
    """Truncate a non-negative distance toward zero to two decimals, in exact
    decimal arithmetic (0.289 gives 0.28)."""
    return F.floor(_c(d).cast("decimal(38,9)"), 2).cast("decimal(20,2)")

"""Spatial joins as equi-joins on grid cells.

Catalyst plans a bare distance or containment predicate as a nested loop.
Every join here instead adds a cell key to both sides so that Spark can use
a hash or sort-merge join, then applies the exact predicate to the
candidates.

* Points against points (:func:`radius_join`) use one grid whose side is
  the radius; one side is replicated to the 3x3 neighbouring cells.
* Polygons (:func:`point_in_polygon_join`, :func:`polygon_distance_join`)
  use a multi-level grid: a polygon goes to the coarsest-needed level whose
  cell side is at least its (padded) bounding-box extent, so it covers at
  most 2x2 cells however large it is, and a country does not explode into
  millions of cells.  Points probe one cell per level in use.
* Nearest neighbours with no distance bound (:func:`knn_join`) first run in
  rounds of growing radius; a query leaves as soon as its k-th neighbour is
  provably final.  Those that are still open are far from most candidates; they
  descend a multi-level grid of counts to the few cells that matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from venuegeo.functions import geometry as geo
from venuegeo.session import cut_lineage


# --------------------------------------------------------------------------
# Point to point within a radius
# --------------------------------------------------------------------------

def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(float(size))).cast("long")


def radius_join(left: DataFrame, right: DataFrame, radius: float,
                left_xy=("x", "y"), right_xy=("x", "y"), distance_col: str = "distance") -> DataFrame:
    """Inner join of points at most ``radius`` apart (inclusive).

    ``left`` keeps its cell; ``right`` is replicated to the 3x3 block of
    cells around its own, so each close pair meets in exactly one cell.
    The coordinate columns of ``right`` are renamed ``_rx``/``_ry``."""
    lx, ly = left_xy
    rx, ry = right_xy
    lk = left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull()) \
        .withColumn("_cx", _cell(F.col(lx), radius)).withColumn("_cy", _cell(F.col(ly), radius))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    rk = (right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull())
          .withColumnRenamed(rx, "_rx").withColumnRenamed(ry, "_ry")
          .withColumn("_o", F.explode(offsets))
          .withColumn("_cx", _cell(F.col("_rx"), radius) + F.col("_o.dx"))
          .withColumn("_cy", _cell(F.col("_ry"), radius) + F.col("_o.dy"))
          .drop("_o"))
    joined = lk.join(rk, ["_cx", "_cy"])
    d = geo.point_distance(F.col(lx), F.col(ly), F.col("_rx"), F.col("_ry"))
    return joined.withColumn(distance_col, d).where(F.col(distance_col) <= F.lit(float(radius))) \
        .drop("_cx", "_cy")


# --------------------------------------------------------------------------
# Multi-level grid for polygons
# --------------------------------------------------------------------------

def polygon_index(polys: DataFrame, geom: str = "geom", pad: float = 0.0,
                  base: float = 1.0) -> DataFrame:
    """Add ``_level``, ``_cx``, ``_cy`` and the padded bounding box ``_bb``.

    Each polygon row appears once per grid cell its padded box touches (at
    most four)."""
    bb = geo.multipolygon_bbox(geom)
    staged = polys.withColumn("_bb0", bb).withColumn("_bb", F.struct(
        (F.col("_bb0.minx") - pad).alias("minx"), (F.col("_bb0.miny") - pad).alias("miny"),
        (F.col("_bb0.maxx") + pad).alias("maxx"), (F.col("_bb0.maxy") + pad).alias("maxy"))).drop("_bb0")
    extent = F.greatest(F.col("_bb.maxx") - F.col("_bb.minx"), F.col("_bb.maxy") - F.col("_bb.miny"))
    # Every other level is used: points, which probe all levels, are then moved half as often.
    level = F.greatest(F.lit(0), F.coalesce(
        (2 * F.ceil(F.log2(extent / F.lit(float(base))) / 2)).cast("int"), F.lit(0)))
    staged = staged.withColumn("_level", level)
    size = F.lit(float(base)) * F.pow(F.lit(2.0), F.col("_level"))
    staged = staged.withColumn("_cx", F.explode(F.sequence(
        F.floor(F.col("_bb.minx") / size).cast("long"), F.floor(F.col("_bb.maxx") / size).cast("long"))))
    staged = staged.withColumn("_cy", F.explode(F.sequence(
        F.floor(F.col("_bb.miny") / size).cast("long"), F.floor(F.col("_bb.maxy") / size).cast("long"))))
    return staged


def index_levels(index: DataFrame) -> list[int]:
    """The distinct grid levels in use; a handful of integers, bounded by
    the range of polygon sizes, not by the row count."""
    return sorted(r[0] for r in index.select("_level").distinct().collect())


def probe_cells(points: DataFrame, levels: Sequence[int], x: str = "x", y: str = "y",
                base: float = 1.0) -> DataFrame:
    """One row per point and grid level, with that level's cell."""
    cells = F.array(*[F.struct(
        F.lit(lv).alias("_level"),
        F.floor(F.col(x) / F.lit(base * 2.0 ** lv)).cast("long").alias("_cx"),
        F.floor(F.col(y) / F.lit(base * 2.0 ** lv)).cast("long").alias("_cy")) for lv in levels])
    return points.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .withColumn("_p", F.explode(cells)).select("*", "_p.*").drop("_p")


def _in_box(x: Column, y: Column) -> Column:
    return ((x >= F.col("_bb.minx")) & (x <= F.col("_bb.maxx"))
            & (y >= F.col("_bb.miny")) & (y <= F.col("_bb.maxy")))


def point_in_polygon_join(points: DataFrame, polys: DataFrame, x: str = "x", y: str = "y",
                          geom: str = "geom", base: float = 1.0, keep_geom: bool = False) -> DataFrame:
    """Inner join of points with every polygon that contains them.

    Containment counts boundaries; a point strictly inside a hole is
    outside; overlapping polygons each match."""
    index = polygon_index(polys, geom=geom, base=base)
    levels = index_levels(index)
    if not levels:
        return points.join(polys, F.lit(False))
    probes = probe_cells(points, levels, x=x, y=y, base=base)
    joined = probes.join(index, ["_level", "_cx", "_cy"])
    joined = joined.where(_in_box(F.col(x), F.col(y)))
    joined = joined.where(geo.point_in_multipolygon(F.col(geom), F.col(x), F.col(y)))
    out = joined.drop("_level", "_cx", "_cy", "_bb")
    return out if keep_geom else out.drop(geom)


def polygon_distance_join(points: DataFrame, polys: DataFrame, radius: float, x: str = "x",
                          y: str = "y", geom: str = "geom", base: float = 1.0,
                          distance_col: str = "distance", keep_geom: bool = False) -> DataFrame:
    """Inner join of points with polygons at most ``radius`` away (0 inside)."""
    index = polygon_index(polys, geom=geom, pad=radius, base=base)
    levels = index_levels(index)
    if not levels:
        return points.join(polys, F.lit(False)).withColumn(distance_col, F.lit(0.0))
    probes = probe_cells(points, levels, x=x, y=y, base=base)
    joined = probes.join(index, ["_level", "_cx", "_cy"]).where(_in_box(F.col(x), F.col(y)))
    joined = joined.withColumn(distance_col,
                               geo.point_multipolygon_distance(F.col(geom), F.col(x), F.col(y)))
    out = joined.where(F.col(distance_col) <= F.lit(float(radius))).drop("_level", "_cx", "_cy", "_bb")
    return out if keep_geom else out.drop(geom)


# --------------------------------------------------------------------------
# Nearest neighbours with no radius
# --------------------------------------------------------------------------

def _span(df: DataFrame, x: str, y: str):
    row = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if row is None or row[0] is None:
        return None
    return row


def knn_join(queries: DataFrame, candidates: DataFrame, k: int, order: Sequence[Column],
             qid: str = "qid", qx: str = "qx", qy: str = "qy", cx: str = "cx", cy: str = "cy",
             eligible: Column | None = None, distance: Column | None = None,
             start_radius: float = 64.0, growth: float = 4.0, rank_col: str = "rank",
             radius_rounds: int = 3) -> DataFrame:
    """The ``k`` best candidates of every query by ``order``, at any distance.

    ``order`` is a list of sort columns over the joined pair whose first
    entry is a non-decreasing function of the planar distance (for example
    the distance itself or its value truncated to 0.01); ``distance`` is the
    column holding that first key (default: the plain distance, named
    ``distance``).  ``eligible`` filters pairs before ranking (for example
    "a different name").

    Each of ``radius_rounds`` rounds joins the remaining queries to candidates within
    a growing radius through a grid of that side.  A query is final once it has
    ``k`` eligible candidates whose first sort key is below the smallest
    key any farther candidate could have (the radius itself, a whole number).  The rest
    takes its candidates from the cells that :func:`nearest_cells` finds; if too few of those are
    eligible, from more of them.  Rounds are checkpointed so a lost executor replays one
    round, not the chain.
    """
    qspan = _span(queries, qx, qy)
    cspan = _span(candidates, cx, cy)
    if qspan is None or cspan is None:
        empty = radius_join(queries.limit(0), candidates.limit(0), 1.0, left_xy=(qx, qy),
                            right_xy=(cx, cy), distance_col="distance")
        return empty.withColumnRenamed("_rx", cx).withColumnRenamed("_ry", cy) \
            .withColumn(rank_col, F.lit(0))
    key = distance if distance is not None else F.col("distance")
    best = Window.partitionBy(qid).orderBy(*order)

    def ranked(pairs: DataFrame) -> DataFrame:
        if eligible is not None:
            pairs = pairs.where(eligible)
        return pairs.withColumn(rank_col, F.row_number().over(best)).where(F.col(rank_col) <= k)

    remaining, results = queries.where(F.col(qx).isNotNull() & F.col(qy).isNotNull()), []

    def settle(found: DataFrame, reach: Column) -> bool:
        """Keep the answers of queries that are final within their ``reach``; whether none is left."""
        nonlocal remaining
        found = cut_lineage(found.withColumn("_key", key))
        done = found.groupBy(qid).agg(F.count(F.lit(1)).alias("_n"), F.max("_key").alias("_kth"), F.max(reach).alias("_reach")) \
            .where((F.col("_reach") == math.inf) | (F.col("_n") == k) & (F.col("_kth") < F.col("_reach"))).select(qid)
        results.append(found.join(done, qid, "left_semi").select(*columns))
        remaining = cut_lineage(remaining.join(done, qid, "left_anti"))
        return remaining.isEmpty()

    columns = [*queries.columns, *candidates.columns, "distance", rank_col]
    radius = float(math.ceil(start_radius))
    for _ in range(radius_rounds):
        pairs = radius_join(remaining, candidates, radius, left_xy=(qx, qy), right_xy=(cx, cy), distance_col="distance")
        pairs = pairs.withColumnRenamed("_rx", cx).withColumnRenamed("_ry", cy)
        if settle(ranked(pairs), F.lit(radius)):
            return _union(results)
        radius = float(math.ceil(radius * growth))

    cells = CountGrid.of(candidates, cx, cy, cspan)
    keyed = candidates.withColumn("_cx", _cell(F.col(cx), cells.side)).withColumn("_cy", _cell(F.col(cy), cells.side))
    # Some of the nearest may not be eligible.
    need = 2 * k
    while True:
        near = nearest_cells(remaining.select(qid, qx, qy), cells, need, qid, qx, qy)
        pairs = remaining.join(near, qid).join(keyed, ["_cx", "_cy"]).withColumn(
            "distance", geo.point_distance(F.col(qx), F.col(qy), F.col(cx), F.col(cy)))
        if settle(ranked(pairs), F.col("_within")) or need > cells.total:
            return _union(results)
        need *= 8


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass
class CountGrid:
    """Numbers of points per cell, at levels whose cells are eight times as wide from one to the next."""

    levels: list[DataFrame]
    widest: list[Row]
    side: float

    @property
    def total(self) -> int:
        return sum(cell["_c"] for cell in self.widest)

    @classmethod
    def of(cls, points: DataFrame, x: str, y: str, span, side: float = 64.0) -> CountGrid:
        """``span`` is the least and greatest ``x`` and ``y``.  The top level has four cells at most."""
        finest = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(
            _cell(F.col(x), side).alias("_cx"), _cell(F.col(y), side).alias("_cy")).agg(F.count(F.lit(1)).alias("_c"))
        levels = [cut_lineage(finest)]
        width = side
        while width < max(span[1] - span[0], span[3] - span[2]):
            width *= 8
            levels.append(levels[-1].groupBy(F.floor(F.col("_cx") / 8).alias("_cx"), F.floor(F.col("_cy") / 8).alias("_cy"))
                          .agg(F.sum("_c").alias("_c")))
        return cls(levels, levels[-1].collect(), side)


def nearest_cells(queries: DataFrame, grid: CountGrid, need: int, qid: str = "qid", qx: str = "qx", qy: str = "qy") -> DataFrame:
    """The finest cells that can hold one of the ``need`` points nearest to each query: ``qid, _cx, _cy, _within``.

    The search starts at the widest cells.  The cells whose farthest corners are nearest and that together hold ``need`` points
    bound the distance; of all others, only those that begin within it are opened.  So a request far from all
    points opens the near edge of the crowd, not the crowd.  All points up to ``_within`` lie in the cells returned; it is
    infinite where these are all cells."""
    top = len(grid.levels) - 1
    widest = [F.struct(F.lit(r["_cx"]).alias("_cx"), F.lit(r["_cy"]).alias("_cy"), F.lit(r["_c"]).alias("_c"))
              for r in grid.widest]
    opened = queries.withColumn("_cell", F.explode(F.array(*widest))).select(qid, qx, qy, "_cell.*")
    for level in range(top, -1, -1):
        if level < top:
            inner = grid.levels[level].select(F.floor(F.col("_cx") / 8).alias("_px"), F.floor(F.col("_cy") / 8).alias("_py"), "_cx", "_cy", "_c")
            opened = opened.select(qid, qx, qy, F.col("_cx").alias("_px"), F.col("_cy").alias("_py")).join(inner, ["_px", "_py"])
        side = F.lit(grid.side * 8.0 ** level)
        gaps, spans = [], []
        for at, cell in ((F.col(qx), F.col("_cx")), (F.col(qy), F.col("_cy"))):
            low, high = cell * side, (cell + 1) * side
            gaps.append(F.greatest(low - at, at - high, F.lit(0.0)))
            spans.append(F.greatest(F.abs(at - low), F.abs(at - high)))
        opened = opened.select("*", F.hypot(*gaps).alias("_near"), F.hypot(*spans).alias("_far"))
        held = F.sum("_c").over(Window.partitionBy(qid).orderBy("_far").rowsBetween(Window.unboundedPreceding, 0))
        opened = opened.withColumn("_held", held)
        # One unit more leaves room for ties and rounding.
        within = F.min(F.when(F.col("_held") >= need, F.col("_far") + 1.0)).over(Window.partitionBy(qid))
        opened = opened.withColumn("_within", F.coalesce(within, F.lit(math.inf))).where(F.col("_near") <= F.col("_within"))
    return opened.select(qid, "_cx", "_cy", "_within")


# --------------------------------------------------------------------------
# Points within disks of varying radius
# --------------------------------------------------------------------------

def within_disks_join(points: DataFrame, disks: DataFrame, x: str = "x", y: str = "y",
                      cx: str = "cx", cy: str = "cy", r: str = "r", base: float = 1.0,
                      slack: float = 1e-9) -> DataFrame:
    """Pairs of a point and a disk containing it (distance <= r, with a
    relative ``slack`` so rounding never drops a boundary point).

    Disks of any size share one multi-level grid: each goes to the level
    whose cell side is at least its diameter, so it covers at most 2x2
    cells; points probe one cell per level in use."""
    size_level = F.greatest(F.lit(0), F.coalesce(
        F.ceil(F.log2(F.lit(2.0) * F.col(r) / F.lit(float(base)))).cast("int"), F.lit(0)))
    d = disks.withColumn("_level", size_level)
    side = F.lit(float(base)) * F.pow(F.lit(2.0), F.col("_level"))
    d = d.withColumn("_cx", F.explode(F.sequence(F.floor((F.col(cx) - F.col(r)) / side).cast("long"),
                                                 F.floor((F.col(cx) + F.col(r)) / side).cast("long"))))
    d = d.withColumn("_cy", F.explode(F.sequence(F.floor((F.col(cy) - F.col(r)) / side).cast("long"),
                                                 F.floor((F.col(cy) + F.col(r)) / side).cast("long"))))
    levels = sorted(row[0] for row in d.select("_level").distinct().collect())
    if not levels:
        return points.join(disks, F.lit(False))
    probes = probe_cells(points, levels, x=x, y=y, base=base)
    joined = probes.join(d, ["_level", "_cx", "_cy"])
    d2 = (F.col(x) - F.col(cx)) ** 2 + (F.col(y) - F.col(cy)) ** 2
    return joined.where(d2 <= (F.col(r) ** 2) * (1.0 + slack)).drop("_level", "_cx", "_cy")

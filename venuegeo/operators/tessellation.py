"""Voronoi tessellation of certificate sites and premises subdivision.

No job gathers all sites in one place.  The plane is divided into square tiles that hold at most a few thousand
sites each, smaller ones where sites are crowded.  A task clips the cells of one tile by each other; most are settled
by that.  Those near the rim go on to the next larger tile, where they only meet others that are still open, until
one tile holds the rest.  So each site is moved once or twice, however dense its neighbourhood is.

Premises are footprints intersected with the cell of a certificate site
inside them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructField, StructType

from venuegeo.functions import planar
from venuegeo.functions.clipping import clip_to_cell
from venuegeo.functions.voronoi import Tile, clipped_ring_areas, padded, ring_areas
from venuegeo.session import cut_lineage

CELL_DDL = "array<struct<x:double,y:double>>"
# A tile with more sites is divided.
CROWD = 10_000


def sites_of(certs: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Distinct certificate points with the number of certificates at each.

    Coincident certificates share one site.  The count is a partial
    aggregation, so a point holding a large share of rows costs no more
    than any other."""
    return (certs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(F.col(x).alias("site_x"), F.col(y).alias("site_y"))
            .agg(F.count(F.lit(1)).alias("n_certs")))


_TILE = ("_tx", "_ty")


def _tile(side: float, x0: float, y0: float) -> dict[str, Column]:
    return {"_tx": F.floor((F.col("site_x") - x0) / side), "_ty": F.floor((F.col("site_y") - y0) / side)}


def _leaves(sites: DataFrame, side: float, x0: float, y0: float) -> list[tuple[float, DataFrame]]:
    """Sites by the side of their tile, widest first: the widest tile around a site that is not crowded."""
    leaves = []
    while True:
        keyed = sites.withColumns(_tile(side, x0, y0))
        # One row for thousands of sites.
        crowded = cut_lineage(keyed.groupBy(*_TILE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select(*_TILE))
        if crowded.isEmpty():
            return [*leaves, (side, sites)]
        leaves.append((side, keyed.join(F.broadcast(crowded), [*_TILE], "left_anti").drop(*_TILE)))
        sites = keyed.join(F.broadcast(crowded), [*_TILE], "left_semi").drop(*_TILE)
        side /= 8


def _clip_tiles(side: float, extent: tuple[float, ...], region: tuple[float, ...]):
    """Function of a tile's key and sites that clips their cells.  No site lies outside ``extent``."""
    def clipped(key: tuple, table: pa.Table) -> pa.Table:
        sites = np.column_stack([table["site_x"].to_numpy(), table["site_y"].to_numpy()])
        known = table["corners"].combine_chunks()
        counts = pc.fill_null(pc.list_value_length(known), 0).to_numpy().astype(np.int64) // 2
        corners = padded(known.flatten().to_numpy(), counts)
        fresh = counts == 0
        if fresh.any():
            corners = np.pad(corners, ((0, 0), (0, max(0, 4 - corners.shape[1])), (0, 0)))
            x0, y0, x1, y1 = region
            corners[fresh, :4] = np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)]) - sites[fresh, None]
            counts[fresh] = 4
        box = [extent[i] + (key[i].as_py() + far) * side for far in (0, 1) for i in (0, 1)]
        for i in (0, 1):
            box[i] = -math.inf if box[i] <= extent[i] else box[i]
            box[i + 2] = math.inf if box[i + 2] > extent[i + 2] else box[i + 2]
        tile = Tile(sites, corners, counts)
        settled = tile.settle(tuple(box))
        offsets = np.concatenate([[0], np.cumsum(2 * tile.counts)]).astype(np.int32)
        return table.drop_columns("corners").append_column("corners", pa.ListArray.from_arrays(offsets, tile.listed().ravel())) \
            .append_column("settled", pa.array(settled))
    return clipped


def voronoi_cells(sites: DataFrame, region: tuple[float, float, float, float] | None = None,
                  wanted: str | None = None) -> DataFrame:
    """Cell of each of the distinct ``site_x, site_y`` within ``region`` (least x and y, greatest x and y), as ``cell``
    beside the columns of ``sites``.

    Where the boolean column ``wanted`` is given, all sites cut cells, but only those of wanted sites are kept.
    The region must hold all sites; by default it is their bounding box widened on every side by the larger of its width
    and height.  A task gets the sites of a tile, at most :data:`CROWD`, or those on the rims of its up to 64 parts."""
    sites = cut_lineage(sites)
    extent = tuple(sites.agg(F.min("site_x"), F.min("site_y"), F.max("site_x"), F.max("site_y")).first())
    if extent[0] is None:
        return sites.withColumn("cell", F.lit(None).cast(CELL_DDL))
    x0, y0, x1, y1 = extent
    width = max(x1 - x0, y1 - y0)
    region = region or (x0 - width, y0 - width, x1 + width, y1 + width)
    still_open, done = None, []
    for side, leaf in reversed(_leaves(sites, 1.001 * width + 1.0, x0, y0)):
        tiles = leaf.withColumn("corners", F.lit(None).cast("array<double>"))
        if still_open is not None:
            tiles = tiles.unionByName(still_open)
        keyed = tiles.select(*sites.columns, "corners", *[key.alias(name) for name, key in _tile(side, x0, y0).items()])
        schema = StructType([*keyed.drop("corners").schema, StructField("corners", ArrayType(DoubleType())),
                             StructField("settled", BooleanType())])
        out = keyed.groupBy(*_TILE).applyInArrow(_clip_tiles(side, extent, region), schema).drop(*_TILE)
        out = cut_lineage(out.where(~F.col("settled") | F.col(wanted)) if wanted else out)
        done.append(out.where(F.col("settled") & F.col(wanted)) if wanted else out.where("settled"))
        still_open = out.where("not settled").drop("settled")
    cells = done[0]
    for d in done[1:]:
        cells = cells.unionByName(d)
    corner = "named_struct('x', site_x + corners[2 * i], 'y', site_y + corners[2 * i + 1])"
    return cells.select(*sites.columns, F.expr(f"transform(sequence(0, size(corners) div 2 - 1), i -> {corner})").alias("cell"))


def _points(points: pa.Array) -> np.ndarray:
    return np.column_stack([points.field("x").to_numpy(zero_copy_only=False), points.field("y").to_numpy(zero_copy_only=False)])


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


@arrow_udf(DoubleType())
def _ring_area_udf(cells: pa.Array) -> pa.Array:
    counts = _lengths(cells)
    return pa.array(ring_areas(_points(cells.flatten()), counts))


def cell_area(col) -> Column:
    return _ring_area_udf(F.col(col) if isinstance(col, str) else col)


def extent_cells(sites: DataFrame) -> DataFrame:
    """Voronoi cell of every site within the sites' bounding box widened on
    every side by the larger of its width and height."""
    return voronoi_cells(sites)


@arrow_udf(DoubleType())
def _clip_area_udf(geoms: pa.Array, cells: pa.Array) -> pa.Array:
    parts = geoms.flatten()
    rings = parts.flatten()
    per_part = _lengths(parts)
    row = np.repeat(np.repeat(np.arange(len(geoms)), _lengths(geoms)), per_part)
    first = np.zeros(len(rings), bool)
    first[(np.cumsum(per_part) - per_part)[per_part > 0]] = True
    areas = clipped_ring_areas(_points(rings.flatten()), _lengths(rings), row, _points(cells.flatten()), _lengths(cells))
    return pa.array(np.maximum(np.bincount(row, np.where(first, areas, -areas), len(geoms)), 0.0))


def clipped_area(geom, cell) -> Column:
    """Area of a footprint intersected with a convex cell, holes excluded."""
    return _clip_area_udf(F.col(geom) if isinstance(geom, str) else geom,
                          F.col(cell) if isinstance(cell, str) else cell)


MULTIPOLYGON_DDL = "array<array<array<struct<x:double,y:double>>>>"


def _clipped_polygons(geoms: pd.Series, cells: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([clip_to_cell(g, c) for g, c in zip(geoms, cells)], columns=["geom", "area", "perimeter"])


def clipped_polygon(geom, cell) -> Column:
    """A footprint within a convex cell as a struct of ``geom`` (separate pieces are separate parts), ``area`` and
    ``perimeter``."""
    clip = pandas_udf(_clipped_polygons, f"struct<geom:{MULTIPOLYGON_DDL},area:double,perimeter:double>")
    return clip(F.col(geom) if isinstance(geom, str) else geom,
                F.col(cell) if isinstance(cell, str) else cell)


@pandas_udf(DoubleType())
def _clipped_distance_udf(px: pd.Series, py: pd.Series, geoms: pd.Series, cells: pd.Series) -> pd.Series:
    return pd.Series([None if g is None or c is None else planar.distance_to_clipped(a, b, g, c)
                      for a, b, g, c in zip(px, py, geoms, cells)], dtype=float)


def clipped_distance(px, py, geom, cell) -> Column:
    """Distance from a point to a footprint intersected with a convex cell; NULL without a footprint or cell."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (px, py, geom, cell)]
    return _clipped_distance_udf(*cols)

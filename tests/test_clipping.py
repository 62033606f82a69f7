"""Footprints cut by convex cells, against sampling and the plain area rule."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from venuegeo.functions.clipping import clip_to_cell
from venuegeo.operators.tessellation import clipped_polygon


def points(ring):
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def star(rng, x, y, size, corners):
    """A simple ring around a centre with corners at random distances."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    return [(x + size * rng.uniform(0.4, 1) * math.cos(t), y + size * rng.uniform(0.4, 1) * math.sin(t)) for t in turns]


def circle(x, y, size, corners, turn=0.0):
    return [(x + size * math.cos(turn + 2 * math.pi * i / corners), y + size * math.sin(turn + 2 * math.pi * i / corners)) for i in range(corners)]


def test_comb_falls_apart_into_its_teeth():
    comb = [(0, 0), (10, 0), (10, 10), (8, 10), (8, 2), (6, 2), (6, 10), (4, 10), (4, 2), (2, 2), (2, 10), (0, 10)]
    cell = points([(-1, 5), (11, 5), (11, 11), (-1, 11)])
    parts, area, length = clip_to_cell([[points(comb)]], cell)
    assert len(parts) == 3 and all(len(p) == 1 and p[0][0] == p[0][-1] for p in parts)
    assert (area, length) == (pytest.approx(30), pytest.approx(3 * 14))


def test_holes_open_stay_or_go():
    holes = [points(r) for r in ([(1, 1), (2, 1), (2, 2), (1, 2)], [(4, 4), (6, 4), (6, 6), (4, 6)], [(8, 8), (9, 8), (9, 9), (8, 9)])]
    square = points([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)])
    parts, area, length = clip_to_cell([[square, *holes]], points([(-1, -1), (5, -1), (5, 11), (-1, 11)]))
    assert [len(p) for p in parts] == [2]
    assert (area, length) == (pytest.approx(50 - 1 - 2), pytest.approx(30 - 2 + 2 * 1 + 2 + 4))


def test_polygon_column(spark):
    schema = "geom array<array<array<struct<x:double,y:double>>>>, cell array<struct<x:double,y:double>>"
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    far = [(9.0, 9.0), (10.0, 9.0), (9.0, 10.0)]
    df = spark.createDataFrame([([[square]], [(2.0, -1.0), (9.0, -1.0), (9.0, 9.0), (2.0, 9.0)]), ([[square]], far)], schema)
    found = df.select(clipped_polygon("geom", "cell").alias("p")).select("p.*", F.size("p.geom").alias("n")).collect()
    assert [(r.n, r.area, r.perimeter) for r in found] == [(1, 8.0, 12.0), (0, 0.0, 0.0)]

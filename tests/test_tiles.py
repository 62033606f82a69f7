import random

import numpy as np
import pytest
from venuegeo.operators import tessellation


def test_no_tile_holds_a_whole_crowd(spark, monkeypatch):
    """However near to each other sites are, a task gets the same number at most."""
    rng = random.Random(4)
    sites = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(3000)] + [(9000.0, 9000.0)]
    monkeypatch.setattr(tessellation, "CROWD", 100)
    tiles = [r["count"] for side, leaf in tessellation._leaves(spark.createDataFrame(sites, "site_x double, site_y double"), 9001.0, 0.0, 0.0)
             for r in leaf.withColumns(tessellation._tile(side, 0.0, 0.0)).groupBy("_tx", "_ty").count().collect()]
    assert sum(tiles) == len(sites)
    assert max(tiles) <= 100


def test_clipped_area_leaves_out_holes_and_what_is_beyond_the_cell(spark):
    def ring(x0, y0, x1, y1):
        return [(float(x), float(y)) for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]

    geom = [[ring(0, 0, 10, 10), ring(2, 2, 4, 4)], [ring(20, 0, 30, 10)]]
    rows = [(1, geom, ring(-5, -5, 25, 5)[:4]), (2, geom, ring(3, 3, 8, 8)[:4]), (3, geom, ring(50, 50, 60, 60)[:4]), (4, geom, None), (5, None, ring(0, 0, 1, 1)[:4])]
    schema = f"id long, geom {tessellation.MULTIPOLYGON_DDL}, cell {tessellation.CELL_DDL}"
    found = spark.createDataFrame(rows, schema).select("id", tessellation.clipped_area("geom", "cell").alias("a")).collect()
    assert {r.id: round(r.a, 9) for r in found} == {1: 50 - 4 + 25, 2: 25 - 1, 3: 0, 4: 0, 5: 0}


def test_only_wanted_cells_are_kept_and_columns_stay(spark):
    sites = spark.createDataFrame([(0.0, 0.0, 5, True), (10.0, 0.0, 6, False), (20.0, 0.0, 7, True)],
                                  "site_x double, site_y double, n_certs long, wanted boolean")
    found = tessellation.voronoi_cells(sites, (-5.0, -5.0, 25.0, 5.0), "wanted").select("n_certs", tessellation.cell_area("cell").alias("a"))
    assert sorted((r.n_certs, round(r.a, 6)) for r in found.collect()) == [(5, 100), (7, 100)]

"""The stored capacity table, its answers, and state that follows its inputs."""

import json
import math
import random

import pytest
from venuegeo.plans import jobs
from venuegeo.sources import readers

TABLE = "name string, avg_sq_footage long, occupancy long, x double, y double, liquor_license boolean"


def city(rng, n):
    """Invented bars around a centre."""
    return [(f"bar {i}", i if i % 3 else None, i, rng.gauss(-79, 0.02), rng.gauss(37, 0.02), i % 2 == 0) for i in range(n)] + [
        (None, 5, 5, -79.0, 37.0, True)]


def test_replaced_geocoding_cache_takes_effect(spark, tmp_path):
    data = f"{tmp_path}/city"
    spark.createDataFrame([(1, "1.5", "1.5", None)], "id long, lat string, lon string, label string").write.parquet(f"{data}/coord_requests.parquet")
    square = [[[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]]
    spark.createDataFrame([(1, "place", "Square, Region", square)], "place_id long, level string, place_name string,"
                          " geom array<array<array<struct<x:double,y:double>>>>").write.parquet(f"{data}/place_bounds.parquet")
    for known in ([(9.0, 9.0, "Old")], [(9.0, 9.0, "New"), (1.5, 1.5, "Stored")]):
        spark.createDataFrame([(*k, None) for k in known], "lat double, lon double, place string, resolved_at timestamp"
                              ).write.mode("overwrite").parquet(f"{data}/geocode_cache.parquet")
        for _ in range(2):
            found = sorted(map(tuple, jobs.geocode_cache_update(spark, data).collect()))
            assert found == sorted({(1.5, 1.5): (1.5, 1.5, "Square")} .__or__({k[:2]: k for k in known}).values())


def test_broken_licence_lines_are_quarantined(spark):
    good = '{"type":"Feature","properties":{"LICENSE_NO":"1","TRADE_NAME":"A"},"geometry":{"type":"Point","coordinates":[1,2.5]}}'
    several = good.replace('"Point"', '"MultiPoint"').replace("[1,2.5]", "[[1,2],[3,4.5]]")
    lines = {good: None, f" {good} ": None, several: None, good.replace('"', "'"): "malformed json", good + " x": "malformed json",
             good + good: "malformed json", f"{good},{good}": "malformed json", good.replace("2.5", "NaN"): "malformed json",
             good[:-5]: "malformed json", good.replace("[1,2.5]", '"[1,2.5]"'): "bad coordinates",
             good.replace("[1,2.5]", '["1","2"]'): "bad coordinates", good.replace("[1,2.5]", "[1]"): "bad coordinates",
             good.replace("[1,2.5]", "[1,2,3]"): "bad coordinates", "null": "malformed json", "": "malformed json", "[]": "malformed json"}
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, feature string")
    loaded = readers.licence_layer(df)
    reasons = {r.line_no: r.reason for r in loaded.quarantine.collect()}
    assert {i: reasons.get(i) for i in range(len(lines))} == dict(enumerate(lines.values()))
    assert {r.line_no: [tuple(p) for p in r.points] for r in loaded.rows.collect()} == {0: [(1, 2.5)], 1: [(1, 2.5)], 2: [(1, 2), (3, 4.5)]}

"""Invented feature collections, and a comparison of two small bar layers."""

import json
from venuegeo.plans.jobs import map_changes

RING = [[1.0, 2.0], [3.0, 2.0, 9.5], [3.0, 4.0], [1.0, 2.0]]


def collection(features, **members):
    return json.dumps({**members, "features": [{"geometry": g, "properties": p, "type": "Feature"} for g, p in features]}, indent=1)


def test_map_changes(spark):
    old = [(1, "a", " A ", None, 0.0, 0.0), (2, "a", "B", "", 0.0, 0.0), (3, "b", "B", "x", 0.0, 0.0), (4, "c", None, None, 5.0, 5.0), (5, "d", "D", "y", 0.0, 0.0)]
    new = [("l1", 1, "a", "B ", None, 0.5, 0.5), ("l1", 2, "b", "b", "x", 3.0, 4.0), ("l0", 9, "b", "B", "x", 0.0, 0.0),
           ("l1", 3, "e", "E", None, 1.0, 1.0), ("l1", 4, "d", "D", "y", None, None), ("l1", 5, None, "F", None, 1.0, 1.0)]
    found = map_changes(spark.createDataFrame(old, "ogc_fid long, osm_id string, name string, address string, x double, y double"),
                        spark.createDataFrame(new, "layer string, record_no long, osm_id string, name string, address string, x double, y double"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "same", False, False, 0), ("b", "changed", True, False, 5), ("c", "missing", False, False, None),
        ("d", "same", False, False, None), ("e", "new", False, False, None)}

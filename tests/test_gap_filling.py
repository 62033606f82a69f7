import pytest

from venuegeo.config import CapacityParams
from venuegeo.plans.capacity import CapacityBuild

SIZED = ("name string, x double, y double, liquor_license boolean, site_x double, site_y double, building_id long, "
         "sq_footage int, occupancy int, reverse_calc int, average_calc int, bar_fid long")


@pytest.mark.parametrize("options, area, licence", [
    ({}, 220, None),  # (100 + 200 + 300 + 500) / 5: one of the five nearest has no area
    ({"fill_from_known": True, "carry_licence": True}, 360, True),  # (100 + 200 + 300 + 500 + 700) / 5
])
def test_missing_areas_are_filled_from_five_neighbours(spark, options, area, licence):
    places = [("A", 0.0, 100), ("B", 1.0, 200), ("C", 2.0, None), ("D", 3.0, 300), ("E", 10.0, 500), ("F", 20.0, 700),
              ("G", 1000.0, 900)]
    build = CapacityBuild(None, None, None, None, params=CapacityParams(**options))
    build.sized = spark.createDataFrame(
        [(n, x, 0.0, False, x, 0.0, i, a, 1, None, a, i) for i, (n, x, a) in enumerate(places)], SIZED)
    build.unmatched = spark.createDataFrame([("H", 0.5, 0.0, True, 9)],
                                            "name string, x double, y double, liquor_license boolean, ogc_fid long")
    found = {r.name: r for r in build.imputed.collect()}
    assert {n: found[n].average_calc for n in "ABDEFG"} == {n: a for n, _, a in places if a}
    assert found["C"].average_calc == found["H"].average_calc == area
    assert found["H"].liquor_license is licence
    assert len(found) == 8

from venuegeo.plans.capacity import CapacityBuild

DEGREE = 111319.49079327358


def footprint(x0, y0, x1, y1):
    ring = [(x / DEGREE, y / DEGREE) for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]
    return [[ring]]


def test_bars_meet_the_part_of_a_footprint_that_is_near_and_similarly_named(spark):
    """Two sites share a footprint; polygons are joined only to pairs that pass the name test."""
    build = CapacityBuild(None, None, spark.createDataFrame(
        [(1, footprint(0.0, 0.0, 100.0, 20.0)), (2, footprint(0.0, 500.0, 20.0, 520.0))],
        "building_id long, geom array<array<array<struct<x:double,y:double>>>>"), None)
    sites = [(10.0, 10.0, 1), (90.0, 10.0, 1), (10.0, 510.0, 2)]
    build.sites = spark.createDataFrame([(x, y, 1) for x, y, _ in sites], "site_x double, site_y double, n_certs long")
    build.site_buildings = spark.createDataFrame([(*s, s[2]) for s in sites], "site_x double, site_y double, building_id long, canonical_id long")
    build.flagged_venues = spark.createDataFrame(
        [(1, "a", "Golden Anchor", "1 Main St", 145.0, 10.0, True), (2, "b", "Silver Whistle", None, 10.0, 30.0, False),
         (3, "c", None, None, 10.0, 10.0, False)],
        "ogc_fid long, osm_id string, name string, address string, x double, y double, liquor_license boolean")
    tenants = [("GOLDEN ANCHOR", 0), ("GOLDEN ANCHOR", 1), ("SILVER WHISTLE", 0), ("COPPER LANTERN", 1), ("GOLDEN ANCHOR", 2)]
    build.merged_in_use = spark.createDataFrame(
        [(name, *sites[s], "bar", "1", "20", "1 Main St", None) for name, s in tenants],
        "trading_as string, site_x double, site_y double, building_id long, description_of_occupancy string,"
        " floors_occupied string, occupancy_load string, address string, issue_date timestamp")
    found = build.candidates
    assert not {"geom", "cell"} & set(found.columns)
    # The first bar is 45 from the nearer half of the footprint and 95 from the other one.
    assert sorted((r.ogc_fid, r.site_x, r.trading_as) for r in found.collect()) == [(1, 90.0, "GOLDEN ANCHOR"), (2, 10.0, "SILVER WHISTLE")]
    assert {r.name: round(r.premises_area) for r in build.best.collect()} == {"Golden Anchor": 1000, "Silver Whistle": 1000}

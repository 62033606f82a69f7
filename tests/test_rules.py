"""Sizing, parsing and labelling rules on small rows built here."""

import pytest
from pyspark.sql import functions as F

from venuegeo.config import LOAD_SENTINELS
from venuegeo.functions.text import clean_int, keyword_match
from venuegeo.config import USE_EXCLUDE_TERMS, USE_INCLUDE_TERMS
from venuegeo.operators import linkage, sizing
from venuegeo.sources import readers


def test_floor_adjust_substrings_and_rounding(spark):
    rows = [(1001, "APARTMENT 2"), (1001, "GRAND FLOOR"), (1001, "part 1, 2"), (1001, None),
            (7, "1st & 2nd"), (3, "basement")]
    df = spark.createDataFrame(rows, "s int, floors string")
    got = [r.v for r in df.select(sizing.floor_adjust("s", "floors").alias("v")).collect()]
    # part: 1001 div 4 = 250; and: round(1001 * 1.5) = 1502 (half away from zero);
    # both: 250 * 1.5 = 375; 7 * 1.5 = 10.5 -> 11
    assert got == [250, 1502, 375, 1001, 11, 3]


def test_area_rounds_half_to_even_and_occupancy_half_away(spark):
    df = spark.createDataFrame([(2.5 / 10.764,), (3.5 / 10.764,)], "a double")
    got = [r.v for r in df.select(sizing.area_sqft("a").alias("v")).collect()]
    assert got == [2, 4]
    occ = spark.createDataFrame([(15, None), (45, None), (100, 7)], "s int, o int")
    got = [r.v for r in occ.select(sizing.occupancy_estimate("s", "o").alias("v")).collect()]
    assert got == [1, 2, 7]  # 0.5 -> 1, 1.5 -> 2, official wins


def test_cap_spares_exempt_and_null_names(spark):
    df = spark.createDataFrame([(20000, "X"), (20000, "DC Star"), (20000, None), (500, "X")], "s int, n string")
    got = [r.v for r in df.select(sizing.cap_area("s", "n").alias("v")).collect()]
    assert got == [10000, 20000, 20000, 500]


def test_clean_int_sentinels_and_junk(spark):
    vals = ["0", "8-12", "113 (INSIDE)", "575     = 240 2ND FLOOR; 335 3RD FLOOR", "45 SEATS", "1,200",
            "99.5", "-5", "", "  120 ", None, "99999999999", "+7"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.v for r in df.select(clean_int("t", LOAD_SENTINELS).alias("v")).collect()]
    assert got == [None, None, None, None, None, None, None, -5, None, 120, None, None, 7]


def test_keyword_rule_uses_substrings_and_keeps_null(spark):
    vals = ["RESTAURANT", "bar on river avenue", "Hotel Bar", "", None, "COFFEE BAR", "  Tavern  "]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r.v for r in df.select(keyword_match("d", USE_INCLUDE_TERMS, USE_EXCLUDE_TERMS).alias("v")).collect()]
    assert got == [True, False, True, False, True, False, True]


def test_licence_lines_parse_and_quarantine(spark):
    # Made-up feed lines for the test, including cut-off and malformed ones.
    lines = [
        (1, '{"type":"Feature","properties":{"LICENSE_NO":"A-1","TRADE_NAME":"Blue Bar","APPLICANT":null,'
            '"CLASS":"C","STATUS":"Active"},"geometry":{"type":"Point","coordinates":[-79.1,37.2]}}'),
        (2, '{"type":"Feature","properties":{"LICENSE_NO":"A-2","TRADE_NAME":" Red ","APPLICANT":"X LLC",'
            '"CLASS":"C","STATUS":"Active"},"geometry":{"type":"MultiPoint","coordinates":[[1,2],[3,4]]}}'),
        (3, '{"type":"Feature","properties":{"LICENSE_NO":"A-3"},"geometry":null}'),
        (4, '{"type":"Feature","properties":{"LICENSE_NO":"A-4"},"geometry":{"type":"Point","coordinates":[1]}}'),
        (5, '{"type":"Feature","properties":{"LICENSE_NO":"A-5","TRADE_NAME":"Cut'),
    ]
    loaded = readers.licence_layer(spark.createDataFrame(lines, "line_no long, feature string"))
    rows = {r.line_no: r for r in loaded.rows.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[2].trade_name == " Red " and [(p.x, p.y) for p in rows[2].points] == [(1.0, 2.0), (3.0, 4.0)]
    assert rows[1].applicant is None
    reasons = {r.line_no: r.reason for r in loaded.quarantine.collect()}
    assert reasons == {3: "null geometry", 4: "bad coordinates", 5: "malformed json"}


def test_request_locations_reject_injection(spark):
    # Made-up request parameters, one carrying injected SQL.
    rows = [(1, "-79.3,37.1"), (2, " -79.3 , 37.1 "), (3, "-79.3,37.1); DROP TABLE final; --"),
            (4, None), (5, ""), (6, "1,2,3"), (7, "-200,10"), (1, "-79.3,37.1")]
    df = spark.createDataFrame(rows, "request_id long, location string") \
        .withColumn("requested_at", F.current_timestamp()).withColumn("received_at", F.current_timestamp())
    loaded = readers.request_locations(df)
    assert sorted(r.request_id for r in loaded.rows.dropDuplicates(["request_id"]).collect()) == [1, 2]
    assert sorted(r.request_id for r in loaded.quarantine.collect()) == [3, 4, 5, 6, 7]


def test_address_patch_matched_null_overwrites(spark):
    venues = spark.createDataFrame([(1, "a", "old1"), (2, "b", "old2"), (3, "c", "old3")],
                                   "ogc_fid long, osm_id string, address string")
    fixes = spark.createDataFrame([("a", None), ("b", "x"), ("b", "y"), ("zz", "q")], "osm_id string, address string")
    got = {r.ogc_fid: r.address for r in linkage.address_patch(venues, fixes).collect()}
    assert got == {1: None, 2: "y", 3: "old3"}
    assert linkage.address_patch(venues, None) is venues

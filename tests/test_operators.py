"""Operators against brute force on small rows built here, odd rows included."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from venuegeo.functions.text import lcs_length
from venuegeo.operators import linkage
from venuegeo.operators.spatial import knn_join, radius_join

POLY_SCHEMA = "pid long, geom array<array<array<struct<x:double,y:double>>>>"


def ring(pts):
    pts = list(pts)
    return [{"x": float(x), "y": float(y)} for x, y in pts + [pts[0]]]


def sample_polygons():
    square_with_hole = [ring([(0, 0), (10, 0), (10, 10), (0, 10)]), ring([(3, 3), (6, 3), (6, 6), (3, 6)])]
    l_shape = [ring([(20, 0), (30, 0), (30, 4), (24, 4), (24, 10), (20, 10)])]
    two_parts = [[ring([(40, 0), (44, 0), (44, 4), (40, 4)])], [ring([(50, 0), (54, 0), (54, 4), (50, 4)])]]
    big = [ring([(-100, -100), (200, -100), (200, 200), (-100, 200)])]
    return [(1, [square_with_hole]), (2, [l_shape]), (3, two_parts), (4, [big]),
            (5, [l_shape])]


def test_radius_join_is_inclusive_and_complete(spark):
    rnd = random.Random(1)
    a = [(i, float(rnd.randint(0, 30)), float(rnd.randint(0, 30))) for i in range(150)]
    b = [(j, float(rnd.randint(0, 30)), float(rnd.randint(0, 30))) for j in range(150)]
    left = spark.createDataFrame(a, "i long, x double, y double")
    right = spark.createDataFrame(b, "j long, bx double, by double")
    got = {(r.i, r.j) for r in radius_join(left, right, 5.0, right_xy=("bx", "by")).collect()}
    want = {(i, j) for i, x, y in a for j, u, v in b if math.hypot(x - u, y - v) <= 5.0}
    assert got == want


def test_knn_join_matches_brute_force_with_name_exclusion(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(120):
        # clustered points, far outliers and repeated points
        cx = rnd.choice([0.0, 1000.0, 50000.0])
        rows.append((i, rnd.choice(["a", "b", "c", "d"]), cx + rnd.uniform(0, 40), rnd.uniform(0, 40)))
    rows.append((500, "z", 1e6, 1e6))
    rows.append((501, "a", 0.0, 0.0))
    rows.append((502, "b", 0.0, 0.0))
    df = spark.createDataFrame(rows, "id long, name string, x double, y double")
    q = df.select(F.col("id").alias("qid"), F.col("name").alias("qname"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    c = df.select(F.col("id").alias("cid"), F.col("name").alias("cname"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    got = knn_join(q, c, 5, order=[F.col("distance"), F.col("cname"), F.col("cid")],
                   eligible=F.col("cname") != F.col("qname"), start_radius=8.0)
    got = {(r.qid, r["rank"]): r.cid for r in got.collect()}
    want = {}
    for i, n, x, y in rows:
        cands = sorted(((math.hypot(x - u, y - v), m, j) for j, m, u, v in rows if m != n))
        for k, (_, _, j) in enumerate(cands[:5], start=1):
            want[(i, k)] = j
    assert got == want


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcAB é", max_size=12), st.text(alphabet="abcAB é", max_size=12))
def test_lcs_equals_textbook_recurrence(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            dp[i][j] = dp[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(dp[i - 1][j], dp[i][j - 1])
    assert lcs_length(a, b) == dp[len(a)][len(b)]


def test_free_insert_blocking_loses_no_match(spark):
    rnd = random.Random(11)
    alphabet = "abcdeXYZ "
    names = list({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(5, 12))) for _ in range(60)})
    targets = list({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 25))) for _ in range(80)})
    src = spark.createDataFrame([(n,) for n in names], "src string")
    tgt = spark.createDataFrame([(t,) for t in targets] + [(None,)], "tgt string")
    got = {(r.src, r.tgt, r.cost) for r in linkage.free_insert_matches(src, tgt, 4).collect()}
    want = {(n, t, len(n) - lcs_length(n, t)) for n in names for t in targets if len(n) - lcs_length(n, t) <= 4}
    assert got == want


def test_free_insert_blocking_loses_no_match_on_long_names(spark):
    rnd = random.Random(13)
    alphabet = "abcXY \u00e9\U0001F37A"
    names = list({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(5, 22))) for _ in range(80)})
    targets = list({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(120)})
    # Targets that hold a name with a few characters dropped or inserted.
    for n in names[:30]:
        drop = set(rnd.sample(range(len(n)), rnd.randint(0, 5)))
        kept = "".join(c for i, c in enumerate(n) if i not in drop)
        targets.append("".join(c + rnd.choice(["", "a", "Z"]) for c in kept))
    targets = list(set(targets))
    src = spark.createDataFrame([(n,) for n in names] + [(None,)], "src string")
    tgt = spark.createDataFrame([(t,) for t in targets] + [(None,)], "tgt string")
    got = {(r.src, r.tgt, r.cost) for r in linkage.free_insert_matches(src, tgt, 4).collect()}
    want = {(n, t, len(n) - lcs_length(n, t)) for n in names for t in targets if len(n) - lcs_length(n, t) <= 4}
    assert len(want) > 30
    assert got == want


def test_ordered_char_pairs_brute_force(spark):
    words = ["", "a", "aa", "abca", "b\u00e9\U0001F37Ab"]
    got = {(r.t, r.pair) for r in linkage.ordered_char_pairs(
        spark.createDataFrame([(w,) for w in words], "t string")).collect()}
    want = {(w, w[i] + w[j]) for w in words for i in range(len(w)) for j in range(i + 1, len(w))}
    assert got == want


def test_licence_flag_reasons_match_brute_force(spark):
    rnd = random.Random(23)
    radius_m = 6378137.0

    def to_degrees(x, y):
        return {"x": math.degrees(x / radius_m), "y": math.degrees(2 * math.atan(math.exp(y / radius_m)) - math.pi / 2)}

    def word():
        return "".join(rnd.choice("abcXY ") for _ in range(rnd.randint(2, 9)))

    bars = [(i, rnd.choice([word(), word(), None]), rnd.uniform(0, 300), rnd.uniform(0, 300)) for i in range(40)]
    bars.append((40, bars[0][1], bars[0][2], bars[0][3]))  # repeated export of one bar
    lic = []
    for j in range(50):
        pts = [(rnd.uniform(0, 300), rnd.uniform(0, 300)) for _ in range(rnd.choice([1, 1, 2]))]
        lic.append((j, rnd.choice([word(), None]), rnd.choice([word(), word(), None]), pts))
    venues = spark.createDataFrame(bars, "ogc_fid long, name string, x double, y double")
    licences = spark.createDataFrame(
        [(j, t, a, [to_degrees(x, y) for x, y in pts]) for j, t, a, pts in lic],
        "line_no long, trade_name string, applicant string, points array<struct<x:double,y:double>>")
    got = {r.ogc_fid: (r.n_trade_name, r.n_applicant, r.liquor_license)
           for r in linkage.licence_flag_reasons(venues, licences).collect()}

    def cost(s, t):
        return len(s) - lcs_length(s, t)

    want = {}
    for fid, name, x, y in bars:
        n_trade = n_app = 0
        for _, trade, applicant, pts in lic:
            near = min(math.hypot(x - px, y - py) for px, py in pts) <= 50.0
            if name is not None and trade is not None and near and cost(name, trade) <= 4:
                n_trade += 1
            if name is not None and applicant is not None and cost(name, applicant) <= 4:
                n_app += 1
        want[fid] = (n_trade, n_app, n_trade > 0 or n_app > 0)
    assert got == want
    flags = {r.ogc_fid: r.liquor_license for r in linkage.licence_flag(venues, licences).collect()}
    assert flags == {fid: v[2] for fid, v in want.items()}

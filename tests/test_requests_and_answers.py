"""Nearest-bar answers, the request stream and the geocoding cache on small invented layers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from venuegeo.operators import sizing
from venuegeo.operators.spatial import knn_join
from venuegeo.plans import jobs
from venuegeo.sources import sinks


@pytest.mark.parametrize("n_candidates", [3, 5, 40])
def test_neighbours_at_opposite_corners(spark, n_candidates):
    rng = random.Random(n_candidates)
    queries = [(i, rng.uniform(0, 10), rng.uniform(0, 10)) for i in range(4)] + [(9, 990.0, 995.0)]
    candidates = [(i, 1000 - rng.uniform(0, 5), 1000 - rng.uniform(0, 5)) for i in range(n_candidates)]
    found = knn_join(spark.createDataFrame(queries, "qid long, qx double, qy double"),
                     spark.createDataFrame(candidates, "cid long, cx double, cy double"), 5,
                     order=[F.col("distance"), F.col("cid")]).select("qid", "rank", "cid").collect()
    expected = set()
    for q, x, y in queries:
        ordered = sorted((math.hypot(x - cx, y - cy), c) for c, cx, cy in candidates)[:5]
        expected |= {(q, rank, c) for rank, (_, c) in enumerate(ordered, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_labels_keep_outer_spaces_in_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, " Spaced town "), (2, "Plain, with comma")], "id long, place string")
    sinks.write_csv(df, f"{tmp_path}/places")
    assert {r.place for r in sinks.read_csv(spark, f"{tmp_path}/places", "id long, place string").collect()} == {
        " Spaced town ", "Plain, with comma"}


def test_second_geocoding_run_resolves_nothing(spark, sf0001, tmp_path):
    first = jobs.geocode_cache_update(spark, sf0001, str(tmp_path)).count()
    assert jobs.geocode_cache_update(spark, sf0001, str(tmp_path)).count() == first
    (tmp_path / "cache.parquet" / "_SUCCESS").unlink()  # as after a stop while the cache was copied
    assert jobs.geocode_cache_update(spark, sf0001, str(tmp_path)).count() == first


def test_sizing_parameters_and_very_large_load(spark):
    df = spark.createDataFrame([(1000, 2_000_000_000), (1000, 40), (1000, None)], "sq_footage int, load int").select(
        "*", F.lit(None).cast("string").alias("floors"), F.lit("a").alias("name"))
    rows = sizing.size_rows(df, None, "floors", "load", "name", usable=0.8, per_person=10).collect()
    assert [(r.occupancy, r.reverse_calc, r.average_calc) for r in rows] == [
        (2_000_000_000, None, None), (40, 800, 900), (80, None, None)]

import os
import time

from pyspark.sql import functions as F

from venuegeo.plans.capacity import CapacityBuild, licence_names
from venuegeo.session import checkpoint_root, cut_lineage, settled
from venuegeo.sources.readers import read_table


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_a_stored_step_leaves_no_shuffle_files_and_keeps_its_rows(spark):
    before = _shuffle_files(spark)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("n"), F.max(F.struct("id")).alias("top"))
    stored = cut_lineage(rows)
    deadline = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert stored.dtypes == rows.dtypes
    assert sorted(stored.collect()) == sorted(rows.collect())


def _steps(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {f for f in os.listdir(root) if f.startswith("step-")}


def test_a_settled_table_leaves_only_itself(spark):
    kept = cut_lineage(spark.range(10))
    before = _steps(spark)

    def build():
        inner = settled(lambda: cut_lineage(kept.withColumn("a", F.col("id") * 2)).where("a > 4"))
        return cut_lineage(inner).groupBy().agg(F.sum("a").alias("a"))
    assert [r.a for r in settled(build).collect()] == [sum(range(6, 20, 2))]
    assert len(_steps(spark) - before) == 1
    assert kept.count() == 10


def test_a_table_stored_in_parts_has_each_row_once(spark):
    rows = spark.createDataFrame([(k, n) for k in [None, "", "a", "b", "c", "d", "e"] for n in (1, 1, 2)], "k string, n int")
    assert sorted(cut_lineage(rows, part_by="k").collect(), key=str) == sorted(rows.collect(), key=str)


def test_premises_areas_leave_no_cells_behind(spark, sf0001):
    build = CapacityBuild.from_folder(spark, sf0001)
    build.site_buildings
    before = _steps(spark)
    assert build.premises.count() > 0
    assert len(_steps(spark) - before) == 1


def test_the_search_for_similar_premises_leaves_only_its_result(spark, sf0001):
    build = CapacityBuild.from_folder(spark, sf0001)
    build.flagged_venues, build.site_buildings
    before = _steps(spark)
    assert build.similar.count() > 0
    assert len(_steps(spark) - before) == 1


def test_licence_lines_of_one_small_file_are_parsed_by_several_tasks(spark, sf0001):
    lines = read_table(spark, sf0001, "licence_features")
    assert lines.rdd.getNumPartitions() == 1
    before = _steps(spark)
    # Each task that parsed some lines wrote a file.
    assert len(licence_names(lines).inputFiles()) > 1
    assert len(_steps(spark) - before) == 1

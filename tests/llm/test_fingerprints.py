from pyspark.sql import functions as F
from text_samples import documents, odd_texts, seeded, sentence

from venuegeo.llm.fingerprints import (add_fingerprints, fingerprint_text, likeness, subtract_fingerprints,
                                       with_fingerprint)


def test_order_does_not_matter_and_equal_texts_agree(spark):
    texts = ["a\nb\nc", "c\na\nb", "a\nb\nc", "a\nb\nc\nc", "a\nb"] + odd_texts()
    df = with_fingerprint(documents(spark, texts), "text", "lanes").withColumn("f", fingerprint_text(F.col("lanes")))
    found = {r.doc_id: r.f for r in df.collect()}
    assert found[0] == found[1] == found[2]
    assert found[5] == found[6]  # null and empty
    assert len(set(found.values())) == len(texts) - 3
    assert len(set(map(len, found.values()))) == 1


def test_insertion_and_deletion_without_the_text(spark):
    df = spark.createDataFrame([("a\nb\nc", "b", "a\nc")], "whole string, part string, rest string")
    for c in df.columns:
        df = with_fingerprint(df, c, f"f_{c}")
    row = df.select((subtract_fingerprints(F.col("f_whole"), F.col("f_part")) == F.col("f_rest")).alias("deleted"),
                    (add_fingerprints(F.col("f_rest"), F.col("f_part")) == F.col("f_whole")).alias("inserted")).first()
    assert row.deleted and row.inserted


def test_likeness_estimates_the_share_of_common_paragraphs(spark):
    rng, rows = seeded(1), []
    for shared in (0, 25, 50, 75, 100) * 8:
        common = [sentence(rng, 6, 10**6) for _ in range(shared)]
        a, b = ([sentence(rng, 6, 10**6) for _ in range(100 - shared)] for _ in range(2))
        rows.append((shared / (200 - shared), "\n".join(common + a), "\n".join(b + common)))
    df = spark.createDataFrame(rows, "true double, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb")
    found = df.select("true", likeness(F.col("fa"), F.col("fb")).alias("seen")).groupBy("true").agg(
        F.avg("seen").alias("mean"), F.min("seen").alias("low"), F.max("seen").alias("high")).collect()
    assert all(abs(r["mean"] - r["true"]) < 0.1 and 0 <= r["low"] and r["high"] <= 1 for r in found)


def test_columns_with_clashing_names_stay(spark):
    df = spark.createDataFrame([("a", 1, "kept")], "text string, _out0 int, size string")
    assert with_fingerprint(df, "text", "out").select("_out0", "size").first() == (1, "kept")

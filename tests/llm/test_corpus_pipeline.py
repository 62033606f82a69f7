import random

import corpus_pipeline
from pyspark.sql import functions as F
from text_samples import DOCUMENT_SCHEMA, documents


def prose(rng, n):
    """Made-up sentences of common and invented words."""
    found = []
    while len(found) < n:
        size = rng.randrange(8, 16)
        found += [rng.choice("the of and to in is that it for was on a as with by".split()) if rng.random() < 0.45
                  else "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(size)]
        found[-1] += "."
    return " ".join(found)


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    clean = [prose(rng, 120) for _ in range(80)]
    passage = prose(rng, 90)
    texts = clean + [clean[0].replace(".", " x.", 1), "menu home about\n" + prose(rng, 90), "menu home about\n" + prose(rng, 90),
                     prose(rng, 60) + " " + passage + " " + prose(rng, 60), prose(rng, 60) + " " + passage + " " + prose(rng, 60),
                     " ".join("$$|## 99&& XX%%" for _ in range(80)), None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == [c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")]
        kept.append({r.doc_id: r for r in docs.select("doc_id", *(["text"] if "text" in docs.columns else [])).collect()})
    junk = len(texts) - 3
    assert junk not in kept[0] and set(range(junk)) <= set(kept[0])
    assert "menu" in kept[1][81].text and "menu" not in kept[1][82].text
    assert 0 in kept[2] and 80 not in kept[2]
    assert passage in kept[2][83].text and passage not in kept[3][83].text and passage not in kept[3][84].text
    assert all(kept[3][i].text == clean[i] for i in range(1, 80))
    assert docs.selectExpr("max(offset + length)").first()[0] <= 1024


def before_packing(spark, docs, folder):
    """Rows that reach the last stage."""
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs.collect()


def test_clean_row_stored_twice_stays_once(spark, tmp_path):
    rng = random.Random(2)
    clean = [prose(rng, 120) for _ in range(40)]
    docs = documents(spark, clean)
    docs = docs.unionByName(docs.where("doc_id = 7").coalesce(1))
    one_each = sorted(enumerate(clean))
    assert sorted((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()) == one_each
    assert sorted((r.doc_id, r.text) for r in before_packing(spark, docs, tmp_path)) == one_each


def test_rows_without_a_key_are_judged_too(spark, tmp_path):
    rng = random.Random(3)
    clean = [prose(rng, 120) for _ in range(80)]
    passage, line = prose(rng, 90), "menu home about"
    around = [prose(rng, 60) for _ in range(4)]
    # Garbled text made up for the test.
    junk = " ".join("$$|## 99&& XX%%" for _ in range(80))
    keyless = [junk, clean[0], clean[1].replace(".", " x.", 1), f"{line}\n{around[0]}",
               f"{around[1]} {passage} {around[2]}", f"{around[3]} {passage}"]
    docs = documents(spark, [*clean, f"{line}\n{prose(rng, 90)}"]).unionByName(
        documents(spark, keyless).withColumn("doc_id", F.lit(None).cast("long")))
    found = before_packing(spark, docs, tmp_path)
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(81))
    left = [r.text for r in found if r.doc_id is None]
    assert len(left) == 3 and around[0] in left
    assert not any(passage in text or "$$" in text for text in left)

"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it has written and works on all of it.  All but the
last return documents with the columns they came with.  Decisions belong to rows, so those without a
doc_id are judged like all others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegeo.llm.line_dedup import drop_repeated_lines
from venuegeo.llm.near_duplicates import near_duplicate_groups
from venuegeo.llm.packing import pack_documents
from venuegeo.llm.quality_model import score_quality
from venuegeo.llm.repeated_passages import drop_repeated_passages
from venuegeo.llm.storage import join_ids, numbered, settled, shared_folder


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row`` that grows with doc_id; the length only spreads rows without one."""
    return numbered(docs, "numbered-documents", F.asc_nulls_last("doc_id"), F.asc("n_chars"))


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return score_quality(docs, carry=docs.columns).where("kept").select("carried.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that match an earlier one; documents of which no line is left go."""
    cut = drop_repeated_lines(_in_order(docs), "_row").where("n_removed_lines = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    return cut.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near-duplicates, and one row of it
    if it is stored more than once."""
    rows = _in_order(docs)
    gone = settled("dropped-documents", lambda: near_duplicate_groups(rows, "_row").where("_row <> component_id").select("_row"))
    return join_ids(rows, gone, "_row", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 400 bytes or more that occur elsewhere too, with characters that a cut has
    broken; documents of which nothing is left go.
    A null text comes out empty."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    cut = drop_repeated_passages(rows, "_row", carry=others).where("n_removed = 0 or n_removed < n_bytes")
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, left).otherwise(F.col("kept").cast("string")),
           "n_chars": F.when(changed, F.length(left).cast("long")).otherwise(F.col("carried.n_chars"))}
    return cut.select(*[new.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all that is left, in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored in the shared folder."""
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

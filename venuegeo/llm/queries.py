"""Jobs that run the operators over the corpus tables of a folder.

Each takes ``(spark, data_dir)`` and covers the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegeo.llm.byte_bpe import decode_ids, encode_texts
from venuegeo.llm.language_model import score_texts
from venuegeo.llm.line_dedup import drop_repeated_lines
from venuegeo.llm.near_duplicates import near_duplicate_groups
from venuegeo.llm.packing import pack_documents
from venuegeo.llm.personal_data import KINDS, find_personal_data
from venuegeo.llm.quality_model import score_quality
from venuegeo.llm.quality_rules import judge_by_divergence
from venuegeo.llm.repeated_passages import drop_repeated_passages
from venuegeo.llm.url_filter import UrlRule, judge_urls

URL_RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
             UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_by_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and a keep-or-drop verdict for every document."""
    return judge_by_divergence(_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by rules that reach its aliases."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the least doc_id of each is kept."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again, as digests."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(_documents(spark, data_dir), ranks), ranks)
    return coded.select("doc_id", F.expr("bigint(length(ids) div 4)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(_documents(spark, data_dir), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def weakly_supervised_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from heuristics."""
    return score_quality(_documents(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return drop_repeated_lines(_documents(spark, data_dir)).select("doc_id", "n_removed_lines", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one document in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(_documents(spark, data_dir), held_out)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    left = drop_repeated_passages(_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where e-mail and IP addresses, card and phone numbers lie in every document.

    Counts and digest cover what strict patterns find; ``spans`` also holds what the trees add."""
    found = find_personal_data(_documents(spark, data_dir))

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["sort"]), s["begin"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [F.expr(f"size(filter(spans, s -> s.strict and s.sort = {i}))").cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

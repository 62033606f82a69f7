"""Near-duplicate documents from bottom-k MinHash sketches.

One hash function orders the shingles of every document; the k least values are
its sketch.  Documents that retain a common value meet in that value's inverted
list, a comparison of the united sketches drops unlikely pairs, and the exact
Jaccard similarity of the full sets decides about the rest.

No list is ever expanded into all of its pairs.  Equal sets are one class from the start.
Each list first compares its members with one leader only, which joins the many copies
of a text at once.  Only members that are then still in different components are compared
with one another, and of those only pairs that could be similar enough if they had every
shingle in common that either shares with any of them.  That leaves out the many copies of a
text with so many edits of their own that they are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.components import connected_components
from venuegeo.llm.storage import join_ids, stored
from venuegeo.llm.text_arrays import long_lists, mix, slices, text_shingles


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Sets of ``width``-word shingles are linked from ``percent`` per cent Jaccard
    similarity on.  ``k`` values are retained; a pair may have five standard deviations fewer
    of them in common than expected (about one linked pair in a million has less)."""

    width: int = 5
    percent: int = 75
    k: int = 64

    @property
    def least_shared(self) -> int:
        j = self.percent / 100
        return int(self.k * j - 5 * sqrt(self.k * j * (1 - j)))


def _sketches(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = text_shingles(batch.column("text"), width)
        retained = [np.sort(s.view(np.int64))[:k] if len(s) <= k else np.sort(np.partition(s.view(np.int64), k - 1)[:k])
                    for s in sets]
        bounds = np.cumsum([0] + [len(s) for s in retained])
        sums = [np.array([mix(s ^ np.uint64(seed)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                for seed in (1, 2)]
        yield pa.record_batch([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                               pa.array(sums[0]), pa.array(sums[1]),
                               long_lists(np.concatenate(retained), bounds)], ["id", "n", "h1", "h2", "sketch"])


def _shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = text_shingles(batch.column("text"), width)
        yield pa.record_batch([batch.column("id"), long_lists(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]))],
                              ["id", "shingles"])


def _exact(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text_a"):
        a, b = (text_shingles(batch.column(c), width) for c in ("text_a", "text_b"))
        both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)]
        linked = [100 * i >= percent * (len(x) + len(y) - i) for x, y, i in zip(a, b, both)]
        kept = [c for c in batch.schema.names if c not in ("text_a", "text_b")]
        yield batch.select(kept).filter(pa.array(linked, pa.bool_()))


def jaccard_at_least(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those rows of ``pairs`` whose ``text_a`` and ``text_b`` are similar enough by their
    full shingle sets, without the texts."""
    schema = pairs.drop("text_a", "text_b").schema
    return pairs.mapInArrow(partial(_exact, width=width, percent=percent), schema)


def _least_common(n: Column, o: NearDuplicateOptions) -> Column:
    """How many retained values a document of ``n`` shingles shares with any that it is
    linked with.  Up to ``percent`` of k, both sketches are whole sets."""
    return F.when(100 * n <= o.percent * o.k, F.ceil(n * o.percent / 100)).otherwise(o.least_shared).cast("int")


def _similar_size(a: Column, b: Column, o: NearDuplicateOptions) -> Column:
    return 100 * F.least(a, b) >= o.percent * F.greatest(a, b)


def _inverted_lists(sketches: DataFrame, o: NearDuplicateOptions) -> DataFrame:
    """``(v, x, n, rank)``: the documents of each retained value.

    Linked documents share at least ``_least_common`` values, so one of them is
    among the rarest ones that remain when the others are left out.  Only those are
    listed, which keeps the values of widespread passages out of most lists.  ``rank``
    is least for a document whose values are the most widespread: of many edited copies
    of a text, the least edited one."""
    entries = sketches.select(F.col("id").alias("x"), "n", F.explode("sketch").alias("v"))
    found = entries.groupBy("v").agg(F.count("*").alias("c")).where("c > 1")
    ranked = entries.join(found, "v").groupBy("x", "n").agg(
        F.array_sort(F.collect_list(F.struct("c", "v"))).alias("values"))
    alone = F.least(F.col("n"), F.lit(o.k)) - F.size("values")
    listed = F.least(F.col("n"), F.lit(o.k)) - _least_common(F.col("n"), o) + 1 - alone
    spread = F.aggregate("values", F.lit(0.0), lambda s, x: s + F.log2(x["c"]))
    return ranked.select(F.explode(F.slice("values", F.lit(1), F.greatest(listed, F.lit(0)).cast("int"))).alias("s"),
                         "x", "n", F.struct(alone.alias("alone"), (-spread).alias("spread")).alias("rank")).select(
                             "s.v", "x", "n", "rank")


def _own_shingles(texts: DataFrame, ids: DataFrame, o: NearDuplicateOptions) -> DataFrame:
    """``(x, own)``: how many shingles a document has that no other of ``ids`` has."""
    sets = join_ids(texts, ids, "id", "left_semi").mapInArrow(
        partial(_shingles, width=o.width), f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>")
    holders = sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(
        F.min("id").alias("x"), F.max("id").alias("last"))
    return holders.where("x = last").groupBy("x").agg(F.count("*").alias("own"))


def _linked(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, o: NearDuplicateOptions) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"s_{side}")), side)
    pairs = pairs.withColumn("union", F.array_sort(F.array_union("s_a", "s_b")))
    shared = F.size(F.array_intersect(F.slice("union", 1, o.k), F.array_intersect("s_a", "s_b")))
    likely = F.when(F.size("union") < o.k, 100 * shared >= o.percent * F.size("union")).otherwise(
        shared >= o.least_shared)
    pairs = stored(pairs.where(likely).select("a", "b"), "likely-pairs")
    named = stored(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct(),
                   "paired-documents")
    needed = stored(join_ids(texts, named, "id", "left_semi").dropDuplicates(["id"]), "paired-texts")
    for side in ("a", "b"):
        pairs = pairs.join(needed.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return jaccard_at_least(pairs, o.width, o.percent)


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          options: NearDuplicateOptions = NearDuplicateOptions()) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the least key that a document reaches over links, itself
    included.  Null and empty texts are linked with nothing.  Rows without a key stay
    alone with a null component; rows with equal keys count as one document, with the
    text of one of them.
    """
    o = options
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(partial(_sketches, width=o.width, k=o.k),
                                       f"id {id_type}, n long, h1 long, h2 long, sketch array<long>"), "sketches")
    known = sketches.where("id is not null and n > 0")
    classes = stored(known.groupBy("n", "h1", "h2").agg(F.min("id").alias("first")), "equal-sets")
    single = sketches.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    lists = stored(_inverted_lists(single, o), "inverted-lists")

    leaders = lists.groupBy("v").agg(F.min(F.struct("rank", "x", "n")).alias("leader"))
    led = lists.join(leaders, "v").where(F.col("x") != F.col("leader.x")).where(
        _similar_size(F.col("n"), F.col("leader.n"), o)).select(
            F.col("leader.x").alias("a"), F.col("x").alias("b")).distinct()
    links = stored(_linked(led, single, texts, o), "links")

    groups = connected_components(links).withColumnRenamed("id", "x")
    placed = stored(lists.join(groups, "x", "left").withColumn("g", F.coalesce("component_id", "x")), "placed")
    split = placed.groupBy("v").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high")
    apart = stored(placed.join(split.select("v"), "v").select("v", "x", "n", "g"), "apart")
    own = _own_shingles(texts, stored(apart.select(F.col("x").alias("id")).distinct(), "apart-documents"), o)
    apart = apart.join(stored(own, "own-shingles"), "x", "left").select(
        "v", "x", "n", "g", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))
    # A pair that shares several values is only taken at the least of them.
    apart = stored(apart.join(apart.groupBy("x").agg(F.collect_set("v").alias("values")), "x"), "apart-values")
    other = apart.select("v", F.col("x").alias("y"), F.col("n").alias("m"), F.col("g").alias("h"),
                         F.col("common").alias("others"), F.col("values").alias("its_values"))
    most = F.least("common", "others")
    rest = apart.join(other, "v").where("x < y and g <> h").where(
        100 * most >= o.percent * (F.col("n") + F.col("m") - most)).where(
            F.col("v") == F.array_min(F.array_intersect("values", "its_values"))).select(
                F.col("x").alias("a"), F.col("y").alias("b"))
    links = links.unionByName(_linked(rest, single, texts, o))

    groups = connected_components(links)
    classes = classes.join(groups, F.col("first") == F.col("id"), "left").select(
        "n", "h1", "h2", F.coalesce("component_id", "first").alias("component_id"))
    return sketches.join(classes, ["n", "h1", "h2"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))

"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

Two lines match if the sets of their five-word shingles (a shorter line: the whole
line) have a Jaccard similarity of 75 per cent or more.  An exact set-similarity join finds
the matches: the shingles of each line are ordered by rarity, and two similar sets
must meet within the rarest ones (prefix filter), at positions that leave room for the
overlap needed (positional filter), and with similar sizes (length filter).  The full sets then decide.

One earlier match is enough to remove a line, so no list of lines is expanded into all of its
pairs: each line first tries one or two likely earlier lines, and only lines that these do not settle are
compared with all earlier ones that pass the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegeo.llm.near_duplicates import jaccard_at_least
from venuegeo.llm.storage import join_ids, join_lists, settled, stored
from venuegeo.llm.text_arrays import long_lists, mix, slices, text_buffers, word_hashes, word_spans

#: Shingles are counted in so many hashed counters, sent in blocks of ``BLOCK``.
COUNTERS, BLOCK = 1 << 20, 1 << 13
#: So many of a line's rarest shingles tell where a pair of lines meets first.
HEAD = 64


@dataclass(frozen=True)
class LineDedupOptions:
    """``width`` words make a shingle; lines match from ``percent`` per cent similarity on."""

    width: int = 5
    percent: int = 75


class Lines:
    """The lines with words of the texts of one batch, and their shingles."""

    def __init__(self, column: pa.Array, width: int):
        data, offsets = text_buffers(column)
        starts, ends, bounds = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        breaks = np.flatnonzero(data == 10)
        text = np.searchsorted(offsets, starts, "right") - 1
        line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[:-1])[text]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
        first = np.flatnonzero(fresh)
        self.text, self.number = text[first], line[first]
        self.sizes = np.diff(np.append(first, len(starts)))
        place = np.arange(len(starts)) - np.repeat(first, self.sizes)
        salted = mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.codes = np.add.reduceat(salted, first) if len(first) else np.zeros(0, np.uint64)
        windows = np.zeros(len(starts), np.uint64)
        n = len(starts) - width + 1
        for k in range(width if n > 0 else 0):
            windows[:n] += mix(words[k:n + k] + np.uint64(k + 1))
        #: Hashes of shingles; those of line i lie from ``first[i]`` on, ``counts[i]`` of them.
        self.first, self.counts = first, np.maximum(self.sizes - width + 1, 1)
        short = self.sizes < width
        windows[first[short]] = self.codes[short]
        self.shingles = mix(windows)
        self.valid = place < np.repeat(self.counts, self.sizes)


def _counters(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches, "text"):
        lines = Lines(batch.column("text"), width)
        counts += np.bincount((lines.shingles[lines.valid] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    blocks = counts.reshape(-1, BLOCK)
    yield pa.record_batch([pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary())],
                          ["block", "counts"])


def _magnitudes(block: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in block["counts"])
    return pd.DataFrame({"block": [block["block"].iloc[0]], "counts": [np.log2(total + 1).astype(np.uint8).tobytes()]})


def _prefixes(batches: Iterator[pa.RecordBatch], frequency, o: LineDedupOptions) -> Iterator[pa.RecordBatch]:
    """Every line, with its rarest shingles where its words are new to this task."""
    magnitude = frequency.value
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        lines = Lines(batch.column("text"), o.width)
        # The order of rarity: magnitude of the count first, then the hash.
        rank = magnitude[(lines.shingles % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
        keys = (rank << np.uint64(57)) | (lines.shingles >> np.uint64(7))
        sizes, found, bounds = np.zeros(len(lines.first), np.int64), [], [0]
        for i, (code, a, n) in enumerate(zip(lines.codes.tolist(), lines.first.tolist(), lines.counts.tolist())):
            taken = 0
            if code not in seen:
                seen.add(code)
                ordered = np.sort(keys[a:a + n])
                if n > 1:
                    ordered = ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
                sizes[i] = len(ordered)
                taken = len(ordered) + (-len(ordered) * o.percent) // 100 + 1
                found.append(ordered[:taken])
            bounds.append(bounds[-1] + taken)
        if len(seen) > 1 << 20:
            seen.clear()
        yield pa.record_batch([
            batch.column("id").take(pa.array(lines.text)), pa.array(lines.number, pa.int32()),
            pa.array(lines.codes.view(np.int64)), pa.array(sizes, pa.int32()),
            long_lists(np.concatenate(found) if found else np.zeros(0, np.uint64), bounds)],
            ["id", "line", "code", "n", "prefix"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each line of those shingles that several lines list.  Entries come sorted by shingle and
    line, so neighbours tell, and no list is ever held."""
    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a == b).all(0)

    held, meets, last = None, False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = np.stack([rows.column(c).to_numpy() for c in ("shingle", "code")])
        crossing = (keys[0, 1:] == keys[0, :-1]) & (keys[1, 1:] != keys[1, :-1])
        kept = np.concatenate(([meets], crossing))
        kept[:-1] |= crossing
        # The last row waits for its successor.
        held, meets = rows.slice(rows.num_rows - 1), bool(kept[-1])
        at = np.flatnonzero(kept[:-1])
        if len(at):
            before = np.column_stack([keys[:, :1] if last is None else last, keys[:, at[:-1]]])
            fresh = ~same(keys[:, at], before)
            fresh[0] |= last is None
            last = keys[:, at[-1:]]
            yield rows.take(pa.array(at[fresh]))
    if held is not None and meets:
        key = np.array([[held.column(c)[0].as_py()] for c in ("shingle", "code")])
        if last is None or not same(key, last)[0]:
            yield held


def _may_match(percent: int) -> Column:
    """Length and positional filters on two lines that share a shingle of their prefixes: what
    follows it in both leaves room for the overlap that a match needs."""
    n, m = F.col("n"), F.col("m")
    room = F.least(n - F.col("at"), m - F.col("its_at"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * room >= percent * (n + m))


def _rarity(rows: DataFrame, width: int) -> np.ndarray:
    """Magnitudes of the counts of all shingles, by hashed counter."""
    blocks = rows.select("text").mapInArrow(partial(_counters, width=width), "block long, counts binary")
    blocks = blocks.groupBy("block").applyInPandas(_magnitudes, "block long, counts binary").toPandas()
    table = np.zeros(COUNTERS, np.uint8)
    for block, counts in zip(blocks["block"], blocks["counts"]):
        table[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(counts, np.uint8)
    return table


def _line_texts(places: DataFrame, rows: DataFrame) -> DataFrame:
    """``code`` and ``text`` of the lines whose first places are given."""
    places = stored(places.groupBy("first.id").agg(F.collect_list(F.struct("code", "first.line")).alias("places")), "listed-documents")
    held = join_lists(rows, places, "id", "inner").dropDuplicates(["id"])
    # The outer transform only names the lines, so that they are split once for each text.
    texts = F.expr("transform(array(split(text, '\\n')), lines -> transform(places, p -> struct(p.code, get(lines, p.line) as text)))[0]")
    return stored(held.select(F.explode(texts).alias("line")).select("line.*"), "line-texts")


def _matching(pairs: DataFrame, texts: DataFrame, o: LineDedupOptions) -> DataFrame:
    """The later lines of those ``pairs(later, earlier)`` that match by their full sets."""
    for side, name in (("later", "text_a"), ("earlier", "text_b")):
        pairs = pairs.join(texts.select(F.col("code").alias(side), F.col("text").alias(name)), side)
    return stored(jaccard_at_least(pairs.select("later", "text_a", "text_b"), o.width, o.percent).distinct(), "matched-lines")


def _near_lines(lists: DataFrame, texts: DataFrame, o: LineDedupOptions) -> DataFrame:
    """``later``: the lines that match an earlier one without being equal to it."""
    # One match is enough: each line first tries the leader that it meets in most lists.
    led = lists.select("code", "n", "at", F.col("leader.n").alias("m"), F.col("leader.at").alias("its_at"),
                       F.col("leader.code").alias("earlier")).where(_may_match(o.percent))
    near = _matching(led.groupBy(F.col("code").alias("later")).agg(F.mode("earlier", True).alias("earlier")), texts, o)
    # Others try the earlier line that they share most with, and at last all that they meet.
    left = lists.where("leader is not null").join(near.withColumnRenamed("later", "code"), "code", "left_anti")
    needed = lists.join(left.select("shingle").distinct(), "shingle", "left_semi")
    heads = needed.groupBy("code").agg(F.slice(F.transform(F.array_sort(F.collect_list(F.struct("at", "shingle"))),
                                                           lambda s: s["shingle"]), 1, HEAD).alias("head"))
    needed = stored(needed.join(heads, "code"), "open-lists")
    left = left.select("shingle", "code").join(needed, ["shingle", "code"]).select(
        "shingle", F.col("code").alias("later"), "n", "at", F.col("first").alias("own_first"), F.col("head").alias("own_head"))
    met = needed.select("shingle", F.col("code").alias("earlier"), F.col("n").alias("m"), F.col("at").alias("its_at"), "first", "head")
    rest = left.join(met, "shingle").where("struct(first, earlier) < struct(own_first, later)").where(_may_match(o.percent))
    # A pair that shares several shingles is taken at the first of them.
    both = F.array_intersect("own_head", "head")
    rest = rest.where((F.size(both) == 0) | (F.get(both, F.lit(0)) == F.col("shingle")))
    rest = stored(rest.groupBy("later", "earlier").agg(F.max(F.size(both)).alias("shared")), "meeting-lines")
    likely = _matching(rest.groupBy("later").agg(F.max_by("earlier", F.struct("shared", "earlier")).alias("earlier")), texts, o)
    others = _matching(rest.join(likely, "later", "left_anti").drop("shared"), texts, o)
    return near.unionByName(likely).unionByName(others)


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   options: LineDedupOptions = LineDedupOptions()) -> DataFrame:
    """``id`` and ``line`` (from 0) of every line that matches an earlier one.

    Earlier means a lesser key or, in the same document, a lesser line number.  Lines without
    words never match.  Rows without a key are left out; rows with equal keys count as one document."""
    o = options
    rows = documents.selectExpr(f"`{key}` as id", f"`{text}` as text").where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    frequency = documents.sparkSession.sparkContext.broadcast(_rarity(rows, o.width))
    lines = stored(rows.mapInArrow(partial(_prefixes, frequency=frequency, o=o),
                                   f"id {id_type}, line int, code long, n int, prefix array<long>"), "lines")
    # One row for each different line, with its first place.
    first = stored(lines.groupBy("code").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("copies")),
                   "different-lines")
    copied = stored(first.where("copies > 1").select("code", "first"), "copied-lines")
    later = join_ids(lines.select("id", "line", "code"), copied, "code", "inner").where(
        "struct(id, line) > first").select("id", "line")

    # Most shingles belong to one line only, so entries move once, with nothing but numbers, before any join.
    entries = lines.where("n > 0").select(F.posexplode("prefix").alias("at", "shingle"), "n", "code")
    entries = entries.repartition("shingle").sortWithinPartitions("shingle", "code")
    entries = stored(entries.mapInArrow(_met, entries.schema), "met-lines")
    named = stored(entries.select("code").distinct(), "meeting-codes")
    places = stored(join_ids(first.select("code", "first"), named, "code", "left_semi"), "listed-lines")
    entries = entries.join(places, "code")

    # Of all earlier lines of a list, the leader has the fewest rare shingles of its own.
    row = Window.partitionBy("shingle").orderBy("first", "code")
    leader = F.min(F.struct("at", "n", "code")).over(row.rowsBetween(Window.unboundedPreceding, -1))
    lists = stored(entries.withColumn("leader", leader), "line-lists")
    texts = _line_texts(places, rows)
    near = places.join(_near_lines(lists, texts, o).withColumnRenamed("later", "code"), "code").select("first.id", "first.line")
    return later.unionByName(near).distinct()


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        options: LineDedupOptions = LineDedupOptions()) -> DataFrame:
    """The documents with matching later lines cut out of ``text``, and ``n_removed_lines``.

    All other columns, documents that lose nothing, null texts and rows without a key stay as
    they are.  A document may be left with an empty text."""
    gone = settled("repeated-lines", lambda: repeated_lines(documents, key, text, options).groupBy("id").agg(
        F.collect_list("line").alias("gone")))
    # The outer transform only names the lines, so that they are split once for each text.
    kept = F.expr(f"transform(array(split(doc.`{text}`, '\\n')), lines -> array_join(transform("
                  "array_except(sequence(0, size(lines) - 1), gone), i -> get(lines, i)), '\\n'))[0]")
    # Other columns wait in a struct, whatever their names are.
    joined = join_lists(documents.select(F.struct("*").alias("doc"), F.col(f"`{key}`").alias("id")), gone, "id", "left")
    columns = {c: F.col(f"doc.`{c}`") for c in documents.columns}
    columns[text] = F.when(F.col("gone").isNull(), columns[text]).otherwise(kept)
    columns["n_removed_lines"] = F.coalesce(F.size("gone"), F.lit(0)).cast("long")
    return joined.select(*[value.alias(name) for name, value in columns.items()])

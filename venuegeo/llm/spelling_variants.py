"""Grouping of words that differ by one inserted, deleted or replaced character.

Such words agree in a prefix and a suffix that together reach the longer length minus one.
Blocks of words are laid out as matrices of code points, padded to one length, and all
pairs of a block are compared at once, from the left and from the right.

Only words that can be that near share a block: if the longer word is cut in three parts,
the edit lies in one of them, and both words agree in the other two.  A block that grows too
large is split into tiles, each of which compares one part of it with another, so
that no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.sorted_groups import group_starts, whole_groups
from venuegeo.llm.storage import join_ids, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
PARTS = 3


@dataclass(frozen=True)
class SpellingOptions:
    """Words have ``length`` or more letters and occur ``count`` times or more.  A word's form is its
    most frequent near word if that occurs at least ``ratio`` times as often.  Blocks of more than ``block``
    words are split into tiles."""

    length: int = 7
    count: int = 2
    ratio: int = 10
    block: int = 1024


def _lower_ascii(word: Column) -> Column:
    """A-Z as a-z; other letters stay."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, capitals, capitals.lower()))


def document_words(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 7) -> DataFrame:
    """``key`` and ``word`` for every run of ``length`` or more letters, A-Z as a-z.  Null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{length},}}"), F.lit(0))
    return documents.select(F.col(key), F.explode(runs).alias("word")).select(key, _lower_ascii(F.col("word")).alias("word"))


def _cut(length, part: int):
    """Where ``part`` begins in a word of ``length``."""
    return length * part // PARTS if part < PARTS else length


def _blocks(words: DataFrame) -> DataFrame:
    """Each word under all keys that it shares with near words: (longest, part, key), where ``longest`` is
    the longer length of a pair."""
    entries = []
    for longer in (0, 1):
        longest = F.length("word") + longer
        for part in range(PARTS):
            begin, end = (F.floor(longest * p / PARTS).cast("int") for p in (part, part + 1))
            rest = F.struct(F.expr("word").substr(F.lit(1), begin), F.expr("word").substr(begin + 1 + (end - begin - longer), longest))
            entries.append(F.struct(longest.alias("longest"), F.lit(part).alias("part"), F.xxhash64(rest).alias("key")))
    return words.select("word", "n", F.explode(F.array(*entries)).alias("e")).select("word", "n", "e.*")


def _tiles(entries: DataFrame, block: int) -> DataFrame:
    """``entries`` with the tiles that each belongs to; ``own`` is its part of a crowded block."""
    key = ["longest", "part", "key"]
    crowded = stored(entries.groupBy(*key).agg(F.count("*").alias("c")).where(F.col("c") > block).select(
        F.xxhash64(*key).alias("at"), F.ceil(F.col("c") / block).cast("int").alias("parts")).dropDuplicates(["at"]), "crowded-blocks")
    split = join_ids(entries.withColumn("at", F.xxhash64(*key)), crowded, "at", "left")
    split = split.withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("own", F.pmod(F.xxhash64("word", F.lit(1)), F.col("parts")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(
        F.least("own", j).alias("low"), F.greatest("own", j).alias("high")))
    return split.select(*key, "word", "n", "own", F.explode(pairs).alias("tile")).select(
        *key, "tile.*", "word", "n", "own")


def _agreement(codes: np.ndarray, a: np.ndarray, b: np.ndarray, shorter: np.ndarray, width: int, step: int) -> np.ndarray:
    """How many code points the words at ``a`` and ``b`` have in common, going by ``step``."""
    place = np.arange(width)
    same = codes[a[:, None] + step * place] == codes[b[:, None] + step * place]
    same &= place < shorter[:, None]
    return np.where(same.all(1), width, same.argmin(1))


def _near_pairs(table: pa.Table, cells: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that differ by one edit.  A pair is found in the first block that it shares."""
    starts = group_starts(table, ["longest", "part", "key", "low", "high"])
    rows = table.num_rows
    words = table["word"].to_pylist()
    sizes = pc.utf8_length(table["word"]).to_numpy().astype(np.int64)
    longest, part, own = (table[c].to_numpy() for c in ("longest", "part", "own"))
    mixed = table["low"].to_numpy() != table["high"].to_numpy()
    # Padding on both sides keeps every window of the widest word inside.
    pad = np.zeros(int(longest.max()) + 1, np.uint32)
    codes = np.concatenate([pad, np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), pad])
    first = len(pad) + np.cumsum(sizes) - sizes

    ends = np.repeat(np.append(starts[1:], rows), np.diff(np.append(starts, rows)))
    partners = ends - np.arange(rows) - 1
    upto = np.cumsum(partners * longest)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    row = 0
    while row < rows:
        # As many rows as fit with all of their partners; one at least.
        stop = max(row + 1, int(np.searchsorted(upto, (upto[row - 1] if row else 0) + cells, "right")))
        count = partners[row:stop]
        a = np.repeat(np.arange(row, stop), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        row = stop
        long = longest[a]
        fits = (np.maximum(sizes[a], sizes[b]) == long) & (~mixed[a] | (own[a] != own[b]))
        a, b, long = a[fits], b[fits], long[fits]
        if not len(a):
            continue
        shorter, width = np.minimum(sizes[a], sizes[b]), int(long.max())
        before = _agreement(codes, first[a], first[b], shorter, width, 1)
        after = _agreement(codes, first[a] + sizes[a] - 1, first[b] + sizes[b] - 1, shorter, width, -1)
        near = (before < long) & (before + after >= long - 1)
        for earlier in range(PARTS - 1):
            near &= (part[a] <= earlier) | (before < _cut(long, earlier)) | (after < long - _cut(long, earlier + 1))
        found.append((a[near], b[near]))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return np.concatenate([a, b]), np.concatenate([b, a])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile, the number of near words in it and the most frequent of them."""
    for table in whole_groups(batches, ["longest", "part", "key", "low", "high"]):
        row, other = _near_pairs(table)
        if not len(row):
            continue
        n = table["n"].to_numpy()
        rank = pc.rank(table["word"].combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
        order = np.lexsort((rank[other], -n[other], row))
        row, other = row[order], other[order]
        first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        word = table["word"].combine_chunks()
        yield pa.record_batch([
            word.take(pa.array(row[first])), pa.array(np.diff(np.append(first, len(row)))),
            pa.array(n[other[first]]), word.take(pa.array(other[first]))], ["word", "near", "best_n", "best"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms.  Each round doubles the steps that are known."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return steps
        steps = stored(joined.select("word", F.coalesce("next", "root").alias("root")), "word-forms")


def spelling_variants(words: DataFrame, options: SpellingOptions = SpellingOptions()) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that is long and frequent enough.

    ``words`` holds one row for each occurrence, in a column ``word``; nulls are left out and other columns
    are ignored.  ``n_near`` counts the words one edit away.  The ``form`` is the most frequent of them (the
    first in code-point order if several are) where the options accept it, else null.  ``root`` follows forms to the
    last one; a word without a form is its own root.  An empty table gives an empty result.
    """
    o = options
    counted = words.where(F.length("word") >= o.length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= o.count), "word-counts")
    tile = ["longest", "part", "key", "low", "high"]
    tiles = _tiles(_blocks(counted), o.block).repartition(*tile).sortWithinPartitions(*tile)
    near = tiles.mapInArrow(_neighbours, "word string, near long, best_n long, best string")
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), "best")))
    near = counted.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast("long").alias("best_n"),
                          F.lit(None).cast("string").alias("best")).unionByName(
        near.withColumn("n", F.lit(None).cast("long")))
    found = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("b"))
    follows = -F.col("b.n") >= o.ratio * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(follows, F.col("b.best")).alias("form"),
                                F.when(follows, -F.col("b.n")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

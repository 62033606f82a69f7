"""A log-bilinear language model, and text scores from it.

A token's probability is that of its class after the two classes before it, times its
share of that class.  The most frequent words and the end of a text are classes
of their own; all other words fall into classes by their last letter.  Within a class,
shares are add-one smoothed counts of the whole training corpus, with one place for all
unseen words.

The class model adds one vector for each of the two classes before and multiplies the
sum with the vector of the next class.  Noise-contrastive estimation trains it: each step
is a Spark job over the class counts of all training tokens, which returns a gradient
of a few hundred kilobytes.  Scores use the normalised model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.storage import stored
from venuegeo.llm.text_arrays import slices, text_buffers, word_hashes, word_spans

#: Classes: the end of a text, frequent words, and words by last letter.
CLASSES, KINDS = 256, 32
FREQUENT = CLASSES - KINDS - 1
END = np.uint64(1)


@dataclass(frozen=True)
class LanguageModelOptions:
    """``size`` numbers make a vector; ``steps`` gradient steps use ``noise`` noise tokens for each real
    one.  Counts of the ``table`` most frequent words are sent to the executors; others are joined."""

    size: int = 24
    steps: int = 30
    noise: float = 8.0
    rate: float = 0.15
    table: int = 1 << 18


class Tokens:
    """The tokens of the texts of one batch in a row; each text closes with ``END``."""

    def __init__(self, column: pa.Array):
        data, offsets = text_buffers(column)
        starts, ends, bounds = word_spans(data, offsets)
        self.bounds = bounds + np.arange(len(bounds))
        self.codes = np.insert(word_hashes(data, starts, ends), bounds[1:], END)
        self.kinds = np.insert((data[ends - 1] & 31).astype(np.int64) if len(ends) else np.zeros(0, np.int64), bounds[1:], 0)
        self.text = np.repeat(np.arange(len(column)), np.diff(self.bounds))

    def classes(self, words: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its place in the sorted table ``words`` (-1: not there)."""
        at = np.minimum(np.searchsorted(words, self.codes), max(len(words) - 1, 0))
        at = np.where(words[at] == self.codes, at, -1) if len(words) else np.full(len(self.codes), -1)
        rank = np.where(at >= 0, ranks[at], FREQUENT) if len(words) else np.full(len(self.codes), FREQUENT)
        found = np.where(rank < FREQUENT, rank + 1, CLASSES - KINDS + self.kinds)
        return np.where(self.codes == END, 0, found), at

    def contexts(self, classes: np.ndarray) -> np.ndarray:
        """The two classes before each token as one number; the end class stands before a text."""
        before = [np.zeros(len(classes), np.int64), np.zeros(len(classes), np.int64)]
        place = np.arange(len(classes)) - self.bounds[:-1][self.text]
        for back in (1, 2):
            before[back - 1][back:] = classes[:-back]
            before[back - 1][place < back] = 0
        return before[1] * CLASSES + before[0]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def summed() -> tuple:
        codes, kinds, counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(codes)
        codes = codes[order]
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        return codes[first], kinds[order][first], np.add.reduceat(counts[order], first)

    def batch_of(x: tuple) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x[0].view(np.int64)), pa.array(x[1]), pa.array(x[2])], ["word", "kind", "c"])

    for batch in slices(batches, "text"):
        tokens = Tokens(batch.column("text"))
        codes, first, counts = np.unique(tokens.codes, return_index=True, return_counts=True)
        held.append((codes, tokens.kinds[first], counts))
        if sum(len(x[0]) for x in held) > 1 << 21:
            held = [summed()]
            if len(held[0][0]) > 1 << 20:
                yield batch_of(held.pop())
    if held:
        yield batch_of(summed())


def _class_counts(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    words, _, ranks = table.value
    cells, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in slices(batches, "text"):
        tokens = Tokens(batch.column("text"))
        classes, _ = tokens.classes(words, ranks)
        found, n = np.unique(tokens.contexts(classes) * CLASSES + classes, return_counts=True)
        cells, place = np.unique(np.concatenate([cells, found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
    bounds = np.searchsorted(cells, np.arange(CLASSES + 1) * CLASSES**2)
    for block in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[block], bounds[block + 1])
        yield pa.record_batch([pa.array([block]), pa.array([(cells[own] % CLASSES**2).astype("<u2").tobytes()]),
                               pa.array([counts[own].astype("<i4").tobytes()])], ["block", "cells", "n"])


def _merge_block(parts: pa.Table) -> pa.Table:
    total = np.zeros(CLASSES**2)
    for cells, n in zip(parts["cells"].to_pylist(), parts["n"].to_pylist()):
        total[np.frombuffer(cells, "<u2")] += np.frombuffer(n, "<i4")
    return pa.table({"block": parts["block"][:1], "n": pa.array([total.astype("<f4").tobytes()])})


def _scores_of(vectors: tuple, block: int) -> np.ndarray:
    """Unnormalised scores of all classes after ``block`` and each class."""
    far, near, next_, bias = vectors
    return (far[block] + near) @ next_.T + bias


def _gradient(batches: Iterator[pa.RecordBatch], vectors: tuple, noise: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Gradient of the noise-contrastive loss; the noise enters by its expected counts."""
    far, near, next_, bias = vectors
    slopes = [np.zeros_like(v) for v in vectors]
    for batch in batches:
        for block, n in zip(batch.column("block").to_pylist(), batch.column("n").to_pylist()):
            real = np.frombuffer(n, "<f4").reshape(CLASSES, CLASSES)
            false = real.sum(1, keepdims=True) * noise
            chance = 1 / (1 + np.exp(np.clip(np.log(noise) - _scores_of(vectors, block), -30, 30)))
            slope = (real + false) * chance - real
            slopes[0][block] += slope.sum(0) @ next_
            slopes[1] += slope @ next_
            slopes[2] += slope.T @ (far[block] + near)
            slopes[3] += slope.sum(0)
    yield pa.record_batch([pa.array([np.concatenate([s.ravel() for s in slopes]).astype("<f8").tobytes()])], ["slopes"])


def train_class_model(counts: DataFrame, o: LanguageModelOptions) -> tuple[np.ndarray, ...]:
    """Vectors of the class model from ``counts(block, n)``, one row for each class two before."""
    totals = counts.mapInArrow(_totals, "n binary").toArrow()["n"].to_pylist()
    share = sum((np.frombuffer(x, "<f8") for x in totals), np.zeros(CLASSES)) + 1
    total, share = share.sum(), share / share.sum()
    draw = np.random.default_rng(1)
    vectors = [draw.normal(0, 0.1, (CLASSES, o.size)) for _ in range(3)] + [np.log(share)]
    flat = np.concatenate([v.ravel() for v in vectors])
    mean, square = np.zeros_like(flat), np.zeros_like(flat)

    def shaped(x: np.ndarray) -> tuple[np.ndarray, ...]:
        parts = np.split(x, np.cumsum([CLASSES * o.size] * 3))
        return (*[p.reshape(CLASSES, o.size) for p in parts[:3]], parts[3])

    for step in range(1, o.steps + 1):
        found = counts.mapInArrow(partial(_gradient, vectors=shaped(flat), noise=o.noise * share), "slopes binary")
        slope = sum((np.frombuffer(x, "<f8") for x in found.toArrow()["slopes"].to_pylist()), np.zeros_like(flat)) / total
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = o.rate * (1 - step / (o.steps + 1))
        flat = flat - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return shaped(flat)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.frombuffer(n, "<f4").reshape(CLASSES, CLASSES).sum(0) for n in batch.column("n").to_pylist()]
        if rows:
            yield pa.record_batch([pa.array([sum(rows).astype("<f8").tobytes()])], ["n"])


_NORMALISERS: dict[int, np.ndarray] = {}


def log_normalisers(vectors: tuple) -> np.ndarray:
    """Logarithm of the summed scores of all classes after each pair of classes."""
    found = np.empty((CLASSES, CLASSES))
    for block in range(CLASSES):
        scores = _scores_of(vectors, block)
        top = scores.max(1)
        found[block] = top + np.log(np.exp(scores - top[:, None]).sum(1))
    return found.ravel()


def class_log10(vectors: tuple, normalisers: np.ndarray, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """log10 probability of each of ``classes`` after the two classes that ``contexts`` name."""
    far, near, next_, bias = vectors
    found = np.empty(len(classes))
    for a in range(0, len(classes), 1 << 16):
        c, w = contexts[a:a + (1 << 16)], classes[a:a + (1 << 16)]
        scores = np.einsum("ij,ij->i", far[c // CLASSES] + near[c % CLASSES], next_[w])
        found[a:a + (1 << 16)] = (scores + bias[w] - normalisers[c]) / np.log(10)
    return found


class _SharedModel:
    """A broadcast model with a number that tells it from others in the same worker."""

    def __init__(self, spark_context, vectors):
        self._vectors = spark_context.broadcast(vectors)
        self.id = int(np.frombuffer(np.concatenate([v.ravel() for v in vectors]).tobytes(), np.int64).sum())

    @property
    def value(self):
        return self._vectors.value


def _score(batches: Iterator[pa.RecordBatch], table, model, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over each text's tokens; words beyond the table are returned to be looked up."""
    words, counts, ranks = table.value
    if model.id not in _NORMALISERS:
        _NORMALISERS.clear()
        _NORMALISERS[model.id] = log_normalisers(model.value)
    logs = np.log10(counts + 1.0)
    for batch in slices(batches, "text"):
        tokens = Tokens(batch.column("text"))
        classes, at = tokens.classes(words, ranks)
        token = class_log10(model.value, _NORMALISERS[model.id], tokens.contexts(classes), classes)
        known = np.where(at >= 0, logs[at], 0.0) if len(words) else np.zeros(len(at))
        shared = classes >= CLASSES - KINDS
        token += np.where(shared, known - sizes[np.maximum(classes - (CLASSES - KINDS), 0)], 0.0)
        rows = batch.num_rows
        rare = tokens.codes[at < 0].view(np.int64)
        bounds = np.searchsorted(tokens.text[at < 0], np.arange(rows + 1))
        kept = [c for c in batch.schema.names if c != "text"]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rare))
        yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(np.diff(tokens.bounds)),
                               pa.array(np.bincount(tokens.text, at >= 0, rows).astype(np.int64)),
                               pa.array(np.bincount(tokens.text, known, rows)),
                               pa.array(np.bincount(tokens.text, token, rows)), lists],
                              [*kept, "n_tokens", "n_known", "base", "score", "rare"])


def score_texts(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                options: LanguageModelOptions = LanguageModelOptions()) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one smoothed word frequencies) and ``score``, both log10 probabilities of the whole
    text.  A null or empty text is its end alone; rows with equal keys are scored one by one; without training
    rows, every token is unseen.
    """
    o = options
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.col(text).alias("text"))
    training = rows.where("not held_out").select("text")
    counts = stored(training.mapInArrow(_word_counts, "word long, kind long, c long").groupBy("word").agg(
        F.min("kind").alias("kind"), F.sum("c").alias("c")), "word-counts")
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("c"), "word").limit(o.table).select("word", "c", "kind").toArrow()
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == int(END)).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]

    words = np.append(top["word"].to_numpy(), np.int64(END)).view(np.uint64)
    amounts = np.append(top["c"].to_numpy(), ends)
    order = np.argsort(words)
    ranks = np.arange(len(words))[order]
    if not ends:
        order = ranks = order[:0]
    table = context.broadcast((words[order], amounts[order], ranks))

    # Tokens and words of each last-letter class, less the frequent words.
    size = np.ones(KINDS)
    for row in counts.where(F.col("word") != int(END)).groupBy("kind").agg(F.sum("c") + F.count("*")).collect():
        size[row[0]] += row[1]
    np.subtract.at(size, top["kind"].to_numpy()[:FREQUENT], top["c"].to_numpy()[:FREQUENT] + 1)

    cells = training.mapInArrow(partial(_class_counts, table=table), "block long, cells binary, n binary")
    cells = stored(cells.groupBy("block").applyInArrow(_merge_block, "block long, n binary"), "class-counts")
    model = _SharedModel(context, train_class_model(cells, o))

    rows = rows.withColumn("row", F.monotonically_increasing_id())
    key_type = rows.schema["key"].dataType.simpleString()
    scored = stored(rows.mapInArrow(
        partial(_score, table=table, model=model, sizes=np.log10(size)),
        f"key {key_type}, held_out boolean, row long, n_tokens long, n_known long, base double, score double,"
        " rare array<long>"), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "c"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("c") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"))

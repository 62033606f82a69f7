"""Quality classifier learned without labels: noisy heuristics, then a linear scorer.

Several overlapping heuristics vote on every text.  Expectation-maximisation over the
counts of all vote patterns estimates how reliable each heuristic is and how likely
each pattern means a good text.  Those posteriors are the labels of a linear model on hashed
word features, which also scores texts on which most heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.text_arrays import mix, slices, text_buffers, word_hashes, word_spans

BAD, GOOD, ABSTAIN = 0, 1, 2
HEURISTICS = 8
#: Kinds of bytes, as flags: lower case, upper case, digit, sentence mark, symbol, not ASCII.
KINDS = np.zeros(256, np.uint8)
for _flag, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b".,;:!?'\"()-", b"#*$%&|<>@^~_=+{}[]\\/`")):
    KINDS[list(_chars)] = 1 << _flag
KINDS[128:] = 32
LOWER, UPPER, DIGIT, MARK, SYMBOL = (1 << i for i in range(5))


@dataclass(frozen=True)
class ClassifierOptions:
    """The linear model is fitted on at most ``fit_rows`` texts, those with the least hashes;
    votes, reliabilities and scores cover all.  Texts of fewer than ``min_words`` words get no
    votes.  A text is kept if its score, the estimated chance of being good, reaches ``least_score``."""

    fit_rows: int = 4096
    buckets: int = 1 << 16
    min_words: int = 10
    least_score: float = 0.75


class WordFeatures:
    """Word statistics of the texts of one batch."""

    def __init__(self, column: pa.Array):
        data, offsets = text_buffers(column)
        self.starts, ends, self.bounds = word_spans(data, offsets)
        self.hashes = word_hashes(data, self.starts, ends)
        self.counts = np.diff(self.bounds)
        kinds = KINDS[data]
        self.shapes = np.bitwise_or.reduceat(kinds, self.starts) if len(self.starts) else np.zeros(0, np.uint8)
        self.lengths = ends - self.starts
        self.ends_sentence = np.isin(data[ends - 1], list(b".!?")) if len(ends) else np.zeros(0, bool)
        again = np.zeros(len(self.starts), bool)
        again[1:] = self.hashes[1:] == self.hashes[:-1]
        again[self.bounds[:-1][self.counts > 0]] = False
        self.again = again

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Mean of each text's words; for flags, the share of words that have them."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return (sums[self.bounds[1:]] - sums[self.bounds[:-1]]) / np.maximum(self.counts, 1)

    def votes(self, min_words: int) -> np.ndarray:
        """One row for each text, one column for each heuristic."""
        shapes = self.shapes
        symbols = self.mean((shapes & SYMBOL) > 0)
        shouted = self.mean(((shapes & UPPER) > 0) & ((shapes & LOWER) == 0) & (self.lengths > 1))
        again = self.mean(self.again)
        sentences = self.mean(self.ends_sentence)
        plain = self.mean((shapes & (SYMBOL | UPPER | DIGIT)) == 0)
        short = self.mean(self.lengths <= 3)
        distinct = np.array([len(np.unique(self.hashes[a:b])) for a, b in zip(self.bounds[:-1], self.bounds[1:])])
        distinct = distinct / np.maximum(self.counts, 1)
        near = np.zeros(len(self.hashes), bool)
        for back in (1, 2, 3):
            near[back:] |= self.hashes[back:] == self.hashes[:-back]
        near = self.mean(near)
        votes = np.stack([
            _vote(symbols, bad=symbols > 0.1, good=symbols < 0.02),
            _vote(shouted, bad=shouted > 0.3, good=shouted < 0.05),
            _vote(again, bad=again > 0.2, good=again < 0.03),
            _vote(sentences, bad=(sentences < 0.01) | (sentences > 0.6), good=(sentences > 0.03) & (sentences < 0.4)),
            _vote(plain, bad=plain < 0.4, good=plain > 0.7),
            _vote(short, bad=short < 0.08, good=short > 0.2),
            _vote(distinct, bad=distinct < 0.15, good=distinct > 0.3),
            _vote(near, bad=near > 0.3, good=near < 0.1)], axis=1)
        votes[self.counts < min_words] = ABSTAIN
        return votes

    def buckets(self, n: int) -> np.ndarray:
        """Three hashed features of each word: the word, its shape, and its shape together with
        whether it repeats the word before it."""
        shape = self.shapes.astype(np.uint64) | (np.minimum(self.lengths, 15).astype(np.uint64) << np.uint64(8))
        kinds = self.shapes.astype(np.uint64) | (self.again.astype(np.uint64) << np.uint64(16)) | np.uint64(1 << 20)
        return (np.stack([self.hashes, mix(shape + np.uint64(1)), mix(kinds)], axis=1) % np.uint64(n)).astype(np.int64)


def _vote(values: np.ndarray, bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)).astype(np.int8)


def label_reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the chance that each pattern means a good text, and, for each heuristic, its
    chances of voting bad, good or not at all on bad and on good texts.  At the start, any bad vote makes a text
    a suspect: each heuristic sees another flaw, so most of them find a bad text good."""
    chance = np.where((patterns == BAD).any(1), 0.1, 0.9)
    table = np.zeros((patterns.shape[1], 2, 3))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - chance), counts * chance])
        for v in (BAD, GOOD, ABSTAIN):
            table[:, :, v] = (weights @ (patterns == v)).T + 1
        table /= table.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1) / (weights.sum() + 2)
        logs = np.log(prior)[:, None] + sum(np.log(table[j][:, patterns[:, j]]) for j in range(patterns.shape[1]))
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance, table


def fit_linear(features: list[np.ndarray], labels: np.ndarray, buckets: int, epochs: int = 30) -> np.ndarray:
    """Weights of a logistic model on mean bucket counts (the last one is the bias), by AdaGrad steps."""
    weights, seen = np.zeros(buckets + 1), np.full(buckets + 1, 1e-4)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(labels)), max(1, len(labels) // 256)):
            sizes = np.array([max(len(features[i]), 1) for i in rows])
            at = np.concatenate([features[i] for i in rows]) if len(rows) else np.zeros(0, np.int64)
            row = np.repeat(np.arange(len(rows)), [len(features[i]) for i in rows])
            sums = np.bincount(row, weights[at], len(rows)) / sizes + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(sums, -50, 50))) - labels[rows]) / max(len(rows), 1)
            slope = np.bincount(at, (error / sizes)[row], buckets + 1)
            slope[-1] = error.sum()
            seen += slope**2
            weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def _codes(votes: np.ndarray) -> np.ndarray:
    """Each row of votes as one number."""
    return (votes * 3 ** np.arange(votes.shape[1])).sum(1)


def _patterns(batches: Iterator[pa.RecordBatch], o: ClassifierOptions) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        codes = _codes(WordFeatures(batch.column("text")).votes(o.min_words))
        yield pa.record_batch([pa.array(codes, pa.int64())], ["pattern"])


def _examples(batches: Iterator[pa.RecordBatch], o: ClassifierOptions) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = WordFeatures(batch.column("text"))
        buckets = found.buckets(o.buckets).astype("<u4")
        yield pa.record_batch([pa.array(_codes(found.votes(o.min_words)), pa.int64()),
                               pa.array([buckets[a:b].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:])],
                                        pa.binary())], ["pattern", "features"])


def _scores(batches: Iterator[pa.RecordBatch], weights, chances, o: ClassifierOptions) -> Iterator[pa.RecordBatch]:
    w = weights.value
    for batch in slices(batches, "text"):
        found = WordFeatures(batch.column("text"))
        votes = found.votes(o.min_words)
        patterns = _codes(votes)
        sums = found.mean(w[found.buckets(o.buckets)].mean(1)) + w[-1]
        kept = [batch.column(c) for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*kept, pa.array(found.counts.astype(np.int64)),
                               pa.array([chances.get(int(p)) for p in patterns], pa.float64()),
                               pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))],
                              [*(c for c in batch.schema.names if c != "text"), "n_words", "weak_label", "score"])


def score_quality(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  options: ClassifierOptions = ClassifierOptions(), carry: list[str] | None = None) -> DataFrame:
    """``key``, ``n_words``, ``weak_label``, ``score`` and ``kept`` for every row.
    Columns to ``carry`` along come as one more, the struct ``carried``.

    ``weak_label`` is what the heuristics alone say, ``score`` what the linear model says; both
    are chances of being good.  Null and empty texts, and those of fewer than ``min_words`` words,
    offer too little to reject them and are kept.  Repeated rows get equal scores; an empty table gives none.
    """
    o = options
    rows = documents.selectExpr(f"`{key}` as key", f"`{text}` as text")
    texts = rows.select("text")
    counts = texts.mapInArrow(partial(_patterns, o=o), "pattern long").groupBy("pattern").count().toPandas()
    votes = counts["pattern"].to_numpy(np.int64)[:, None] // 3 ** np.arange(HEURISTICS) % 3
    chances, _ = label_reliabilities(votes, counts["count"].to_numpy(float))
    chances = dict(zip(counts["pattern"].tolist(), chances.tolist()))

    # A draw by hash: the same rows whenever a task runs again.
    draw = F.xxhash64("key", "text")
    last = rows.select(draw.alias("draw")).orderBy("draw").limit(o.fit_rows).agg(F.max("draw")).first()[0]
    examples = rows.where(draw <= F.lit(last)).select("text").limit(o.fit_rows).mapInArrow(
        partial(_examples, o=o), "pattern long, features binary").toPandas()
    voted = [i for i, p in enumerate(examples["pattern"]) if p != 3**HEURISTICS - 1]
    labels = np.array([chances[examples["pattern"][i]] for i in voted])
    weights = fit_linear([np.frombuffer(examples["features"][i], "<u4").astype(np.int64) for i in voted],
                         labels, o.buckets)

    shared = documents.sparkSession.sparkContext.broadcast(weights)
    carried = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")] if carry else []
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), *carried)
    schema = ", ".join(f"{c} {t}" for c, t in rows.drop("text").dtypes) + ", n_words long, weak_label double, score double"
    scored = rows.mapInArrow(partial(_scores, weights=shared, chances=chances, o=o), schema)
    return scored.select(F.col("key").alias(key), *(["carried"] if carry else []), "n_words", "weak_label", "score",
                         ((F.col("score") >= o.least_score) | (F.col("n_words") < o.min_words)).alias("kept"))

import random
import re
from collections import Counter

import numpy as np
from text_samples import documents, odd_texts, seeded, sentence, words

from venuegeo.llm import queries
from venuegeo.llm.quality_model import label_reliabilities, score_quality
from venuegeo.llm.quality_rules import judge_by_divergence


def expected_counts(text):
    found = words(text)
    windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    again = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    n = len(found)
    return (n, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
            n < 50 or 100 * len(again) > 50 * n)


def test_counts_of_every_text(spark):
    rng = seeded(1)
    texts = ["\n".join(sentence(rng, rng.randrange(12), 12) + rng.choice(["", " #", "&&", "\r"])
                       for _ in range(rng.randrange(12))) for _ in range(80)] + odd_texts()
    found = judge_by_divergence(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in found} == {i: expected_counts(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in found if r.base_failed)


def test_windows_of_a_long_text_with_similar_hashes_differ(spark):
    # Found by search: the 64-bit hashes of the last two windows that start with "a b" differ in their lowest 16 bits only.
    text = " ".join(f"n{i}" for i in range(40_000)) + " a b c157935 a b c52353625"
    assert judge_by_divergence(documents(spark, [text])).first().n_repeat_words == 0


def prose(rng, n):
    """Made-up prose: common words between invented ones."""
    return " ".join(rng.choice("the of and to in is that it for was on".split()) if rng.random() < 0.4
                    else "".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."


def test_text_unlike_its_language_is_dropped(spark):
    rng = random.Random(2)
    junk = [" ".join(f"{rng.randrange(10**6)}$|{rng.choice('ABCXYZ')}#" for _ in range(120)) for _ in range(3)]
    texts = [prose(rng, 150) for _ in range(60)] + junk
    kept = {r.doc_id: r.kept for r in judge_by_divergence(documents(spark, texts)).collect()}
    assert kept == {i: i < 60 for i in range(63)}


def test_empty_table_and_rows_without_language(spark):
    df = documents(spark, [prose(random.Random(3), 80)] * 3).selectExpr("doc_id", "text", "cast(null as string) lang", "1 key")
    assert [r.kept for r in judge_by_divergence(df).collect()] == [True] * 3
    assert judge_by_divergence(df.limit(0)).count() == 0
    assert score_quality(df).where("kept").count() == 3
    assert score_quality(df.limit(0)).count() == 0


def test_reliabilities_of_simulated_labellers():
    draw = np.random.default_rng(0)
    truth = draw.random(20_000) < 0.8
    right = [0.95, 0.9, 0.85, 0.7, 0.6]
    votes = np.stack([np.where(draw.random(len(truth)) < p, truth, ~truth) for p in right], axis=1).astype(int)
    votes[draw.random(votes.shape) < 0.2] = 2
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, table = label_reliabilities(patterns, counts)
    assert ((chance[at.ravel()] > 0.5) == truth).mean() > 0.93
    estimated = table[:, 1, 1] / (table[:, 1, 0] + table[:, 1, 1])
    assert np.abs(estimated - right).max() < 0.05


def test_scores_agree_with_labels_that_training_never_sees(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.weakly_supervised_quality(spark, sf001).join(labels.where("quality is not null"), "doc_id").select(
        "kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.95
    assert sum(bad) / len(bad) < 0.2

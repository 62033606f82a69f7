import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from text_samples import documents, lowered, odd_texts, seeded, words

from venuegeo.llm.language_model import CLASSES, LanguageModelOptions, class_log10, log_normalisers, score_texts


def patterned(rng, n):
    """Made-up text in which each word limits what the next one can be."""
    at, found = rng.randrange(40), []
    for _ in range(n):
        found.append(f"Word{'abcdefgh'[at % 8]}{at}")
        at = (at * 3 + rng.randrange(3)) % 40
    return " ".join(found)


@pytest.mark.parametrize("table", [1 << 18, 5])
def test_base_scores_and_gain_on_unseen_texts(spark, table):
    rng = seeded(1)
    texts = [patterned(rng, rng.randrange(20, 200)) for _ in range(150)] + odd_texts()
    tokens = {i: words(lowered(t)) + ["<end>"] for i, t in enumerate(texts)}
    counts = Counter(x for i, found in tokens.items() if i % 5 for x in found)
    total = sum(counts.values())
    found = score_texts(documents(spark, texts), F.col("doc_id") % 5 == 0, options=LanguageModelOptions(table=table)).collect()
    assert len(found) == len(texts)
    for r in found:
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens[r.doc_id])
        assert r.held_out == (r.doc_id % 5 == 0) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(x in counts for x in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0
    unseen = [r for r in found if r.held_out and r.doc_id < 150]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_class_probabilities_sum_to_one():
    draw = np.random.default_rng(0)
    vectors = (*[draw.normal(size=(CLASSES, 8)) for _ in range(3)], draw.normal(size=CLASSES))
    contexts = np.repeat([0, 7, CLASSES + 3, CLASSES**2 - 1], CLASSES)
    chances = 10.0 ** class_log10(vectors, log_normalisers(vectors), contexts, np.tile(np.arange(CLASSES), 4))
    assert np.allclose(chances.reshape(4, -1).sum(1), 1)


def test_no_rows_and_no_training_rows(spark):
    df = documents(spark, ["a b", None])
    assert score_texts(df.limit(0), F.lit(False)).count() == 0
    assert sorted((r.n_known, r.train_tokens, r.base_score) for r in score_texts(df, F.lit(True)).collect()) == [(0, 0, 0.0)] * 2

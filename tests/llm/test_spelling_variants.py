from collections import Counter

import pytest
from text_samples import documents, odd_texts, seeded

from venuegeo.llm.spelling_variants import SpellingOptions, document_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, length=7, count=2, ratio=10):
    known = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= length and n >= count}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in best.items() if known[v] >= ratio * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def found(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("block", [1024, 4])
def test_near_words_equal_comparison_of_all_pairs(spark, block):
    rng = seeded(1)
    words = []
    for size in (7, 8, 9, 12, 30, 700):
        for _ in range(5):
            base = "".join(rng.choice("abé") for _ in range(size))
            for _ in range(6):
                at = rng.randrange(size)
                other = base[:at] + rng.choice(["", "a", "b", "cd", "😀"]) + base[at + rng.randrange(2):]
                words += [other] * rng.choice([1, 2, 3, 25])
            words += [base] * rng.choice([2, 40, 300])
    words += ["a" * n for n in range(5, 14) for _ in range(2 * n)] + [None, "", "once-only"]
    df = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(5)
    assert found(spelling_variants(df, SpellingOptions(block=block))) == expected(words)


def test_chain_of_forms_ends_at_its_root(spark):
    chain = {"aaaaaaaaaa": 2, "baaaaaaaaa": 20, "bbaaaaaaaa": 200, "bbbaaaaaaa": 2000, "bbbbaaaaaa": 20000}
    words = [w for w, n in chain.items() for _ in range(n)]
    result = found(spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")))
    assert result == expected(words)
    assert {v[1] for v in result.values()} == {"bbbbaaaaaa"}


def test_words_of_documents(spark):
    texts = [*odd_texts(), "Straßenbahn ÄPFELSAFT, naïvement don't abcdefgHIJ×÷klm 1234567", "Ünterwegs\nünterwegs short"]
    words = [r.word for r in document_words(documents(spark, texts)).collect()]
    assert Counter(words) == Counter(["ß" * 50, "x" * 50_000, "straßenbahn", "Äpfelsaft", "naïvement",
                                      "abcdefghij×÷klm", "Ünterwegs", "ünterwegs"])
    assert spelling_variants(document_words(documents(spark, [None, ""]))).count() == 0

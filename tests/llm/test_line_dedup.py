from pyspark.sql import functions as F
from text_samples import documents, edited, odd_texts, seeded, sentence, shingles, words

from venuegeo.llm.line_dedup import drop_repeated_lines


def expected_texts(texts):
    """Compare every line with all earlier ones."""
    earlier, left = [], {}
    for doc, text in enumerate(texts):
        kept, gone = [], 0
        for line in (text or "").split("\n"):
            own = shingles(line)
            if own and any(100 * len(own & other) >= 75 * len(own | other) for other in earlier):
                gone += 1
            else:
                kept.append(line)
            if own:
                earlier.append(own)
        left[doc] = (gone, text if text is None else "\n".join(kept))
    return left


def texts_of(df):
    return {r.doc_id: (r.n_removed_lines, r.text) for r in df.collect()}


def test_lines_equal_comparison_of_all_pairs(spark):
    rng = seeded(1)
    lines = [sentence(rng, rng.choice([1, 3, 4, 5, 6, 9, 20, 45])) for _ in range(60)]
    texts = []
    for _ in range(50):
        chosen = [edited(rng, rng.choice(lines), rng.randrange(3)) for _ in range(rng.randrange(1, 8))]
        texts.append("\n".join(chosen + [rng.choice(["", " ", "Menu", "menu", "a  b", "A b"])] + [sentence(rng, 9)]))
    texts += [t for t in odd_texts()]
    assert texts_of(drop_repeated_lines(documents(spark, texts))) == expected_texts(texts)


def test_many_variants_of_one_line(spark):
    rng = seeded(2)
    line = sentence(rng, 60)
    texts = [edited(rng, line, rng.randrange(5)) for _ in range(150)]
    expected = expected_texts(texts)
    assert 5 < sum(gone for gone, _ in expected.values()) < 150
    assert texts_of(drop_repeated_lines(documents(spark, texts))) == expected


def test_most_widespread_line_stays_once(spark):
    texts = [f"Subscribe to our made-up letter today\n{' '.join(f'u{i}x{k}' for k in range(12))}" for i in range(300)]
    found = texts_of(drop_repeated_lines(documents(spark, texts)))
    assert found[0] == (0, texts[0])
    assert all(found[i] == (1, texts[i].split("\n")[1]) for i in range(1, 300))


def test_row_repeated_in_two_partitions_keeps_its_lines(spark):
    rng = seeded(3)
    text = "\n".join(sentence(rng, 12) for _ in range(5))
    row = documents(spark, [text])
    twice = row.unionByName(row.coalesce(1))
    assert twice.select(F.spark_partition_id()).distinct().count() == 2
    found = drop_repeated_lines(twice).collect()
    assert [(r.doc_id, r.n_removed_lines, r.text) for r in found] == [(0, 0, text)] * 2


def test_other_columns_stay_whatever_their_names(spark):
    df = spark.createDataFrame([(1, "same line", "a", 1, 5), (2, "same line", "b", 2, 6), (None, "same line", "c", 3, 7)],
                               "doc_id long, text string, _id string, _gone int, line int")
    found = {r.doc_id: tuple(r) for r in drop_repeated_lines(df).select(*df.columns, "n_removed_lines").collect()}
    assert found == {1: (1, "same line", "a", 1, 5, 0), 2: (2, "", "b", 2, 6, 1), None: (None, "same line", "c", 3, 7, 0)}
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_words_of_sample():
    assert words("a\tb\x0bc\u00a0d") == ["a", "b", "c\u00a0d"]

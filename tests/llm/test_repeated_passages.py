import hashlib
from collections import Counter

from text_samples import documents, odd_texts, seeded, sentence

from venuegeo.llm.repeated_passages import PassageOptions, drop_repeated_passages


def expected_rest(texts, length):
    """Count every window of every text, and drop the bytes of those found twice."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rest = {}
    for doc, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1]))
        rest[doc] = (len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return rest


def rest_of(df):
    return {r[0]: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()}


def test_short_strings_over_few_letters(spark):
    rng = seeded(1)
    texts = ["".join(rng.choice("abé") for _ in range(rng.randrange(0, 300))) for _ in range(60)]
    texts += ["ab" * 70, "ab" * 50 + "x", "é" * 90, texts[0], texts[1] + "tail", None, ""]
    for options in (PassageOptions(length=12, anchor=4, crowd=3, part=2), PassageOptions(length=20, anchor=7),
                    PassageOptions(length=15, anchor=15, crowd=1, part=1)):
        found = rest_of(drop_repeated_passages(documents(spark, texts), options=options))
        assert found == expected_rest(texts, options.length)


def test_passages_of_default_length(spark):
    rng = seeded(2)
    passages = [sentence(rng, 150) for _ in range(3)] + ["z" * 399, "y" * 400, "é" * 200]
    texts = [sentence(rng, rng.randrange(200)) + rng.choice(passages)[rng.randrange(9):] + sentence(rng, 50)
             + rng.choice(passages) for _ in range(40)] + ["w " * 2000, "v" * 5000, None, "", texts_copy(rng), texts_copy(rng)]
    assert rest_of(drop_repeated_passages(documents(spark, texts))) == expected_rest(texts, 400)


def texts_copy(rng):
    return "The same text " * 3 + "again and again, word for word. " * 40


def test_many_different_texts_around_one_passage(spark):
    rng = seeded(3)
    passage = sentence(rng, 30)
    texts = [sentence(rng, 12, 10**6) + passage + sentence(rng, 12, 10**6) for _ in range(400)]
    options = PassageOptions(length=100, anchor=32, crowd=16, part=8)
    assert rest_of(drop_repeated_passages(documents(spark, texts), options=options)) == expected_rest(texts, 100)


def test_more_texts_around_one_passage_than_one_task_sorts(spark):
    rng = seeded(5)
    passage = sentence(rng, 30)
    texts = [sentence(rng, 12, 10**6) + passage + sentence(rng, 12, 10**6) for _ in range(300)]
    texts += [passage[20:140] + "end", passage[5:130], passage, passage, sentence(rng, 40)]
    for sortable in (0, 64):
        options = PassageOptions(length=100, anchor=32, crowd=16, part=8, sortable=sortable)
        assert rest_of(drop_repeated_passages(documents(spark, texts), options=options)) == expected_rest(texts, 100)


def test_odd_rows(spark):
    texts = [t for t in odd_texts() if len(t or "") < 20_000]
    assert rest_of(drop_repeated_passages(documents(spark, texts))) == expected_rest(texts, 400)
    long = "only once " + "x" * 100_000
    df = spark.createDataFrame([(None, long, "a"), (1, long, "b"), (1, long, "c")], "doc_id long, text string, id string")
    found = {(r.doc_id, r.carried["id"]): r.n_removed for r in drop_repeated_passages(df, carry=["id"]).collect()}
    assert found == {(None, "a"): 0, (1, "b"): len(long), (1, "c"): len(long)}
    assert drop_repeated_passages(df.limit(0)).count() == 0


def test_two_texts_with_one_key(spark):
    rng = seeded(4)
    passage = sentence(rng, 200)
    texts = [sentence(rng, 150) + passage, sentence(rng, 400), passage + sentence(rng, 20), "short"]
    df = spark.createDataFrame([(1, texts[0], 0), (1, texts[1], 1), (2, texts[2], 2), (1, texts[3], 3)],
                               "doc_id long, text string, place int")
    left = drop_repeated_passages(df, carry=["place"]).select("carried.place", "n_bytes", "n_removed", "n_spans", "kept")
    assert rest_of(left) == expected_rest(texts, 400)

"""Invented texts and plain re-statements of the rules that the operators are held against."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    """A-Z as a-z; other letters stay."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, width=5):
    found = words(lowered(text))
    if 0 < len(found) < width:
        return {tuple(found)}
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def sentence(rng, n, vocabulary=400):
    return " ".join(rng.choice(["W", "w", "é"]) + str(rng.randrange(vocabulary)) for _ in range(n))


def edited(rng, text, changes):
    found = text.split(" ")
    for _ in range(changes):
        found[rng.randrange(len(found))] = f"x{rng.randrange(10**6)}"
    return " ".join(found)


def odd_texts():
    """Empty, blank, repetitive and very long texts, and null."""
    return [None, "", " \n\t\r\n", "one", "One", "ß" * 50, "a b c d", "\n\n\nend", "😀 " * 300, "word " * 30_000,
            "x" * 50_000, "tab\tform\x0cfeed\x0bline\u2028sep\u00a0nbsp \x1c \x00 null"]


def documents(spark, texts, first_id=0):
    rows = [(first_id + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)


def components(ids, links):
    """Least id that each id reaches."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def seeded(seed):
    return random.Random(seed)

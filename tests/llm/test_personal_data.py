import re

from text_samples import documents, odd_texts, seeded

from venuegeo.llm.personal_data import KINDS, boosted_trees, find_personal_data, thresholds

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text):
    found = []
    for sort, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((sort, m.start(), m.end()))
    return found


def card(rng):
    """A made-up card number with a right check digit."""
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def made_up(rng):
    """Invented personal data, and numbers that only look like it."""
    number = "".join(rng.choice("0123456789") for _ in range(16))
    return rng.choice([
        lambda: f"x{rng.randrange(99)}.y@mail.example.com", lambda: ".".join(str(rng.randrange(300)) for _ in range(4)),
        lambda: card(rng), lambda: number, lambda: f"+1 ({number[:3]}) 555-{number[3:7]}", lambda: f'token = "{number[:10]}ab"'])()


def spans_of(df):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in df.collect()}


def test_strict_spans_equal_plain_patterns(spark):
    rng = seeded(1)
    pieces = ["a", "1", "7.", "@", "a@b.c", "_", "+4", " ", "-", "(", "255", ".", "é", "😀", "12.34.5.6", "4111 1111-1111 1111", "x@y"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(400)] + odd_texts()
    texts += ["1" * 50_000, "a." * 30_000 + "@b" + ".c" * 30_000, "+1" + " " * 50_000, "9 " * 40_000, "1.2.3.4." * 5_000]
    found = spans_of(find_personal_data(documents(spark, texts)))
    assert {i: [s[:3] for s in spans if s[3]] for i, spans in found.items()} == {i: strict_spans(t) for i, t in enumerate(texts)}


def test_trees_add_what_strict_patterns_miss(spark):
    rng = seeded(2)
    texts = [f"Made-up words {made_up(rng)} and {made_up(rng)}, then more" for _ in range(600)]
    a, b = card(rng), card(rng)
    texts += [f"pay with {a} {b} now", "call +1 (336) 555-3810 990011 now", f"order {a[:-1]}{(int(a[-1]) + 1) % 10} {b[:9]} now"]
    found = spans_of(find_personal_data(documents(spark, texts)))
    added = {i: [s[:3] for s in spans if not s[3]] for i, spans in found.items()}
    assert added[600] == [(2, 9, 25), (2, 26, 42)] and added[601] == [(3, 5, 22)] and added[602] == []
    assert not any(added[i] for i in range(600))


def test_rows_without_key_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a@b.cd", 1), (3, "a@b.cd", 2), (3, "a@b.cd", 2), (4, None, 3)], "doc_id long, text string, row long")
    rows = sorted(((r.doc_id, len(r.spans)) for r in find_personal_data(df).collect()), key=str)
    assert rows == [(3, 1), (3, 1), (4, 0), (None, 1)]
    assert find_personal_data(df.limit(0)).count() == 0


def test_trees_separate_and_thresholds_need_evidence():
    counts = [((2, 1, 0, 16, 0, 0), 90, 1), ((2, 0, 0, 16, 0, 0), 0, 80), ((2, 1, 0, 12, 0, 0), 0, 30), ((3, 1, 0, 11, 9, 0), 0, 5)]
    trees = boosted_trees(counts)
    scores = [sum(t.score(x) for t in trees) for x, _, _ in counts]
    assert scores[0] > 0 > max(scores[1:])
    least = thresholds(trees, counts, 0.95)
    assert set(least) == {2} and scores[1] < least[2] <= scores[0]
    assert boosted_trees([])[0].score((0,) * 6) == 0

import random

from venuegeo.functions.close_names import close_pairs
from venuegeo.functions.text import lcs_length
from venuegeo.operators import linkage


def _cost(source, target):
    return len(source) - lcs_length(source, target)


def test_close_pairs_equal_brute_force_at_all_lengths():
    rnd = random.Random(3)
    letters = "abcdefgh é\U0001F37A"
    sources = ["".join(rnd.choices(letters, k=k)) for k in (5, 9, 20, 63, 64, 65, 90) * 5]
    targets = ["".join(rnd.choices(letters + "q", k=k)) for k in (0, 1, 20, 70, 255, 256, 257) * 5] + [s[3:] + "q" for s in sources]
    got = {(i, j, cost) for part in close_pairs(sources, targets, 4) for i, j, cost in zip(*part)}
    assert got == {(i, j, _cost(s, t)) for i, s in enumerate(sources) for j, t in enumerate(targets) if _cost(s, t) <= 4}


def test_matches_are_summed_over_blocks_that_many_tasks_compare(spark, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK", 10)
    rnd = random.Random(5)
    names = sorted({"".join(rnd.choices("abcde", k=rnd.randint(5, 9))) for _ in range(35)})
    applicants = [("".join(rnd.choices("abcde", k=rnd.randint(0, 12))), rnd.randint(1, 4)) for _ in range(45)] + [(None, 7)]
    applicants += applicants[:5]
    found = linkage.free_insert_matches(spark.createDataFrame([(n,) for n in names * 2], "src string"),
                                        spark.createDataFrame(applicants, "tgt string, n long"), 4, weight="n")
    sums = {n: sum(w for t, w in applicants if t is not None and _cost(n, t) <= 4) for n in names}
    assert {r.src: r.n for r in found.collect()} == {n: total for n, total in sums.items() if total}
    pairs = linkage.free_insert_matches(spark.createDataFrame([(n,) for n in names], "src string"),
                                        spark.createDataFrame(applicants, "tgt string, n long"), 4)
    assert pairs.rdd.getNumPartitions() > 8

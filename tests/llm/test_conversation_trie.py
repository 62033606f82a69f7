import hashlib
from collections import Counter, defaultdict

import pytest
from text_samples import seeded

from venuegeo.llm.conversation_trie import TernaryTree, conversation_trie, medians

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected(conversations):
    """All prefixes of ``conversations``, a dict of turn lists, by comparison of whole sequences."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = Counter()
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if tuple(conversations[i]) == prefix)
        nodes[(min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves),
               saved, hashlib.sha256(ends.encode()).hexdigest())] += 1
    return nodes


def rows_of(conversations):
    return [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("range_turns", [1, 20, 1 << 18])
def test_nodes_equal_comparison_of_whole_prefixes(spark, range_turns):
    # Made-up chat turns of one letter, so that many conversations share their beginnings.
    rng = seeded(3)
    conversations = {i * 7: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é😀"]))
                             for _ in range(rng.choice([1, 2, 3, 5, 12]))] for i in range(120)}
    conversations |= {1000 + i: conversations[0] for i in range(60)}
    df = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(min(range_turns, 10_000)))
    try:
        found = conversation_trie(df, range_turns=range_turns).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, found)) == expected(conversations)


def test_nulls_repeated_rows_and_conversations_without_turns(spark):
    rows = [(1, None, "user", None, "x"), (1, 0, None, "b", "x"), (1, 0, None, "b", "x"), (None, 0, "user", "a", "x"),
            (2, 5, "user", "", None), (2, 7, "", "b", None)]
    ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert Counter(map(tuple, found)) == expected({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", ""), ("", "b")], 3: []})


def test_no_rows(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_median_insertion_keeps_siblings_balanced():
    tree = TernaryTree()
    nodes = {i: tree.add([i]) for i in medians(1000)}
    assert sorted(nodes) == list(range(1000)) and [tree.add([i]) for i in nodes] == list(nodes.values())

    def height(at):
        return 1 + max(height(tree.less[at]), height(tree.more[at])) if at else 0
    assert height(tree.child[0]) == 10

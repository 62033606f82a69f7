from itertools import combinations

from text_samples import components, documents, edited, odd_texts, seeded, sentence, shingles

from venuegeo.llm.components import connected_components
from venuegeo.llm.near_duplicates import near_duplicate_groups


def expected_groups(texts):
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(i, j) for i, j in combinations(sets, 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    found = components(sets, links)
    return {i: (len(sets[i]), found[i]) for i in sets}


def groups_of(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = seeded(1)
    texts = []
    for size in (8, 20, 45, 70, 90, 300, 900):
        for _ in range(4):
            base = sentence(rng, size)
            texts += [base, base, base.upper()] + [edited(rng, base, k) for k in range(0, 1 + size // 20)]
            texts.append(base + " " + sentence(rng, size // 6))
    texts += odd_texts()
    rng.shuffle(texts)
    assert groups_of(near_duplicate_groups(documents(spark, texts))) == expected_groups(texts)


def test_chain_of_edits_is_one_group(spark):
    rng = seeded(2)
    texts = [sentence(rng, 400)]
    for _ in range(30):
        texts.append(edited(rng, texts[-1], 5))
    found = groups_of(near_duplicate_groups(documents(spark, texts)))
    assert found == expected_groups(texts)
    assert {c for _, c in found.values()} == {0}


def test_shared_passage_alone_links_nothing(spark):
    rng = seeded(3)
    passage = sentence(rng, 150)
    texts = [passage + " " + sentence(rng, 150, 10**6) for _ in range(60)]
    assert {i: c for i, (_, c) in groups_of(near_duplicate_groups(documents(spark, texts))).items()} == {
        i: i for i in range(60)}


def test_rows_without_key_repeated_keys_and_clashing_columns(spark):
    text = sentence(seeded(4), 40)
    df = spark.createDataFrame([(None, text, 1, "a"), (7, text, 2, "b"), (7, text, 3, "c"), (9, text, 4, None)],
                               "doc_id long, text string, id long, component_id string")
    found = sorted(near_duplicate_groups(df).select("doc_id", "component_id").collect(), key=str)
    assert sorted(map(tuple, found), key=str) == [(7, 7), (7, 7), (9, 7), (None, None)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_random_graphs(spark):
    rng = seeded(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(100)]
    edges = spark.createDataFrame(links + [(None, 3), (5, None)], "a long, b long")
    expected = components({x for a, b in links if a != b for x in (a, b)}, links)
    found = connected_components(edges).collect()
    assert len(found) == len(expected)
    assert {r.id: r.component_id for r in found} == expected

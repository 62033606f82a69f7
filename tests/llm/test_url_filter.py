from text_samples import components, seeded

from venuegeo.llm.queries import URL_RULES
from venuegeo.llm.url_filter import judge_urls


def verdicts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, URL_RULES).collect()}


def canonical(url):
    return f'<html><head><LINK href="{url}" rel="canonical"></head></html>'


def refresh(url):
    return f"<meta http-equiv=refresh content='0; url={url}'>"


def test_longest_rule_and_odd_addresses(spark):
    assert verdicts(spark, [
        (1, "https://Sub.Example.NET/en/a?x#y", None), (2, "https://example.net/fr/", None), (3, "http://anexample.com/de/", None),
        (4, "http://example.com/de/x", None), (5, None, None), (6, "no address", None), (7, "http://example.net", ""),
        (8, "x://y://net/a", None), (9, "http://org/fr/#frag", None), (10, "http://notnet/", None), (10, "http://a.net/?q", None),
    ][:-1]) == {
        1: ("sub.example.net", "/en/a", "example.net/en/", "allow"), 2: ("example.net", "/fr/", "net/", "block"),
        3: ("anexample.com", "/de/", None, "allow"), 4: ("example.com", "/de/x", "example.com/de/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.net", "", None, "allow"),
        8: ("y:", "//net/a", None, "allow"), 9: ("org", "/fr/", "org/fr/", "allow"), 10: ("notnet", "/", None, "allow")}


def test_block_reaches_aliases_and_an_explicit_allow_wins(spark):
    found = verdicts(spark, [
        (1, "http://bad.net/a", None), (2, "http://mirror.io/a", canonical("http://bad.net/a")),
        (3, "http://hop.io/a", refresh("http://mirror.io/a")), (4, "https://www.hop.io/a/", None),
        (5, "http://worse.net/b", canonical("http://fine.org/fr/b")), (6, "http://fine.org/fr/b", None),
        (7, "http://copy.io/b", canonical("http://fine.org/fr/b")), (8, "http://alone.io/", None),
        (9, "http://to-unseen.io/", canonical("http://unseen.net/"))])
    assert {k: v[3] for k, v in found.items()} == {
        1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow", 8: "allow", 9: "block"}


def test_every_target_counts_and_relative_ones_are_completed(spark):
    found = verdicts(spark, [
        (1, "http://own.io/a", canonical("http://own.io/a") + refresh("http://bad.net/a")),
        (2, "https://two.io/a", canonical("//bad.net/b")), (3, "http://three.io/x/y?q=1", refresh("../gone")),
        (4, "http://three.io/gone", refresh("http://bad.net/c")), (5, "http://five.io/x/y", canonical("z")),
        (6, "http://five.io/x/z", canonical("/w?u=http://fine.io/")), (7, "http://five.io/w?u=http://fine.io/", refresh("http://bad.net/")),
        (8, "http://eight.io/", canonical("#top") + canonical("?p=2") + canonical("mailto:a@bad.net")),
        (9, "http://example.com/fr/a", canonical("../de/./a")), (10, None, canonical("/a"))])
    assert {k for k, v in found.items() if v[3] == "block"} == {1, 2, 3, 4, 5, 6, 7, 9} and len(found) == 10


def test_random_alias_graph(spark):
    rng = seeded(1)
    hosts = [f"h{i}.{rng.choice(['net', 'io', 'io', 'io', 'io', 'io'])}" for i in range(120)]
    target = [rng.randrange(120) if rng.random() < 0.6 else None for _ in hosts]
    found = verdicts(spark, [(i, f"http://{h}/p", None if t is None else canonical(f"http://{hosts[t]}/p"))
                             for i, (h, t) in enumerate(zip(hosts, target))])
    group = components(range(120), [(i, t) for i, t in enumerate(target) if t is not None])
    blocked = {group[i] for i, h in enumerate(hosts) if h.endswith(".net")}
    assert {i: v[3] for i, v in found.items()} == {i: "block" if group[i] in blocked else "allow" for i in range(120)}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string, host string"), URL_RULES).count() == 0

"""URL rules by hand, and trust against a plain PageRank."""

import pytest

from geodensity.llm.hosts import filter_urls, spread


def test_rules_and_trust(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "https://WWW.Example.com/en/1?q", link("good.org") + link("good.org")),
        (2, "http://a.example.com/en/1", None),
        (3, "http://a.example.com", ""),
        (4, "http://x.net/es/", ""),
        (5, "http://good.org/#top", ""),
        (6, "http://bad.org/a", link("x.net")),
        (7, None, link("x.net")),
        (8, "no host", ""),
        (9, "http://other.org/p", ""),
    ]
    got = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(1, 10)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("a.example.com", "", None, "block"),
        ("x.net", "/es/", "net/es/", "block"),
        ("good.org", "/", None, "allow"),
        ("bad.org", "/a", None, "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("other.org", "/p", None, "allow"),
    ]


def test_spread_same_as_plain_pagerank(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    rank = {x: 0.15 * (x == "a") for x in "abcd"}
    start, degree = dict(rank), {x: sum(e[0] == x for e in edges) for x in "abcd"}
    for _ in range(200):
        rank = {x: start[x] + 0.85 * sum(rank[u] / degree[u] for u, v in edges if v == x) for x in "abcd"}
    got = spread(spark.createDataFrame([("t", *e) for e in edges], "kind string, a string, b string"), spark.createDataFrame([("t", "a", 1.0)], "kind string, host string, share double"), 1e-4)
    assert {r["host"]: r["rank"] for r in got.collect()} == pytest.approx({k: v for k, v in rank.items() if v}, abs=1e-3)


def test_rank_reaches_the_end_of_a_long_chain(spark):
    chain = spark.createDataFrame([("t", i, i + 1) for i in range(21)], "kind string, a int, b int")
    ranks = spread(chain, spark.createDataFrame([("t", 0, 1.0)], "kind string, host int, share double"), tolerance=1.0)
    assert {r["host"]: r["rank"] for r in ranks.collect()} == pytest.approx({i: 0.15 * 0.85**i for i in range(22)})

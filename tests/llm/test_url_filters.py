"""Address rules and link scores on made-up pages."""

from __future__ import annotations

import numpy as np

from tripmart.llm import url_filters

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(rows)],
                                 "page_id bigint, url string, html string")


def _verdicts(df):
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in df.collect()}


def test_addresses_are_cut_and_the_longest_rule_holds(spark):
    pages = _pages(spark, [(u, None) for u in (
        "HTTP://A.Example.NET/en/1?x=/y", "https://example.net/EN/1", "x://notexample.net", "http://w.example.com/de/2#a/b",
        "http://badexample.com/de/2", "http://a.org/fr/?q=http://b.net/", None, "no address", "http://b.net?x/", "",
        "see\nhttp://a.net/x\ny")])
    assert _verdicts(url_filters.judge_pages(pages, RULES)) == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/EN/1", "net/", "block"),
        2: ("notexample.net", "", None, "allow"), 3: ("w.example.com", "/de/2", "example.com/de/", "block"),
        4: ("badexample.com", "/de/2", None, "allow"), 5: ("a.org", "/fr/", "org/fr/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("b.net", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("a.net", "/x\ny", "net/", "block")}


def test_a_host_whose_pages_link_to_blocked_hosts_is_blocked(spark):
    link = '<a HREF = "//Bad.net/x">x</a><a href=\'https://bad.net\'>y</a>'
    pages = _pages(spark, [("http://farm.com/1", link), ("http://farm.com/2", link), ("http://forum.com/1", link),
                           *[(f"http://forum.com/{i}", '<a href="/in">z</a>') for i in range(2, 20)],
                           ("http://friend.com/1", '<a href="http://farm.com/1">f</a>')])
    verdicts = {v[0]: v[3] for v in _verdicts(url_filters.judge_pages(pages, RULES)).values()}
    assert verdicts == {"farm.com": "block", "forum.com": "allow", "friend.com": "block"}


def test_scores_equal_dense_matrices(spark):
    rng = np.random.default_rng(1)
    n, damping = 12, 0.85
    linked = (rng.random((n, n)) < 0.3) | np.eye(n, dtype=bool)
    steps = linked / linked.sum(axis=1, keepdims=True)
    trust, distrust = (rng.random(n) < 0.3).astype(float), (rng.random(n) < 0.3).astype(float)
    links = spark.createDataFrame([(str(i), str(j), float(steps[i, j])) for i, j in zip(*np.nonzero(linked))],
                                  "source string, target string, share double")
    seeds = spark.createDataFrame([(str(i), *x) for i, x in enumerate(zip(trust.tolist(), distrust.tolist()))]
                                  + [("alone", 0.25, 0.5)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in url_filters.spread(links, seeds, damping, 1e-6).collect()}
    assert found.pop("alone") == (0.25, 0.5)
    forward = np.linalg.solve(np.eye(n) - damping * steps.T, (1 - damping) * trust)
    backward = np.linalg.solve(np.eye(n) - damping * steps, (1 - damping) * distrust)
    assert np.allclose([found[str(i)] for i in range(n)], np.stack([forward, backward], axis=1), atol=1e-4)


def test_empty_table_and_clashing_columns(spark):
    pages = _pages(spark, [("http://a.com/", None)])
    assert url_filters.judge_pages(pages.limit(0), RULES).collect() == []
    extra = pages.selectExpr("*", "'x' as host", "'y' as path", "'z' as rule", "1 as ruled", "2 as by_host")
    assert _verdicts(url_filters.judge_pages(extra, {})) == {0: ("a.com", "/", None, "allow")}

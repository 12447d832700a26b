from __future__ import annotations

from itertools import product

from civicpulse.llm.url_filters import judge_urls

#: Made-up URLs and rules.
URLS = [
    None, "", "no scheme", "://", "http://", "http://ORG", "http://org/", "https://a.b.example.org/es/1?x=/de/#y", "http://example.org/en/12", "http://notexample.org/en/12",
    "http://x.com/fr/", "http://x.com/fr", "http://x.com?/fr/", "http://x.com#/fr/", "http://com/de/://org/", "ftp://user@a.com:80/de/", "http://a..com/de/\nline", "http://.org/",
    "http://example.org/é/" + "long/" * 500, "http://a.é.example/über",
] + [f"http://{host}{path}" for host, path in product(["a.b", "b", "c.b", "a.b.c"], ["", "/", "/x", "/xy", "/xyz/", "/é"])]
RULES = [
    ("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("b", "/xy", "block"),
    ("a.b", None, "allow"), ("a.b", "/", "block"), ("b", "", "block"), ("é.example", "/ü", "block"), ("b", "x", "allow"), ("", "/", "block"), (None, "/", "block"), ("c", "/", None),
]


def expected(url: str | None) -> tuple[str, str, str | None, str]:
    _, found, rest = (url or "").partition("://")
    rest = rest.split("#")[0].split("?")[0] if found else ""
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    best = None
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), "/" if rule_path is None else rule_path
        if rule_host and verdict and (not rule_path or rule_path[0] == "/") and f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
            key = (len(rule_host + rule_path), len(rule_host), verdict == "block")
            best = max(best or (key,), (key, rule_host + rule_path, verdict))
    return (host, path, *(best[1:] if best else (None, "allow")))


def test_urls_get_the_verdict_of_the_longest_rule_that_fits(spark):
    rows = [(i, url, "old") for i, url in enumerate(URLS)] + [(1, "http://org/", "old")] * 2 + [(None, "http://com/fr/a", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, url, *expected(url)) for i, url, _ in rows), key=str)
    # large rule lists meet the expressions in a shuffle
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, judge_urls(pages, rules).collect()), key=str) == sorted(map(tuple, got.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_tables_of_pages_and_rules(spark):
    pages, rules = spark.createDataFrame([(1, "http://org/")], "page_id int, url string"), spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), default="block").collect()] == [(1, "http://org/", "org", "/", None, "block")]

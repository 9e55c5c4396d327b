"""Tests for URL rules, canonicalization and the blocklist, using synthetic URLs."""

import pytest
from pyspark.sql.functions import col, count_if

from tests.llm.corpus import with_conflicting_columns
from wickwork.llm.urls import BlockedBloomFilter, Rule, canonical_url, classify_urls

RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "com", "/de/"),
]
CANONICAL_URL_CASES = {
    "HTTPS://me@WWW.Example.NET.:443/a//./b/?z=1&utm_source=x&a=2#top": "example.net/a/b?a=2&z=1",
    "http://m.example.net/index.html?ref=x": "example.net",
    "example.net:8080/Case?referee=1": "example.net:8080/Case?referee=1",
    " http://www.net/ ": "www.net",
    "http://example.net/a/b/.././/../../c/..d/e/%2E%2e": "example.net/c/..d",
    "http://%45xample.net/%7Ejo/a%2fb%c3%a9%2541?%75tm_id=1&q=%41": (
        "example.net/~jo/a%2Fb%C3%A9%2541?q=A"
    ),
    "http://example.net/100%/%zz%4": "example.net/100%/%zz%4",
    " ": None,
    None: None,
}


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_canonicalizes_urls(spark):
    result_df = pages(spark, CANONICAL_URL_CASES).select(
        "url", canonical_url(col("url"))
    )
    assert dict(result_df.collect()) == CANONICAL_URL_CASES


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "p" * 100_000
    expected = {
        "http://A.Example.ORG/es/1?q=/x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org/ES/listed": ("example.org", "/ES/listed", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/#a": ("example.com:80", "/de/", None, "allow"),
        "x://com/de/y://org/": ("com", "/de/y://org/", "com/de/", "block"),
        "https://www.É.example/listed/": ("www.É.example", "/listed/", None, "block"),
        f"http://example.net{long_path}": ("example.net", long_path, None, "block"),
        f"http://example.net{long_path}q": (
            "example.net",
            long_path + "q",
            None,
            "allow",
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "example.org/ES/listed",
        "http://é.example/listed",
        f"example.net{long_path}",
    ]
    blocklist += ["", None]
    rows = classify_urls(
        pages(spark, expected), pages(spark, blocklist * 2), RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_join_removes_bloom_filter_false_positives(spark, max_filter_bytes):
    urls = [f"http://example.net/{min(i, 2001)}" for i in range(3000)]
    classified_df = classify_urls(
        pages(spark, urls), pages(spark, urls[::3]), (), max_filter_bytes
    )
    expected = [(i, min(i, 2001) % 3 == 0) for i in range(3000)]
    assert sorted(classified_df.select("page_id", "listed").collect()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    names_df = spark.range(40_000).select("id", col("id").cast("string").alias("name"))
    probed_df = BlockedBloomFilter(
        names_df.filter("id < 20000"), "name", 2**20
    ).probe(names_df, "name")
    hits = dict(
        probed_df.groupBy(col("id") < 20_000).agg(count_if("possible")).collect()
    )
    assert hits[True] == 20_000 and hits[False] < 100


def test_handles_duplicate_rows_tied_rules_empty_inputs_and_conflicting_columns(spark):
    rows = [(1, "http://example.net/a")] * 2 + [(None, "http://example.org/a")]
    df = spark.createDataFrame(rows, "page_id long, url string")
    conflicting_df = with_conflicting_columns(
        df, ["host", "verdict", "listed", "page", "pages", "possible"]
    )
    tied_rules = [Rule("allow", "org"), Rule("block", "org")]
    actual = classify_urls(conflicting_df, conflicting_df, tied_rules).collect()
    assert [(row.verdict, row.listed, row.pages) for row in actual] == [
        ("block", True, "mine")
    ] * 3
    assert [row.verdict for row in classify_urls(df, df.limit(0)).collect()] == [
        "allow"
    ] * 3
    assert classify_urls(df.limit(0), df).collect() == []

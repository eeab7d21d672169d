from __future__ import annotations

import re

from pyspark.sql import functions as F

from lanewise.llm import url_filters
from lanewise.llm.url_filters import (
    ALLOW,
    BLOCK,
    SiteRule,
    UrlBlocklist,
    canonical_url,
    classify_urls,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    get_executed_plan,
    with_clashing_columns,
)

RULES = [SiteRule(BLOCK, "net"), SiteRule(ALLOW, "example.net", "/en/")]
BLOCKLIST_URLS = [
    "http://example.com/bad?b=2&a=1",
    "https://example.net/en/bad",
    None,
    "no url",
] * 2

# Maps each URL to its expected (host, path, rule, verdict).
EXPECTED = {
    None: ("", "", None, ALLOW),
    "example.net/": ("", "", None, ALLOW),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://A.Example.NET/de?x=/en/": ("a.example.net", "/de", "net/", BLOCK),
    "http://example.net/en/bad#top": (
        "example.net",
        "/en/bad",
        "example.net/en/",
        ALLOW,
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "http://Étherne\nt/a://b": ("Étherne\nt", "/a://b", None, ALLOW),
    "https://WWW.example.com:443/bad/?a=1&utm_source=x&b=2#c": (
        "www.example.com:443",
        "/bad/",
        None,
        BLOCK,
    ),
    "http://example.com/bad?a=1": ("example.com", "/bad", None, ALLOW),
    "http://example.com"
    + "/" * 100_000
    + "x": ("example.com", "/" * 100_000 + "x", None, ALLOW),
}


def urls(spark, values):
    return spark.createDataFrame([(value,) for value in values], "url string")


def make_numbered_urls(spark, count):
    return spark.range(count).select(
        F.format_string("http://example.org/%d", "id").alias("url")
    )


def test_site_rules_take_precedence_over_blocklist(spark):
    pages = with_clashing_columns(urls(spark, [*EXPECTED, *EXPECTED])).withColumn(
        "host", F.lit(1)
    )
    classified = classify_urls(
        pages, UrlBlocklist.build(urls(spark, BLOCKLIST_URLS)), RULES
    )
    rows = classified.collect()
    assert len(rows) == 2 * len(EXPECTED) and {
        row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES
    } == {"own"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED
    assert not re.search("Python|Arrow", get_executed_plan(classified))


def test_bloom_filter_matches_all_blocklisted_urls_with_few_false_positives(spark):
    screened = UrlBlocklist.build(make_numbered_urls(spark, 5000)).screen(
        make_numbered_urls(spark, 55_000), canonical_url(F.col("url")), "hit"
    )
    assert 5000 <= screened.where("hit").count() < 5000 + 150


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(url_filters, "MAX_BROADCAST_BLOCKS", 0)
    saturated_blocklist = UrlBlocklist.build(
        make_numbered_urls(spark, 1000), bits_per_url=2
    )
    pages = make_numbered_urls(spark, 3000)
    assert (
        saturated_blocklist.screen(pages, canonical_url(F.col("url")), "hit")
        .where("hit")
        .count()
        > 2000
    )
    assert dict(
        classify_urls(pages, saturated_blocklist).groupBy("verdict").count().collect()
    ) == {BLOCK: 1000, ALLOW: 2000}


def test_handles_empty_blocklist_and_empty_input(spark):
    empty_blocklist = UrlBlocklist.build(urls(spark, []))
    assert classify_urls(urls(spark, []), empty_blocklist, RULES).collect() == []
    assert (
        classify_urls(make_numbered_urls(spark, 1), empty_blocklist, RULES)
        .first()
        .verdict
        == ALLOW
    )

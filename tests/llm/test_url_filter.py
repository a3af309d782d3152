"""Test URL canonicalisation and filtering. All URLs are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from salesloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    canonicalise_url,
    classify_urls,
)
from tests.llm.corpora import table

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
    UrlRule(BLOCK, "ab.org"),
]


def _make_urls(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "https://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            True,
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", False, BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", False, BLOCK),
        "http://example.net": ("example.net", "", None, False, ALLOW),
        "http://example.net:81/": ("example.net:81", "/", None, False, ALLOW),
        "http://ab.org/fr/": ("ab.org", "/fr/", "ab.org/", False, BLOCK),
        "http://www.spam.test/offer/?utm_source=a": (
            "www.spam.test",
            "/offer/",
            None,
            True,
            BLOCK,
        ),
        "http://spam.test/Offer": ("spam.test", "/Offer", None, False, ALLOW),
        "x://É.test?to=http://b.net/": ("É.test", "", None, False, ALLOW),
        "x://a.test/\n"
        + "p" * 100_000: ("a.test", "/\n" + "p" * 100_000, None, False, ALLOW),
        "spam.test/offer": ("", "", None, False, ALLOW),
        "": ("", "", None, False, ALLOW),
        None: ("", "", None, False, ALLOW),
    }
    blocklist = ["https://spam.test/offer"] * 2 + [
        "http://a.example.net/en/1?x=/y",
        "spam.test/offer",
        "",
        None,
    ]
    pages_df = _make_urls(spark, [*expected] * 2).withColumns(
        {"host": F.lit(1), "a.b": F.lit(2)}
    )
    classified_rows = classify_urls(
        pages_df, _make_urls(spark, blocklist), RULES
    ).collect()
    assert len(classified_rows) == 2 * len(expected) and {
        row["a.b"] for row in classified_rows
    } == {2}
    assert {
        row.url: (row.host, row.path, row.rule, row.listed, row.verdict)
        for row in classified_rows
    } == expected


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://a.test/x/y?b=2&a=1",
        "HTTPS://me:pw@WWW.A.test.:443//x//y/?a=1&gclid=7&b=2&#top",
    ]
    distinct_urls = [
        "http://a.test:8080/x/y?a=1&b=2",
        "http://a.test/x/y?a=1",
        "http://b.a.test/x/y?a=1&b=2",
    ]
    canonical_urls = [
        row[0]
        for row in _make_urls(spark, equivalent_urls + distinct_urls)
        .select(canonicalise_url(F.col("url")))
        .collect()
    ]
    assert canonical_urls[0] == canonical_urls[1] and len(set(canonical_urls)) == 4


def test_normalises_percent_encoding_and_dot_segments_without_collisions(spark):
    variant_groups = [
        ["/~a/é", "/%7Ea/%c3%a9", "/b/../~a/./é", "/../~a/b/%2E%2E/é"],
        ["/a/b", "/a/b/c/d/../.."],
        ["/a%2Fb", "/%61%2Fb"],
        ["/a%252Fb"],
        ["/a+b", "/%61+b"],
        ["/a b", "/a%20b"],
        ["/?a=1&b=2", "?b=%32&%61=1&%75tm_id=3"],
        ["/?a=1%26b=2"],
        ["/%E8"],
        ["/%E9"],
        ["/100%", "/./100%"],
        ["/..."],
    ]
    urls_df = _make_urls(
        spark,
        [f"http://a.test{variant}" for group in variant_groups for variant in group],
    )
    canonical_by_url = dict(
        urls_df.select("url", canonicalise_url(F.col("url"))).collect()
    )
    canonical_groups = [
        {canonical_by_url[f"http://a.test{variant}"] for variant in group}
        for group in variant_groups
    ]
    assert list(map(len, canonical_groups)) == [1] * len(variant_groups) and len(
        set.union(*canonical_groups)
    ) == len(variant_groups)


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_exact_join_removes_bloom_filter_false_positives(spark, max_filter_bytes):
    pages_df = spark.range(6000).withColumn(
        "url", F.format_string("http://a.test/%d", F.least("id", F.lit(4002)))
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("id % 3 = 0"), max_filter_bytes=max_filter_bytes
    )
    blocked_ids = sorted(
        row.id for row in classified_df.where(F.col("verdict") == BLOCK).collect()
    )
    assert blocked_ids == [i for i in range(6000) if i % 3 == 0 or i > 4002]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(40_000).withColumn("value", F.col("id").cast("string"))
    probed_df = BlockedBloomFilter(
        values_df.where("id < 4000"), "value", blocks=125
    ).probe(values_df, "value", "passes")
    assert probed_df.where("passes AND id < 4000").count() == 4000
    assert probed_df.where("passes AND id >= 4000").count() < 0.005 * 36_000


def test_empty_tables(spark):
    urls_df = _make_urls(spark, ["http://a.test/"])
    empty_df = _make_urls(spark, [])
    assert classify_urls(urls_df, empty_df).first().verdict == ALLOW
    assert classify_urls(empty_df, urls_df, RULES).collect() == []

"""Tests for URL rules, canonicalization and blocklist matching."""

import pytest
from pyspark.sql.functions import col

from tests.llm.support import create_documents_df, runs_python
from tests.support import create_df, get_physical_plan, rows
from wardlog.llm.queries import URL_RULES
from wardlog.llm.url_filter import Rule, canonicalize_url, classify_urls

PAGES_SCHEMA = "page_id BIGINT, url STRING"


def create_blocklist_df(spark, *urls):
    return create_df(spark, "url STRING", [(url,) for url in urls])


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        ("ftp://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://É.org/fr/a://b.net/\n", "É.org", "/fr/a://b.net/\n", "org/fr/", "allow"),
        (
            "https://www.bad.example/page/?utm_source=x",
            "www.bad.example",
            "/page/",
            None,
            "block",
        ),
        ("https://bad.example/page?id=2", "bad.example", "/page", None, "allow"),
        (
            "http://long.example/" + "a/" * 200_000,
            "long.example",
            "/" + "a/" * 200_000,
            None,
            "allow",
        ),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_documents_df(spark, [url for url, *_ in cases], PAGES_SCHEMA)
    blocklist_df = create_blocklist_df(
        spark,
        "http://bad.example/page",
        "http://BAD.example/page#x",
        cases[0][0],
        "",
        None,
    )

    classified_df = classify_urls(pages_df, blocklist_df, URL_RULES)

    expected = [
        (page_id, *expected_fields)
        for page_id, (_, *expected_fields) in enumerate(cases)
    ]
    assert rows(classified_df, "page_id", "host", "path", "rule", "verdict") == expected
    assert not runs_python(classified_df)


def test_url_variants_share_canonical_url(spark):
    variants_df = create_blocklist_df(
        spark,
        "http://site.example/a/b?p=1&q=2",
        "HTTPS://user:pw@WWW.Site.Example.:443/a//b/?q=2&utm_medium=mail&p=1#top",
        "http://site.example:80/a/b/index.html?p=1&&q=2&fbclid=1",
    )
    assert rows(variants_df.select(canonicalize_url(col("url"))).distinct()) == [
        ("site.example/a/b?p=1&q=2",)
    ]


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, no_broadcast
):
    urls = [f"http://site.example/{page_id}" for page_id in range(2000)]
    pages_df = create_documents_df(
        spark, [*enumerate(urls), (0, urls[0]), (None, urls[1])], PAGES_SCHEMA
    )

    classified_df = classify_urls(
        pages_df, create_blocklist_df(spark, *urls[::2]), max_filter_bytes=64
    )

    assert rows(classified_df.where("verdict = 'block'"), "page_id") == [
        (0,),
        *((n,) for n in range(0, 2000, 2)),
    ]
    assert classified_df.count() == 2002
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)


def test_handles_empty_pages_or_empty_blocklist(spark):
    url = "http://a.example/"
    assert (
        rows(
            classify_urls(
                create_documents_df(spark, [], PAGES_SCHEMA),
                create_blocklist_df(spark, url),
            )
        )
        == []
    )
    assert rows(
        classify_urls(
            create_documents_df(spark, [url], PAGES_SCHEMA), create_blocklist_df(spark)
        ),
        "verdict",
    ) == [("allow",)]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        Rule("deny", "net")

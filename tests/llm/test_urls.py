"""Tests for URL rules and the blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.urls import (
    ALLOW,
    BLOCK,
    BlockList,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "a.org"),
    UrlRule(BLOCK, "org", "/xy"),
]


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        make_df(spark, list(enumerate(urls)), "page_id bigint, url string")
    )


def make_numbered_urls_df(spark, start: int, end: int):
    return spark.range(start, end).select(
        "id", F.format_string("http://example.com/%d", "id").alias("url")
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "p" * 500_000
    cases = [
        (
            "http://M.Example.NET/en/1?q#f",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://a.org/xy", "a.org", "/xy", "org/xy", BLOCK),
        ("x?u=ftp://É.example.com#://net/", "É.example.com", "", None, ALLOW),
        (
            "https://www.example.com/bad/?utm_source=x",
            "www.example.com",
            "/bad/",
            None,
            BLOCK,
        ),
        (
            "https://www.example.com/bad/?utm_source=x",
            "www.example.com",
            "/bad/",
            None,
            BLOCK,
        ),
        ("https://example.com/bad?page=2", "example.com", "/bad", None, ALLOW),
        (f"http://example.com{long_path}", "example.com", long_path, None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist = BlockList(
        make_pages_df(
            spark,
            ["http://example.com/bad"] * 2 + [cases[0][0], None, "", "example.net/"],
        )
    )
    pages_df = make_pages_df(spark, [case[0] for case in cases]).withColumn(
        "verdict", F.lit(0)
    )
    classified_df = classify_urls(pages_df, blocklist, RULES)
    columns = (
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        *CONFLICTING_COLUMNS,
    )
    assert collect_tuples(classified_df, *columns) == [
        (n, *case, *CONFLICTING_COLUMNS) for n, case in enumerate(cases)
    ]


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://example.com/a+b?x=1&y=2",
        "HTTPS://user@WWW.Example.com.:443/%61+b/?y=2&&gclid=5&x=1#top",
    ]
    canonical_df = make_pages_df(
        spark, [*equivalent_urls, "http://example.com:8080/%zz"]
    ).select("page_id", canonical_url(F.col("url")))
    assert [url for _, url in collect_tuples(canonical_df)] == [
        "example.com/a+b?x=1&y=2"
    ] * 2 + ["example.com:8080/%zz"]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = make_numbered_urls_df(spark, 0, 22_000).select(
        "id", canonical_url(F.col("url")).alias("canonical_url")
    )
    flagged_df = BlockList(make_numbered_urls_df(spark, 0, 2000)).with_possible_hits(
        urls_df
    )
    candidate_ids = [n for (n,) in collect_tuples(flagged_df.filter("possible"), "id")]
    assert candidate_ids[:2000] == list(range(2000)) and len(candidate_ids) < 2100


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(spark):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, 1990, 2500),
        BlockList(make_numbered_urls_df(spark, 0, 2000), max_blocks=1),
    )
    assert collect_tuples(classified_df.filter(F.col("verdict") == BLOCK), "id") == [
        (n,) for n in range(1990, 2000)
    ]


def test_handles_empty_input_and_empty_blocklist(spark):
    empty_blocklist = BlockList(make_pages_df(spark, []))
    assert (
        collect_tuples(classify_urls(make_pages_df(spark, []), empty_blocklist, RULES))
        == []
    )
    assert collect_tuples(
        classify_urls(make_pages_df(spark, ["http://example.com/"]), empty_blocklist),
        "verdict",
    ) == [(ALLOW,)]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("deny", "net")

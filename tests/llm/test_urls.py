"""Tests for URL filtering. All URLs and pages are synthetic."""

import random
import re
from urllib.parse import urljoin

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, make_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_components import reference_components
from wordmill.llm.queries import URL_RULES, url_filter
from wordmill.llm.urls import Rule, filter_urls, resolve_url, rule_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def canonical(target: str) -> str:
    return f'<html><head><LINK href="{target}" rel=canonical></head>'


def reference_url_verdict(url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
        "http://planet/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/x?q#f",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "x://É.org/fr/\n",
    ]
    urls += [
        "http://a.com/?to=http://example.com/de/",
        "http://example.com:80/de/",
        f"x://{'a.' * 50_000}net/",
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)] + [
        (4, urls[4], ""),
        (None, urls[8], "<link " * 50_000),
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(make_dataframe(spark, rows, PAGES_SCHEMA)),
        rule_table(spark, URL_RULES),
    )
    assert_rows_equal(
        verdicts_df,
        [(page_id, *reference_url_verdict(url), None) for page_id, url, _ in rows],
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    pages = [
        (1, "http://mirror.test/a", canonical("http://Spam.test/x#top")),
        (
            2,
            "http://mirror.test/deep/b",
            "<meta content='0; URL=../a' http-equiv='Refresh'>",
        ),
        (3, "http://short.test/3", None),
        (
            4,
            "http://clean.test/",
            f"<!-- {canonical('http://spam.test/x')} --><link rel=icon href=//spam.test/x>",
        ),
        (5, "http://spam.test/good/", canonical("/y")),
        (6, "http://spam.test/y", None),
        (7, "http://other.test/", canonical("//spam.test/y")),
    ]
    redirect_rows = [
        ("http://short.test/3", "http://hop.test/"),
        ("http://hop.test/", "http://mirror.test/deep/b"),
        (None, "x"),
    ]
    rules = [
        Rule("block", "SPAM.test"),
        Rule("allow", "spam.test", "/good/"),
        Rule("block", "spam.test", "/good/"),
    ]
    redirects_df = make_dataframe(spark, redirect_rows, "source string, target string")
    verdicts_df = filter_urls(
        make_dataframe(spark, pages, PAGES_SCHEMA),
        rule_table(spark, [*rules, Rule("block", None)]),
        redirects_df,
    )
    assert_rows_equal(
        verdicts_df.drop("host", "path"),
        [
            *((page_id, None, "block", "spam.test") for page_id in (1, 2, 3)),
            (4, None, "allow", None),
            (5, "spam.test/good/", "allow", None),
            (6, "spam.test", "block", None),
            (7, None, "allow", "spam.test/good/"),
        ],
    )


def test_resolve_url_matches_urljoin(spark):
    references = "g ./g g/ /g //g ?y g?y#s . .. ../ ../g ../../../g /./g g/../h .g https://b.test/".split()
    rows = [
        (base, reference)
        for base in ("http://a.test/b/c/d?q", "http://a.test")
        for reference in references
    ]
    pairs_df = make_dataframe(spark, rows, "base string, reference string")
    resolved_df = pairs_df.withColumn("url", resolve_url(col("base"), col("reference")))
    assert_rows_equal(resolved_df, [(*row, urljoin(*row)) for row in rows])


def test_accepts_empty_tables_and_rejects_invalid_verdict(spark):
    assert filter_urls(
        make_dataframe(spark, [], PAGES_SCHEMA), rule_table(spark, [])
    ).isEmpty()
    with pytest.raises(PySparkException, match="allow or block"):
        filter_urls(
            make_dataframe(spark, [], PAGES_SCHEMA),
            rule_table(spark, [Rule("deny", "a.test")]),
        )


def test_url_filter_query_resolves_alias_chains_as_connected_components(
    spark, tmp_path
):
    rng = random.Random(0)
    sites = rng.choices(
        ["a.net", "example.net/en", "example.com/de", "b.org/fr", "c.test"],
        [2, 1, 1, 1, 12],
        k=300,
    )
    urls = [f"http://{site}/{n}" for n, site in enumerate(sites)]
    links = {url: rng.choice(urls) for url in urls[:250] if rng.random() < 0.8}
    tag_builders = [canonical, '<meta http-equiv="refresh" content="0; url={}">'.format]
    pages = [
        (n, url, rng.choice(tag_builders)(links[url]) if url in links else "")
        for n, url in enumerate(urls[:250])
    ]
    make_dataframe(spark, pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    components = reference_components(urls, links.items())
    expected = []
    for page_id, url, _ in pages:
        alias_verdicts = [
            reference_url_verdict(alias)[2:]
            for alias in urls
            if components[alias] == components[url]
        ]
        verdicts, (rule, page_verdict) = {
            verdict for rule, verdict in alias_verdicts if rule
        }, reference_url_verdict(url)[2:]
        expected.append(
            (
                page_id,
                rule,
                page_verdict if rule else "block" if verdicts == {"block"} else "allow",
                len(verdicts),
            )
        )
    assert {(None, "block", 1), (None, "allow", 2)} <= {row[1:] for row in expected}
    assert_rows_equal(
        url_filter(spark, str(tmp_path)).select("page_id", "rule", "verdict"),
        [row[:3] for row in expected],
    )


def test_url_filter_query_matches_reference(spark, data_root):
    pages = (
        spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    verdicts_df = url_filter(spark, f"{data_root}/sf0.01").drop("alias_rule")
    assert_rows_equal(
        verdicts_df, [(page_id, *reference_url_verdict(url)) for page_id, url in pages]
    )

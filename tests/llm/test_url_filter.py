"""Test URL rule matching and block propagation to aliases. All sites are fictional."""

import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, table
from tickerloom.llm import queries, urls
from tickerloom.llm.url_filter import classify_pages, build_rule_table


def create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def canonical_link_html(href):
    return f'<html><head><link rel="canonical" href="{href}"></head></html>'


@pytest.fixture
def rules(spark):
    return build_rule_table(
        spark, block=queries.BLOCKED_URLS, allow=queries.ALLOWED_URLS
    )


def test_longest_matching_rule_takes_precedence(spark, rules):
    expected = {
        "s://A.Example.NET/en/1?x=/de/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://example.com/de/://org/": (
            "example.com",
            "/de/://org/",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 5000}net/": (f"{'a.' * 5000}net", "/", "net/", "block"),
    }
    rows = [(page_id, url, None) for url in expected for page_id in (1, 1, None)]
    classified_df = classify_pages(create_pages_df(spark, rows), rules).drop(
        "alias_class", "blocked_alias"
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *expected[url]) for page_id, url, _ in rows
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, rules):
    meta_refresh = "<META content='0; URL=//two.example/b' HTTP-EQUIV=Refresh>"
    rows = [
        (1, "https://one.example/a", " " * 1_000_000 + meta_refresh),
        (
            2,
            "http://two.example/b?utm_source=x#top",
            canonical_link_html("https://unseen.net/c"),
        ),
        (3, "https://www.one.example:443/a", ""),
        (4, "https://example.org/fr/a", canonical_link_html("https://one.example/a")),
        (5, "https://short.example/x", None),
        (6, "https://example.com/de/x", canonical_link_html("../en/x")),
        (7, "https://example.com/en/x", None),
        (
            8,
            "https://two.example/b?page=2",
            f"<!-- {canonical_link_html('http://unseen.net/c')} -->",
        ),
        (9, "https://fine.example/", canonical_link_html("https://example.net/en/")),
        (10, None, canonical_link_html("https://unseen.net/c")),
    ]
    redirect_rows = [
        ("http://short.example/x", "http://hop.example/"),
        (None, "http://example.net/"),
    ]
    redirect_rows += [("http://hop.example/index.html", "http://one.example/a")]
    redirect_rows += [("http://fine.example/", None)]
    redirects_df = table(
        spark, redirect_rows, source_url=pa.string(), target_url=pa.string()
    )

    classified_rows = classify_pages(
        create_pages_df(spark, rows), rules, redirects_df
    ).collect()

    pages_by_id = {row.page_id: row for row in classified_rows}
    assert {
        page_id: row.blocked_alias
        for page_id, row in pages_by_id.items()
        if row.verdict == "block"
    } == {
        **dict.fromkeys([1, 2, 3, 5], "unseen.net/c"),
        6: None,
        7: "example.com/de/x",
    }
    assert len(classified_rows) == len(rows)
    assert pages_by_id[4].alias_class == pages_by_id[1].alias_class


def test_allow_overrides_equal_block_and_invalid_rules_are_ignored(spark):
    rule_rows = [
        ("a.example", "/", verdict) for verdict in ("block", "allow", "block", None)
    ]
    rule_rows += [
        (None, "/", "block"),
        ("a.example", None, "block"),
        ("B.Example", "", "block"),
    ]
    rules_df = table(
        spark, rule_rows, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    rows = [(1, "http://a.example/", None), (2, "http://b.example", None)]
    classified_df = classify_pages(create_pages_df(spark, rows), rules_df).select(
        "page_id", "verdict"
    )
    assert to_multiset(classified_df) == to_multiset([(1, "allow"), (2, "block")])


def test_link_resolution_matches_browser_behavior(spark):
    expected = {
        canonical_link_html("HTTP://Other.Example/p?a=1&amp;utm_id=m&amp;b=2"): [
            "other.example/p?a=1&b=2"
        ],
        canonical_link_html("/root"): ["site.example/root"],
        canonical_link_html("beside"): ["site.example/a/b/beside"],
        canonical_link_html("./../up"): ["site.example/a/up"],
        canonical_link_html("../../../../top"): ["site.example/top"],
        canonical_link_html("?q=1"): ["site.example/a/b/page?q=1"],
        "<link\nhref=/bare rel=canonical>": ["site.example/bare"],
        canonical_link_html("#part")
        + canonical_link_html("")
        + canonical_link_html("mailto:x@site.example"): [],
        '<link rel="stylesheet" href="/style.css">': [],
        f"<script>var tag = '{canonical_link_html('/quoted')}';</script>": [],
    }
    pages_df = create_pages_df(
        spark, [(1, "https://site.example/a/b/page?old", html) for html in expected]
    )
    assert (
        dict(
            pages_df.selectExpr(
                "html", urls.extract_declared_targets("html", "url")
            ).collect()
        )
        == expected
    )

"""Tests for URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest

from skyledger.llm.settings import SITE_RULES
from skyledger.llm.url_filter import SiteRule, TermBlocklist, classify_urls
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})

URL_RULE_CASES = {
    "http://a.com/x": ("a.com", "/x", "com/", "allow"),
    "http://xxx.com/porn": ("xxx.com", "/porn", "com/", "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "HTTP://M.Example.COM/en/1?q=/#f": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://x.www.example.com/en/2": (
        "x.www.example.com",
        "/en/2",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://É.net?/fr/": ("É.net", "", None, "allow"),
    "a?b://c.net/fr/x://d\n#": ("c.net", "/fr/x://d\n", "net/fr/", "block"),
    "http://free-bets.example.org/": ("free-bets.example.org", "/", None, "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_falls_back_to_term_blocklist(spark):
    classified_df = classify_urls(
        make_df(spark, enumerate(URL_RULE_CASES), PAGE_SCHEMA), SITE_RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(URL_RULE_CASES.values())


@pytest.mark.parametrize(
    ("url", "strict_hits", "soft_hits", "rejected"),
    [
        ("http://a.org/XXX", 1, 0, True),
        ("http://a.org/%70orn4u/porn", 2, 0, True),
        ("http://sussex.org/specialist/alphabet", 0, 0, False),
        ("http://casino.org/casino/casino", 0, 1, False),
        ("http://casino777.org/win", 0, 2, True),
        ("http://a.org/buy-cheap", 0, 2, False),
        ("http://a.org/ésex-betö", 0, 0, False),
        ("http://a.org/" + "a/" * 200_000 + "warez", 1, 0, True),
    ],
    ids=lambda value: str(value)[:40],
)
def test_terms_match_only_at_word_boundaries(url, strict_hits, soft_hits, rejected):
    (hits,) = TermBlocklist().matcher()(pa.array([url])).to_pylist()
    assert (hits["strict_hits"], hits["soft_hits"], hits["terms_reject"]) == (
        strict_hits,
        soft_hits,
        rejected,
    )


def test_blocks_on_tied_rules_and_classifies_edge_case_rows(spark):
    rules = [SiteRule("allow", "a.org"), SiteRule("block", "a.org")]
    pages_df = with_clashing_columns(
        make_df(spark, [(None, "x://a.org/")] * 2 + [(1, None)], PAGE_SCHEMA)
    )
    classified_df = classify_urls(pages_df, rules, TermBlocklist(strict=(), soft={}))
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (None, "block"),
        (None, "block"),
        (1, "allow"),
    ]
    assert_clashing_columns_preserved(classified_df, "rule", "host")
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA)).isEmpty()

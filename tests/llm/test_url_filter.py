"""Tests for rule-based URL filtering. All URLs defined here are synthetic."""

import re

import pytest

from tests.llm.brute_force import ASCII_LOWER
from tests.llm.support import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import to_records, to_sorted_tuples
from tillsight import runtime
from tillsight.llm import plans
from tillsight.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_HOST_WORDS,
    Rule,
    index_rules,
    classify_urls,
    create_rules_df,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://example.org/en/12",
    "http://example.org:80/es/",
    "http://notexample.org/es/",
    "http://xorg/",
    "http://a.com?x=.com/de/",
    "http://a.net/x.com/de/",
    "http://a.net/?u=http://b.com/de/",
    "http://É.com/de/\n" + "x" * 100_000,
    "http://casino.com/fr/",
    "http://big-casino.com/it/",
]


def expected_site_verdict(url: str | None) -> tuple:
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.translate(ASCII_LOWER)
    matching_rules = [
        rule
        for rule in plans.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if rule := max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    ):
        return host, path, rule.host + rule.path, rule.action
    return (
        host,
        path,
        None,
        (
            BLOCK
            if set(re.findall("[a-z0-9]+", host)) & set(BLOCKED_HOST_WORDS)
            else ALLOW
        ),
    )


def verdicts(table) -> dict:
    return {page_id: tuple(rest[:4]) for page_id, *rest in to_sorted_tuples(table)}


def test_url_verdicts_on_provided_dataset(result_of, delivered_rows):
    expected = {
        page_id: expected_site_verdict(url)
        for page_id, url in delivered_rows("pages", "page_id", "url")
    }
    assert verdicts(result_of(plans.url_verdicts)) == expected


def test_handles_edge_case_and_duplicate_urls(spark, tmp_path):
    pages = list(enumerate(EDGE_CASE_URLS * 2))
    frame(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert verdicts(plans.url_verdicts(spark, str(tmp_path))) == {
        page_id: expected_site_verdict(url) for page_id, url in pages
    }


def test_wildcards_separators_anchors_and_precedence_with_broadcast_disabled(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    rules = [
        Rule(BLOCK, "*^ads^*"),
        Rule(BLOCK, "*", "*.exe|"),
        Rule(BLOCK, "cdn*.test", "/a+b(1)"),
        Rule(BLOCK, None, "*rack*", None),
        Rule(BLOCK, "*", "*?*^ref=spam"),
        Rule(ALLOW, "Good.test", priority=1),
        *[Rule(action, "tie.test") for action in (ALLOW, BLOCK, ALLOW)],
    ]
    expected = {
        "http://x.ads-net.test/": "*^ads^*",
        "http://roads.test/ads": None,
        "http://a.test/setup.exe?v=2": "**.exe|",
        "http://a.test/setup.exe.html": None,
        "http://a.test/setup-exe": None,
        "http://cdn7.test/a+b(1)c": "cdn*.test/a+b(1)",
        "http://cdn7.other/x.test/a+b(1)": None,
        "http://a.test/tracking": "**rack*",
        "http://a.test/p?x=1&ref=spammer": "**?*^ref=spam",
        "http://a.test/p#?ref=spam": None,
        "http://ads.good.test/setup.exe": "good.test",
        "http://tie.test": "tie.test",
    }
    pages = with_conflicting_columns(
        frame(strained_spark, [(url,) for url in expected], "url string"), "verdict"
    )
    actual = to_records(
        classify_urls(pages, create_rules_df(strained_spark, rules), default="review")
    )
    assert {
        row["url"]: row["rule"] for row in actual
    } == expected and preserves_conflicting_columns(actual)
    assert all(
        row["verdict"] == {None: "review", "good.test": ALLOW}.get(row["rule"], BLOCK)
        for row in actual
    )


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    tokens = frame(spark, [("com",)] * 5 + [("shop",)] * 3 + [("de",)], "token string")
    rules = [
        Rule(BLOCK, "shop.com", "/de/"),
        Rule(BLOCK, "shop.com", "/de"),
        Rule(BLOCK, "*shop.com"),
        Rule(BLOCK, "a*"),
    ]
    index = index_rules(
        create_rules_df(spark, rules), tokens, runtime.materialize
    ).select("rule", "token")
    assert dict(to_sorted_tuples(index)) == {
        "shop.com/de/": "de",
        "shop.com/de": "shop",
        "*shop.com": "com",
        "a*": "",
    }


def test_handles_empty_inputs_and_rejects_unknown_action(spark):
    pages = frame(spark, [("http://a.test/",)], "url string")
    assert classify_urls(
        pages.limit(0), create_rules_df(spark, plans.SITE_RULES)
    ).isEmpty()
    assert classify_urls(pages, create_rules_df(spark, [])).first().verdict == ALLOW
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(pages, create_rules_df(spark, [Rule("maybe", "a.test")]))

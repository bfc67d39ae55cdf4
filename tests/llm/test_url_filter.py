import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm.queries import URL_RULES
from pagelift.llm.url_filter import (
    MAX_STATES,
    GlobAutomaton,
    GlobMatcher,
    UrlRule,
    filter_urls,
)
from tests.llm import brute_force
from tests.llm.support import sort_rows, get_physical_plan, collect_sorted_rows

# These URLs are synthetic test data.
URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://org/",
    "https://example.org/",
    "https://WWW.Example.ORG/es/1?x=1#top",
    "https://example.org/ES/",
    "https://notexample.org/es/",
    "https://example.org.evil.com/de/",
    "https://a.example.org/en/15",
    "https://a.example.org/en/25",
    "https://example.org:8080/es/",
    "https://a.net/b.example.org/es/",
    "https://a.net?next=https://example.org/es/",
    "https://a.com#/de/",
    "ftp://ÄB.com/fr/é\n*?",
    "https://a.com/de/" + "x" * 20_000,
    "https://a.com/fr",
]


def test_longest_matching_rule_determines_verdict(spark):
    result_df = filter_urls(
        spark.createDataFrame([(url,) for url in URLS * 2], "url string"),
        URL_RULES,
        fallback=(),
    )
    expected = [(url, *brute_force.match_url_rule(url, URL_RULES)) for url in URLS * 2]
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows((*row[:-1], row[-1] or "allow") for row in expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_fallback_applies_only_when_no_rule_matches(spark):
    urls = [
        "http://big-casino.example.net/a",
        "http://big-casino.example.org/a",
        "http://a.net/casino",
        "x://a/b.exe",
    ]
    result_df = filter_urls(
        spark.createDataFrame(enumerate(urls), "n int, url string"), URL_RULES
    )
    assert collect_sorted_rows(result_df, "n", "rule", "verdict", "fallback_rule") == [
        (0, None, "block", "*casino*"),
        (1, "org/", "allow", None),
        (2, None, "allow", None),
        (3, None, "block", "**.exe$"),
    ]


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [UrlRule("allow", "a.com", "/x"), UrlRule("block", "com", "/xyz")]
    pages_df = spark.createDataFrame(
        [("http://a.com/xyz",), ("http://b.net/",)], "url string"
    )
    result_df = filter_urls(pages_df, rules, fallback=(), default="block")
    assert collect_sorted_rows(result_df, "rule", "verdict") == [
        ("com/xyz", "block"),
        (None, "block"),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abé*?", max_size=12), max_size=40),
    st.lists(st.text("abé#", max_size=8), min_size=1),
)
def test_glob_matching_is_equivalent_to_regex(globs, texts):
    patterns = [glob.replace("*", "[^#]*").replace("?", "[^#]") for glob in globs] + [
        ".*"
    ]
    expected = [
        next(n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(pa.array(texts)).tolist() == expected
    assert (
        GlobMatcher(globs, most_states=20).first_matches(pa.array(texts)).tolist()
        == expected
    )


def test_glob_can_span_multiple_bitset_words():
    automaton = GlobAutomaton(["b", "a" * 150 + "*z"])
    assert automaton.first_matches(
        pa.array(["a" * 149 + "z", "a" * 150 + "z", "a" * 200 + "z"])
    ).tolist() == [2, 1, 1]


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org")


def test_supports_rule_sets_exceeding_automaton_state_limit(spark):
    rules = [UrlRule("block", f"host-{n}.example", "/private/") for n in range(45_000)]
    assert sum(len(rule.name) for rule in rules) > MAX_STATES
    rules += [
        UrlRule("allow", "example", "/"),
        UrlRule("allow", "host-7.example", "/private/but-open/"),
    ]
    urls = [
        f"http://host-{n}.example/private/{path}"
        for n in (7, 44_999, 45_000)
        for path in ("", "but-open/")
    ]
    result_df = filter_urls(
        spark.createDataFrame(zip(urls), "url string").coalesce(1), rules
    )
    assert result_df.select("rule", "verdict").collect() == [
        brute_force.match_url_rule(url, rules)[2:] for url in urls
    ]

"""Test glob matching and URL filter rules. All URLs are synthetic."""

import re
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmatch.llm import plans, plans_sql
from reelmatch.llm.globs import MIN_STATE_WORDS, GlobAutomaton
from reelmatch.llm.url_filter import ALLOW, BLOCK, glob_rule, apply_url_rules, site_rule
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import table

GLOB_TOKEN_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    ".": r"\.",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    r"\*a": r"\*a",
}
GLOBS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TOKEN_TO_REGEX)), max_size=5),
    st.sampled_from(["", "*", "**"]),
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("aé/.*z\n", max_size=7), max_size=20)
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    suffix_to_regex = {"": "", "*": "[^/]*", "**": ".*"}
    regexes = [
        re.compile(
            "".join(map(GLOB_TOKEN_TO_REGEX.get, tokens)) + suffix_to_regex[suffix],
            re.DOTALL,
        )
        for tokens, suffix in globs
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(tokens) + suffix for tokens, suffix in globs])
    for min_state_words in (1, 8, MIN_STATE_WORDS):
        with patch("reelmatch.llm.globs.MIN_STATE_WORDS", min_state_words):
            assert automaton.first_matches(texts).tolist() == expected


def test_matches_suffix_of_very_long_urls():
    automaton = GlobAutomaton([f"{'x' * 60}/", "*.test/**.exe", "*.test/**"])
    long_url = "a.test/" + "ex./" * 250_000
    assert automaton.first_matches(
        [f"{long_url}.exe", *["b"] * 500, long_url]
    ).tolist() == [1, *[-1] * 500, 2]


def test_matches_thousands_of_patterns_across_machine_words():
    automaton = GlobAutomaton(
        [f"*.site{number}.test/{'x' * 70}**" for number in range(2000)]
    )
    texts = [
        f"www.site{number}.test/{'x' * (70 - number % 2)}/a"
        for number in range(0, 2000, 7)
    ]
    assert automaton.first_matches(texts).tolist() == [
        -1 if n % 2 else n for n in range(0, 2000, 7)
    ]


def test_handles_edge_case_urls(spark):
    long_path = "/es/" + "x" * 50_000
    expected = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/", BLOCK),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/", BLOCK),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=/en/", "example.com", "", None, ALLOW),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        ("http://a.test/x.net/es/", "a.test", "/x.net/es/", None, ALLOW),
        ("a?b://É\n.NET/fr/://c", "É\n.net", "/fr/://c", "net/fr/", BLOCK),
        (f"://net{long_path}", "net", long_path, "net/es/", BLOCK),
        ("example.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    assert (
        collect_rows(
            apply_url_rules(table(spark, "url string", expected), plans.URL_RULES)
        )
        == expected
    )


def test_glob_rules_site_rules_tie_breaking_and_default_verdict(spark):
    rules = [
        glob_rule(ALLOW, "**.pdf"),
        glob_rule(BLOCK, "ad*/**"),
        site_rule(ALLOW, "b*.test"),
    ]
    hosts_and_paths = [
        "a.test/x/y.pdf",
        "ads.test/y.pdf",
        "b*.test",
        "bb.test/",
        "b*.testing/",
    ]
    urls_df = table(
        spark,
        "url string",
        [(f"http://{host_and_path}",) for host_and_path in hosts_and_paths],
    )
    assert collect_rows(
        apply_url_rules(urls_df, rules, default=BLOCK).select("rule", "verdict")
    ) == [
        ("**.pdf", ALLOW),
        ("ad*/**", BLOCK),
        ("b*.test", ALLOW),
        (None, BLOCK),
        (None, BLOCK),
    ]
    with pytest.raises(ValueError, match="verdict"):
        glob_rule("maybe", "*")


def test_handles_empty_rules_empty_table_and_column_collisions(spark):
    urls_df = with_clashing_columns(
        table(spark, "url string", [("http://a.test/",)]), "host", "_fields"
    )
    assert collect_rows(apply_url_rules(urls_df, [])) == [
        ("http://a.test/", "a.test", "_fields", "a.b", "/", None, ALLOW)
    ]
    assert apply_url_rules(urls_df.limit(0), plans.URL_RULES).count() == 0


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        plans.judge_page_urls(spark, data_dir), plans_sql.URL_VERDICTS_SQL, data_dir
    )


def test_job_matches_brute_force_rule_evaluation(spark, data_dir):
    rules = {
        "com/": ALLOW,
        "example.com/en/": BLOCK,
        "www.example.com/en/": ALLOW,
        "net/es/": BLOCK,
        "net/fr/": BLOCK,
    }

    def classify_url(url):
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        sites = [
            host.split(".", dots)[-1] + path for dots in range(host.count(".") + 1)
        ]
        longest_match = max(
            (rule for rule in rules if any(site.startswith(rule) for site in sites)),
            key=len,
            default=None,
        )
        return host, path, longest_match, rules.get(longest_match, ALLOW)

    expected = [
        (page["page_id"], *classify_url(page["url"]))
        for page in load(data_dir, "pages")
    ]
    assert_same_rows(plans.judge_page_urls(spark, data_dir), expected)

"""Tests for URL filtering: the glob automaton against regular expressions, and site rules against reference SQL."""

import re
from urllib.parse import quote, urljoin

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from spokewise.llm import queries
from spokewise.llm.corpus import SCHEMAS
from spokewise.llm.url_filters import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    canonical_url,
    filter_pages,
    classify_urls,
    build_site_rules,
)
from tests.llm.samples import get_physical_plan, run_sql, with_extra_columns
from tests.support import arrow_table, assert_same_result, collect_by_key, rows, table

PAGES_SCHEMA = "page_id long, url string"
# Synthetic URLs, each mapped to the rule it should match.
URLS = {
    "https://example.org/es/a": "example.org/es/",
    "http://M.Example.ORG/en/12?x=/es/": "example.org/en/1",
    "http://example.org/EN/1": "org/",
    "http://badexample.org/es/": "org/",
    "http://org/": "org/",
    "http://a.org": None,
    "http://a.org?/": None,
    "http://borg/": None,
    "http://a.net/b.org/": None,
    "http://a.org:80/": None,
    "x://É.com/de/#://a.org/": "com/de/",
    "http://a.com/fr/\n" + "é" * 20_000: "com/fr/",
    "a.org/": None,
    "": None,
    None: None,
}


def glob_to_regex(glob):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(token, re.escape(token[-1]))
        for token in re.findall(r"\\.|\*\*|.", glob)
    )


@settings(deadline=None)
@given(
    strategies.lists(strategies.text("ab/é*?\\", max_size=7), max_size=40),
    strategies.lists(strategies.text("ab/é*😀", max_size=6), max_size=20),
)
def test_automaton_returns_first_matching_glob(globs, texts):
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            -1,
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match([text.encode() for text in texts]).tolist()
        == expected
    )


def test_automaton_state_carries_across_machine_words():
    globs = [f"*.site{i}.test/{'x' * 70}/**" for i in range(300)]
    texts = [f"www.site{i}.test/{'x' * 70}/a/b".encode() for i in range(400)]
    assert GlobAutomaton(globs).first_match(texts).tolist() == [
        *range(300),
        *[-1] * 100,
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    classified_df = classify_urls(
        table(spark, enumerate(URLS), PAGES_SCHEMA),
        build_site_rules(*queries.SITES),
        as_written=True,
    )
    assert list(
        collect_by_key(classified_df.select("page_id", "rule")).values()
    ) == list(URLS.values())
    assert "Exchange" not in get_physical_plan(classified_df)


@given(
    strategies.lists(
        strategies.sampled_from(["a", "é b", ".", "..", "..."]), max_size=8
    ).map("/".join)
)
def test_canonical_paths_match_urljoin_resolution(path):
    resolved = urljoin("http://a.test/", "/" + path).removeprefix("http://").encode()
    assert (
        canonical_url(f"a.test/{quote(path)}".encode())
        == canonical_url(resolved)
        == resolved
    )


def test_filter_drops_equivalent_forms_of_blocked_url(spark):
    # All hosts are synthetic, including the usernames and password.
    hosts = [
        "a.test",
        "A.test.",
        "a.test:8080",
        "a.test.:",
        "me:word@a.test",
        "good.test@w.a.test",
        "%41.test",
    ]
    paths = [
        "/es/",
        "/%65s/",
        "/en/../es/",
        "/./es/x",
        "/%2e%2E/es/",
        "/es/x/..",
        "/es/" + "x/../" * 5000,
    ]
    blocked = [f"http://{host}{path}" for host in hosts for path in paths]
    allowed = [
        "http://a.test@good.test/es/",
        "http://a.test/es/../en/",
        "http://a.test/es%2F",
        "http://a.test/%2565s/",
    ]
    allowed += ["http://a.test", "http://[::1]:80/es/", "http://a.test/%e", "", None]
    filtered_df = filter_pages(
        table(spark, enumerate(allowed + blocked), PAGES_SCHEMA),
        build_site_rules((BLOCK, "a.test", "/es/")),
    )
    assert list(collect_by_key(filtered_df).values()) == allowed


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    rules = [
        UrlRule("tools", ALLOW, ("tools.test/**",)),
        UrlRule("programs", BLOCK, ("**.exe", "*casino*/**")),
    ]
    allowed = [
        (1, "ftp://tools.test/a.exe"),
        (1, "ftp://tools.test/a.exe"),
        (2, None),
        (None, "http://a.test/casino/"),
    ]
    pages_df = table(
        spark,
        [*allowed, (3, "http://a.test/b/c.exe?d"), (4, "http://my-casino.test/")],
        PAGES_SCHEMA,
    )
    pages_df = with_extra_columns(pages_df, "host", "verdict", "key")
    filtered_df = filter_pages(pages_df, rules)
    assert (
        filtered_df.columns == pages_df.columns
        and rows(filtered_df.select("page_id", "url")) == allowed
    )
    assert (
        rows(filter_pages(pages_df, [], default=BLOCK))
        == rows(classify_urls(pages_df.limit(0), rules))
        == []
    )


def test_rejects_malformed_rules():
    for site in (("deny", "a.test", "/"), (BLOCK, "a.test", "x")):
        with pytest.raises(ValueError):
            build_site_rules(site)


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    edge_cases = [(i // 2, url, "") for i, url in enumerate([*URLS, *URLS])]
    pq.write_table(
        arrow_table(edge_cases, SCHEMAS["pages"]), tmp_path / "pages.parquet"
    )
    for input_dir in (tmp_path, data_dir / "sf0.01"):
        assert_same_result(
            queries.url_verdicts(spark, str(input_dir)),
            run_sql(input_dir, "pages", queries.URL_VERDICTS_SQL),
        )

"""Test URL rules against hand-computed cases and trust propagation against a linear system solution."""

import random

import duckdb
import numpy as np
import pytest

from footfall.llm import url_filter
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted, make_df


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = url_filter.apply_rules(
        make_pages_df(spark, [(*case, None) for case in enumerate(cases)]),
        url_filter.RULES,
    )
    assert [row[1:] for row in collect_sorted(result_df)] == list(cases.values())
    tie_df = url_filter.apply_rules(
        make_pages_df(spark, [(1, "x://a.b/cd", "")]),
        {"a.b/": "allow", "b/cd": "block"},
    )
    assert collect_sorted(tie_df.select("verdict")) == [("block",)]


def test_trust_scores_match_linear_system_solution(spark):
    rng, num_hosts = random.Random(5), 12
    links = sorted({tuple(rng.sample(range(num_hosts), 2)) for _ in range(25)})
    seeds = [(f"h{host:02}", int(host < 2), int(host > 9)) for host in range(num_hosts)]
    scores_df = url_filter.propagate_trust(
        make_df(spark, "host string, trust int, distrust int", seeds),
        make_df(
            spark,
            "source string, target string",
            [(f"h{source:02}", f"h{target:02}") for source, target in links],
        ),
        damping=0.5,
    )
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*np.transpose(links)] = 1
    for column, edges in ((1, adjacency), (2, adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition_matrix.T,
            [seed[column] for seed in seeds],
        )
        assert [row[column] for row in collect_sorted(scores_df)] == pytest.approx(
            expected, abs=3e-4
        )


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    rows = [
        (1, "http://spam.example.net/es/", '<a href="http://victim.example.org/">'),
        (
            2,
            "http://shill.example.org/",
            "x" * 500_000 + "<A class=x HREF=//SPAM.example.net/es/>",
        ),
        (
            3,
            "http://fan.example.org/",
            "<a href='https://shill.example.org'> <a href='/home'>",
        ),
        (4, "http://victim.example.org/", '<a data-href="http://spam.example.net/">'),
        (
            5,
            "http://news.example.org/",
            '<a href="http://spam.example.net/"> <a href=//a.test> <a href=//b.test>',
        ),
        (6, "http://good.example.com/", '<a href="http://news.example.org/">'),
        (6, "http://good.example.com/", '<a href="http://news.example.org/">'),
        (7, "http://spam.example.net/de/", None),
        (None, None, '<a href="http://spam.example.net/">'),
    ]
    verdicts = collect_sorted(
        url_filter.classify_urls(make_pages_df(spark, rows)).select(
            "page_id", "verdict"
        )
    )
    assert len(verdicts) == len(rows)
    assert [page_id for page_id, verdict in verdicts if verdict != "allow"] == [
        1,
        2,
        3,
        7,
    ]


def test_empty_input(spark):
    assert collect_sorted(url_filter.classify_urls(make_pages_df(spark, []))) == []


def test_sample_pages_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
    verdicts_df = url_filter.url_verdicts(spark, corpus_dir)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"),
        connection,
        url_filter.FITTING_RULES_SQL,
    )
    assert all(
        verdict == url_filter.RULES.get(rule, verdict)
        for rule, verdict in collect_sorted(verdicts_df["rule", "verdict"])
    )

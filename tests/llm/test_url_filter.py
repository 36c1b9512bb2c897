"""Test that matching URL rules take precedence and trust propagation agrees with a linear solver."""

import random
from itertools import pairwise

import numpy as np
import pytest

from heatrank.llm.link_graph import (
    build_host_edges,
    extract_page_links,
    propagate_trust,
)
from heatrank.llm.queries import url_verdicts
from heatrank.llm.url_filter import classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def solve_pagerank(edges, seeds, num_nodes):
    restart = np.isin(np.arange(num_nodes), seeds) / len(seeds)
    transitions = np.zeros((num_nodes, num_nodes))
    transitions[tuple(zip(*edges))] = 1
    out_degrees = transitions.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degrees > 0, transitions / np.maximum(out_degrees, 1), restart
    )
    return np.linalg.solve(np.eye(num_nodes) - 0.85 * transitions.T, 0.15 * restart)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
        ("http://Ä.net:80/es/", "Ä.net:80", "/es/", None, "allow"),
        ("http://b.com#/en/", "b.com", "", None, "allow"),
        (
            f"http://{'a.' * 9_999}net/es/",
            f"{'a.' * 9_999}net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame(
        spark, PAGES_SCHEMA, [(i, case[0]) for i, case in enumerate(cases)] * 2
    )
    classified_df = url_verdicts(pages_df, extract_page_links(pages_df))
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases) for _ in range(2)]
    assert [row[:5] for row in collect_sorted_rows(classified_df)] == expected


def test_matches_brute_force_with_thousands_of_rules_for_one_host(
    spark, tight_broadcasts
):
    rng = random.Random(5)

    def generate_path(min_length, max_length):
        return "/" + "".join(rng.choices("ab/é", k=rng.randint(min_length, max_length)))

    verdicts = ["allow", "block"]
    rule_rows = [
        ("hot.org", generate_path(4, 9), rng.choice(verdicts)) for _ in range(3_000)
    ]
    rule_rows += [("org", "", "allow"), ("www.hot.org", "/a", "block")]
    hosts = ["hot.org"] * 5 + ["www.hot.org", "cold.org", "other.net"]
    urls = [(rng.choice(hosts), generate_path(0, 12)) for _ in range(1_000)]

    def find_longest_match(host, path):
        matches = (
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rule_rows
            if path.startswith(prefix) and f".{host}".endswith(f".{domain}")
        )
        return max(matches, default=(0, "allow", None))[1:]

    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(i, "http://" + "".join(url)) for i, url in enumerate(urls)],
    )
    rules_df = frame(spark, "host string, path string, verdict string", rule_rows)
    seeds_df = spark.createDataFrame([], "host string, is_trust boolean")
    classified_df = classify_urls(
        pages_df, rules_df, extract_page_links(pages_df), seeds_df
    ).select("page_id", "verdict", "rule")
    assert collect_sorted_rows(classified_df) == [
        (i, *find_longest_match(*url)) for i, url in enumerate(urls)
    ]


def test_builds_edges_only_from_anchors_to_other_hosts(spark):
    html = """<A class=x HREF='HTTPS://B.org/1'><a href="//c.org?x"><a href=http://b.org>
        <a href="/local"><a href="http://a.org/"><a data-href="http://d.org"> http://e.org"""
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.org", html), (2, None, html), (3, "http://f.org")],
    )
    assert collect_sorted_rows(build_host_edges(extract_page_links(pages_df))) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_trust_and_distrust_converge_to_exact_pagerank(spark):
    rng = random.Random(11)
    edges = {tuple(rng.sample(range(20), 2)) for _ in range(150)} | {(0, 20), (21, 1)}
    edges_df = frame(spark, "host int, other int", edges)
    seeds_df = spark.createDataFrame(
        [(0, True), (0, True), (5, True), (1, False), (None, True)],
        "host int, is_trust boolean",
    )
    _, trust, distrust = zip(*collect_sorted_rows(propagate_trust(edges_df, seeds_df)))
    assert trust == pytest.approx(solve_pagerank(edges, [0, 5], 22), abs=1e-3)
    assert distrust == pytest.approx(
        solve_pagerank([edge[::-1] for edge in edges], [1], 22), abs=1e-3
    )


def test_distrust_propagates_only_to_hosts_linking_to_blocked_hosts(spark):
    links = {"good": "friend", "spam": "victim", "farm": "spam", "feeder": "farm"}
    hosts = [*links, "friend", "victim", "loner"]
    rows = [
        (1, f"http://{host}/", f'<a href="//{links.get(host, host)}">')
        for host in hosts
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, rows), "host", "rules"
    )
    rule_rows = [
        ("good", "/", "allow"),
        ("SPAM", "/", "block"),
        ("spam", "/", "allow"),
        ("loner",),
    ]
    rules_df = frame(spark, "host string, path string, verdict string", rule_rows)
    classified_df = classify_urls(pages_df, rules_df, extract_page_links(pages_df))
    blocked_df = classified_df.where("verdict = 'block'").select("host", "rules")
    assert collect_sorted_rows(blocked_df) == [
        ("farm", "rules"),
        ("feeder", "rules"),
        ("spam", "rules"),
    ]


def test_distrust_propagates_through_entire_chain_with_many_seeds(spark):
    chain = ["a", "b", "c", "d", "spam0"]
    rows = [
        (1, f"http://{host}/", f'<a href="//{target}">')
        for host, target in pairwise(chain)
    ]
    pages_df = frame(spark, PAGES_SCHEMA, rows)
    rules_df = frame(spark, "host string, path string, verdict string", [])
    blocked_seeds = [(f"spam{i}", False) for i in range(3_000)]
    seeds_df = spark.createDataFrame(blocked_seeds, "host string, is_trust boolean")
    classified_df = classify_urls(
        pages_df, rules_df, extract_page_links(pages_df), seeds_df
    )
    assert collect_sorted_rows(classified_df.select("host", "verdict")) == [
        (host, "block") for host in chain[:-1]
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = frame(spark, PAGES_SCHEMA, [])
    assert url_verdicts(pages_df, extract_page_links(pages_df)).collect() == []

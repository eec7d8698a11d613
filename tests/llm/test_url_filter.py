"""Test rules against hand-written cases and propagation against a linear solver, on fake hosts."""

from random import Random

import numpy as np
import pytest

from natalis.llm import url_filter
from natalis.llm.jobs import URL_RULES
from natalis.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    Rule,
    filter_urls,
    host_scores,
)
from tests.llm.corpus import PAGES, with_conflicting_columns
from tests.support.tables import bag, frame, collect_tuples


def test_parses_urls_and_matches_rules(spark):
    expected = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
        "http://net/es/1": ("net", "/es/1", "net/es/", BLOCK),
        "http://net/de/1": ("net", "/de/1", None, ALLOW),
        "http://É.net:80/fr/\n1": ("É.net:80", "/fr/\n1", None, ALLOW),
        "x?y://b.net/fr/://c": ("b.net", "/fr/://c", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = frame(spark, PAGES, [(None, url, None) for url in expected] * 2)
    result_df = filter_urls(
        with_conflicting_columns(pages, "host", "verdict", "trust"), URL_RULES
    )
    assert bag(
        result_df.select("url", "slices", "host", "path", "rule", "verdict")
    ) == bag([(url, "mine", *result) for url, result in expected.items()] * 2)


def test_hosts_without_rules_are_classified_by_link_scores(spark):
    html = {
        "good.test": '<a href="https://Paper.test/x"> <a href="/own"> <a href="//good.test">',
        "paper.test": "<A class=x HREF='http://spam.test'>" + "<a " * 20_000,
        "farm.test": "<a\nhref=//spam.test/1> <a href=//spam.test/2>",
        "feeder.test": '<a href="http://farm.test">',
        "island.test": 'href="http://spam.test" <img src="http://spam.test">',
    }
    pages = frame(
        spark, PAGES, [(1, f"http://{host}/", text) for host, text in html.items()]
    )
    result_df = filter_urls(pages, [Rule(ALLOW, "good.test"), Rule(BLOCK, "spam.test")])
    assert sorted(
        collect_tuples(result_df.select("host", "trust", "distrust", "verdict"))
    ) == [
        ("farm.test", 0.0, 0.425, BLOCK),
        ("feeder.test", 0.0, 0.36125, BLOCK),
        ("good.test", 1.0, 0.36125, ALLOW),
        ("island.test", 0.0, 0.0, ALLOW),
        ("paper.test", 0.85, 0.425, ALLOW),
    ]


def test_scores_match_exact_pagerank_solution(spark, as_if_hot, monkeypatch):
    monkeypatch.setattr(url_filter, "EDGES_PER_SLICE", 4)
    rng, num_hosts = Random(0), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)}
    edges |= {(n, 0) for n in range(1, 20)}
    link_rows = [(str(origin), str(target)) for origin, target in edges]
    links = frame(spark, {"origin": "string", "target": "string"}, link_rows)
    seeds = frame(
        spark, {"host": "string", "verdict": "string"}, [("1", ALLOW), ("0", BLOCK)]
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in collect_tuples(
        host_scores(links, seeds, PropagationSettings(0.3, tolerance=1e-4))
    ):
        actual[int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for column, (matrix, seed) in enumerate([(adjacency, 1), (adjacency.T, 0)]):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.3 * transition.T, np.eye(num_hosts)[seed]
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-4)


def test_small_distrust_contributions_accumulate_at_hub(spark):
    farms = [f"farm{n}.test" for n in range(1000)]
    rows = [(1, f"http://{farm}/", '<a href="//spam.test">') for farm in farms]
    rows += [(2, "http://hub.test/", "".join(f'<a href="//{farm}">' for farm in farms))]
    result_df = filter_urls(frame(spark, PAGES, rows), [Rule(BLOCK, "spam.test")])
    assert collect_tuples(
        result_df.filter("page_id = 2").select("distrust", "verdict")
    ) == [(0.7225, BLOCK)]


def test_residual_within_tolerance_still_propagates_near_threshold(spark):
    links = frame(
        spark, {"origin": "string", "target": "string"}, map(tuple, ["as", "bs", "ba"])
    )
    seeds = frame(spark, {"host": "string", "verdict": "string"}, [("s", BLOCK)])
    scores = host_scores(
        links, seeds, PropagationSettings(0.1, tolerance=0.02, min_distrust=0.052)
    )
    assert collect_tuples(scores.filter("host = 'b'").select("distrust")) == [(0.055,)]


def test_handles_empty_pages_and_rules(spark):
    assert filter_urls(frame(spark, PAGES, []), []).collect() == []

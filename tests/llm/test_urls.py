"""Tests for URL rules and host reputation against reference logic and formulas. All hosts are fictitious."""

import re
from random import Random

import pytest

from phraseloom.llm import queries, recipe
from phraseloom.llm.reputation import DEFAULT_STRENGTH, compute_host_reputation
from phraseloom.llm.urls import UrlRule, filter_urls
from tests.llm.support import (
    assert_no_python_udfs,
    create_df_with_conflicting_columns,
    read,
)
from tests.support import assert_same_rows, create_df, to_tuples

PAGES = "page_id bigint, url string"
OUTCOMES = "page_id bigint, is_bad boolean"
HOSTS = "host string, is_bad boolean"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "http://example.com",
        "http://example.com?/en/",
        "a://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://a.www.example.com/en/#x",
        "http://example.com/EN/",
        "http://ÉX.NET/fr/",
    ),
    *(
        "http://myexample.com/en/",
        "http://example.com:80/en/",
        "http://u@example.com/en/",
        "http://a.net./es/",
    ),
    *(
        "x?y=http://b.net/es/1://c",
        "http://a.net/es",
        "http://a.net\n/es/\n",
        "http://a.net/fr/" + "x" * 100_000,
    ),
]


def judged_by_rules(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in recipe.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return page_id, host, path, rule and rule.name, rule.verdict if rule else "allow"


def test_edge_case_url_verdicts_match_reference(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[8]),
        (8, EDGE_CASE_URLS[8]),
    ]
    verdicts = filter_urls(
        create_df_with_conflicting_columns(spark, PAGES, pages),
        create_df_with_conflicting_columns(spark, OUTCOMES, []),
        recipe.URL_RULES,
    )
    assert_same_rows(
        [row[:5] for row in to_tuples(verdicts)],
        [judged_by_rules(*page) for page in pages],
    )


def test_sample_verdicts_match_reference(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    pages = read(sample_dir, "pages")
    assert_no_python_udfs(verdicts)
    assert_same_rows(
        [row[:5] for row in to_tuples(verdicts)],
        map(judged_by_rules, pages.page_id, pages.url),
    )


def test_blocks_hosts_by_host_or_domain_reputation(spark):
    outcomes = {
        f"h{h}.fine{d}.co.uk": [i == 0 for i in range(20)]
        for d in range(8)
        for h in range(3)
    }
    outcomes |= {f"h{h}.spam.co.uk": [i > 0 for i in range(20)] for h in range(3)}
    outcomes |= {"rogue.fine1.co.uk": [True] * 30, "unlucky.fine2.co.uk": [True]}
    outcomes |= {
        "new.spam.co.uk:8080": [None],
        "new.fine3.co.uk": [None],
        "friend.spam.co.uk": [None],
    }
    rows = list(
        enumerate(
            (host, is_bad)
            for host, host_outcomes in outcomes.items()
            for is_bad in host_outcomes
        )
    )
    pages_df = create_df(
        spark, PAGES, [(i, f"https://{host}/") for i, (host, _) in rows] * 2
    )
    outcomes_df = create_df(
        spark, OUTCOMES, [(i, is_bad) for i, (_, is_bad) in rows] * 3
    )
    verdicts = filter_urls(
        pages_df, outcomes_df, [UrlRule("allow", "friend.spam.co.uk")]
    )
    assert verdicts.count() == 2 * len(rows)
    assert {
        host
        for host, verdict in to_tuples(verdicts.select("host", "verdict"))
        if verdict == "block"
    } == {
        *(f"h{h}.spam.co.uk" for h in range(3)),
        "new.spam.co.uk:8080",
        "rogue.fine1.co.uk",
    }


def test_prior_strength_is_estimated_from_data(spark):
    rng = Random(0)
    true_rates = {f"h{i}.example.org": rng.betavariate(2, 6) for i in range(600)}
    pages = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(15)
    ]
    pages += [("all.example.org", True)] * 8 + [("none.example.org", False)] * 8
    estimated_rates = dict(
        to_tuples(
            compute_host_reputation(create_df(spark, HOSTS, pages)).select(
                "host", "bad_rate"
            )
        )
    )
    # Eight pages have the same weight as the Beta(2, 6) prior, which has strength 2 + 6 and mean 0.25.
    assert estimated_rates["all.example.org"] == pytest.approx(0.625, abs=0.04)
    assert estimated_rates["none.example.org"] == pytest.approx(0.125, abs=0.02)


def test_host_hierarchy_and_single_host_posterior(spark):
    hosts = [
        "u:p@a.b.example.co.uk.:80",
        "co.uk",
        "taco.uk",
        "localhost",
        "10.0.0.1",
        "[::1]:80",
        "",
    ]
    pages = [(host, None) for host in hosts] + [("localhost", True)] * 10
    reputation = compute_host_reputation(create_df(spark, HOSTS, pages))
    assert_same_rows(
        reputation.select("site", "domain", "suffix"),
        [
            ("a.b.example.co.uk", "example.co.uk", "co.uk"),
            ("co.uk", "co.uk", "co.uk"),
            ("taco.uk", "taco.uk", "uk"),
            ("localhost", "localhost", "localhost"),
            ("10.0.0.1", "10.0.0.1", ""),
            ("[::1]", "[::1]", ""),
            ("", "", ""),
        ],
    )
    localhost_row = reputation.where("host = 'localhost'").first()
    posterior_strength = DEFAULT_STRENGTH + 10
    assert localhost_row.bad_rate == pytest.approx(
        (DEFAULT_STRENGTH / 2 + 10) / posterior_strength
    )
    stddev = (
        localhost_row.bad_rate * (1 - localhost_row.bad_rate) / (posterior_strength + 1)
    ) ** 0.5
    assert localhost_row.bad_rate_bound == pytest.approx(
        localhost_row.bad_rate - 1.645 * stddev, abs=1e-3
    )


def test_handles_empty_input(spark):
    assert (
        filter_urls(
            create_df(spark, PAGES, []), create_df(spark, OUTCOMES, [(1, True)])
        ).count()
        == 0
    )

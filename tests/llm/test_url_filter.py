"""Tests for URL rules and host reputation. All hosts are fictitious."""

import random

import numpy as np
import pytest

from ledgerdock.llm import url_filter
from ledgerdock.llm.jobs import URL_RULES
from ledgerdock.llm.url_filter import UrlRule, host_reputation, classify_urls
from ledgerdock.operators import skew
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import get_query_plan, with_conflicting_columns
from tests.support import to_multiset, evaluate


def create_outcomes_df(spark, counts):
    rows = [
        (f"https://{host}/{n}", n < bad_count)
        for host, (bad_count, total) in counts.items()
        for n in range(total)
    ]
    edge_cases = [(None, True), ("no host", True), ("https://unlabelled.test/", None)]
    return create_metadata_table(spark, rows + edge_cases, "url string, bad boolean")


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_metadata_table(spark, enumerate(urls), "page_id long, url string")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, capsys):
    cases = [
        (
            "http://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?to=/es/", "example.org", "", None, "allow"),
        ("https://a.com/de/x\ny", "a.com", "/de/x\ny", "com/de/", "block"),
        ("https://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("https://telecom/de/", "telecom", "/de/", None, "allow"),
        ("a/b?c://É.com/fr/://d", "É.com", "/fr/://d", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_pages_df(spark, [case[0] for case in cases])
    outcomes = create_outcomes_df(spark, {})
    classified = classify_urls(pages, outcomes, URL_RULES)
    assert to_multiset(row[:5] for row in classified.collect()) == to_multiset(
        (n, *c[1:]) for n, c in enumerate(cases)
    )
    assert "Python" not in get_query_plan(classified, capsys)
    assert classify_urls(pages.limit(0), outcomes).count() == 0


def test_rules_table_too_large_to_broadcast_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def generate_address(label_count_range):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", ""], k=rng.randint(*label_count_range))
        )
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(5)))

    def match_rules(host, path):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        ranked = ((len(h + p), verdict, h + p) for verdict, h, p in matches)
        return max(ranked, default=(0, "allow", None))[1:]

    rules = [
        (rng.choice(["allow", "block"]), *generate_address((2, 4))) for _ in range(1500)
    ]
    addresses = [generate_address((1, 5)) for _ in range(800)]
    rules_df = create_metadata_table(
        spark, rules, "verdict string, host string, path string"
    )
    pages = create_pages_df(
        spark, [f"https://{host}{path}" for host, path in addresses]
    )
    classified = sorted(
        classify_urls(pages, create_outcomes_df(spark, {}), rules_df).collect()
    )
    assert [(row.verdict, row.rule) for row in classified] == [
        match_rules(*address) for address in addresses
    ]


def test_conflicting_null_and_invalid_rules(spark):
    pages = create_pages_df(spark, ["http://a.test", None])
    outcomes = create_outcomes_df(spark, {})
    rules = [
        UrlRule("allow", "a.test"),
        UrlRule("block", "A.test", None),
        UrlRule("block", None),
    ]
    classified = classify_urls(pages, outcomes, rules).select("rule", "verdict")
    assert to_multiset(classified) == to_multiset(
        [("a.test", "block"), (None, "allow")]
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages, outcomes, [UrlRule("deny", "a.test")])


def test_public_suffixes_support_wildcards_and_exceptions(spark):
    suffixes = ["test", "*.test", "!www.test", "co.example", "a.co.example"]
    expected = {
        "x.town.test": 2,
        "x.www.test": 1,
        "x.co.example": 2,
        "x.a.co.example": 3,
    }
    expected |= {"x.example": 1, "x.unlisted": 1, "": 1}
    assert (
        evaluate(
            spark, expected, lambda s: url_filter._count_suffix_labels(s, suffixes)
        )
        == expected
    )


@pytest.mark.parametrize("siblings_differ", [False, True])
def test_reputation_inheritance_depends_on_sibling_host_similarity(
    spark, siblings_differ
):
    counts = {f"h{h}.good{d}.co.uk": (h % 2, 20) for d in range(8) for h in range(3)}
    counts |= {f"h{h}.good{d}.test": (h % 2, 20) for d in range(8) for h in range(3)}
    counts |= {f"h{h}.junk.co.uk": (19, 20) for h in range(3)}
    counts |= {f"h{h}.junk{d}.invalid": (20, 20) for d in range(8) for h in range(2)}
    counts |= {"unlucky.good1.test": (1, 1)}
    counts |= {"hacked.good2.test": (190 if siblings_differ else 3, 200)}
    hacked_verdict, inherited_verdict = (
        ("block", "allow") if siblings_differ else ("allow", "block")
    )
    expected = {
        "http://h0.good0.co.uk/": "allow",
        "http://unlucky.good1.test/": "allow",
        "http://hacked.good2.test/": hacked_verdict,
        "http://me@hacked.good2.test.:8080/": hacked_verdict,
        "http://hacked.good2.test/pardoned": "allow",
        "http://new.junk.co.uk/": inherited_verdict,
        "http://stranger.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
    }
    rules = [UrlRule("allow", "good2.test", "/pardoned")]
    pages = create_pages_df(spark, [*expected, "http://stranger.invalid/"])
    *classified, unseen_host = sorted(
        classify_urls(pages, create_outcomes_df(spark, counts), rules).collect()
    )
    assert dict(zip(expected, (row.verdict for row in classified))) == expected
    assert unseen_host.bad_rate > 0.9 and unseen_host.labelled == 0


def test_estimates_with_learned_prior_approximate_true_posterior(spark):
    rng = random.Random(0)
    true_rates = {f"h{n}.one.test": rng.betavariate(2, 6) for n in range(600)}
    counts = {
        host: (rng.binomialvariate(10, rate), 10) for host, rate in true_rates.items()
    }
    hosts = create_metadata_table(spark, zip(true_rates), "host string")
    actual = host_reputation(hosts, create_outcomes_df(spark, counts)).collect()
    for row in actual:
        assert row.bad_rate == pytest.approx((2 + counts[row.host][0]) / 18, abs=0.06)
    assert (
        0.88
        < np.mean([row.bad_rate_low < true_rates[row.host] for row in actual])
        < 0.99
    )

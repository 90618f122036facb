"""Test URL rules on edge-case URLs, and host reputations against known true rates. All hosts are fictitious."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.host_reputation import (
    UrlRule,
    compute_host_reputations,
    classify_urls,
)
from tallylake.operators import skew
from tests.llm.support import collect_by_id, make_df, with_extra_columns, write_corpus
from tests.support import assert_same_rows, collect_tuples

URL_RULE_CASES = [
    ("https://shop.other.com/en/1", "shop.other.com", "/en/1", "com/", "allow"),
    (
        "HTTP://Example.COM/en/1?next=http://x/#top",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/2",
        "awww.example.com",
        "/en/2",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://ÉA.example.net/es", "Éa.example.net", "/es", None, "allow"),
    (
        f"http://{'a' * 50_000}/{'9' * 50_000}",
        "a" * 50_000,
        f"/{'9' * 50_000}",
        None,
        "allow",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_pages(spark, host_counts):
    """Create a DataFrame of labelled pages from a mapping of host to (bad page count, total page count)."""
    pages = [
        (f"http://{host}/", i < bad)
        for host, (bad, total) in host_counts.items()
        for i in range(total)
    ]
    return make_df(spark, "url string, is_bad boolean", pages)


def test_longest_matching_rule_takes_precedence(spark, tmp_path, capsys):
    pages = [(page_id, url) for page_id, (url, *_) in enumerate(URL_RULE_CASES)]
    classified_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=pages, labels=[(1, 1, 0), (2, None, None)])
    )
    expected = [
        (page_id, *fields) for page_id, (_, *fields) in enumerate(URL_RULE_CASES)
    ]
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_classifies_by_host_reputation_with_fallback_to_parent_domains(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    host_counts = {
        f"{host}.decent{domain}.org": (2, 30) for host in "abc" for domain in range(40)
    }
    host_counts |= {f"{host}.farm.co.uk": (29, 30) for host in "abcdefgh"}
    host_counts |= {"rogue.decent0.org": (58, 60), "unlucky.decent1.org": (1, 1)}
    verdicts = {
        "http://rogue.decent0.org/": "block",
        "http://user@Rogue.decent0.org.:8080/": "block",
        "http://rogue.decent0.org/pardoned": "allow",
        "http://a.decent0.org/": "allow",
        "http://unlucky.decent1.org/": "allow",
        "http://unseen.farm.co.uk/": "block",
        "http://unseen.org/": "allow",
        "http://192.0.2.1/": "allow",
        None: "allow",
    }
    pages_df = with_extra_columns(
        make_df(spark, "url string", [(url,) for url in verdicts] * 5),
        "Verdict",
        "host",
        "site",
    )
    tied_rules = [
        UrlRule("allow", "org", "/pardon"),
        UrlRule("block", "org", "/pardon"),
    ]
    classified_df = classify_urls(
        pages_df, make_labelled_pages(spark, host_counts), tied_rules
    )
    assert_same_rows(
        classified_df.select("url", "verdict", "site"),
        [(*item, "clutter") for item in verdicts.items()] * 5,
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = random.Random(2)
    true_rates = {}
    host_counts = {}
    for domain in range(60):
        mean = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.org" for i in range(6)):
            true_rates[host], page_count = rng.betavariate(
                30 * mean, 30 * (1 - mean)
            ), rng.randint(1, 20)
            host_counts[host] = (
                sum(rng.random() < true_rates[host] for _ in range(page_count)),
                page_count,
            )
    hosts = collect_by_id(
        compute_host_reputations(make_labelled_pages(spark, host_counts)), "site"
    )
    assert {
        host: (row["bad"], row["pages"]) for host, row in hosts.items()
    } == host_counts
    raw_mse = np.mean(
        [
            (row["bad"] / row["pages"] - true_rates[host]) ** 2
            for host, row in hosts.items()
        ]
    )
    assert (
        np.mean(
            [(row["bad_rate"] - true_rates[host]) ** 2 for host, row in hosts.items()]
        )
        < 0.4 * raw_mse
    )
    assert (
        0.9
        < np.mean(
            [row["bad_rate_bound"] <= true_rates[host] for host, row in hosts.items()]
        )
        < 0.99
    )


def test_domain_extraction_respects_public_suffixes(spark):
    sites = ["a.b.example.org", "a.example.co.uk", "co.uk", "localhost", "192.0.2.1"]
    unlabelled_df = make_labelled_pages(spark, dict.fromkeys(sites, (0, 1))).withColumn(
        "is_bad", F.lit(None).cast("boolean")
    )
    actual = {
        site: rest
        for site, *rest in collect_tuples(
            compute_host_reputations(unlabelled_df), "site", "domain", "suffix"
        )
    }
    assert [actual[site] for site in sites] == [
        ["example.org", "org"],
        ["example.co.uk", "co.uk"],
        ["co.uk", "co.uk"],
        ["localhost", "localhost"],
        ["192.0.2.1", ""],
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.url_verdicts(spark, write_corpus(tmp_path)).isEmpty()

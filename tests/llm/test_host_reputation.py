"""Tests for URL rules and host reputation. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nearbite.llm.host_reputation import (
    Rule,
    host_reputations,
    classify_urls,
    with_rules,
)
from nearbite.llm.jobs import URL_RULES
from tests.llm.texts import table, add_extra_columns


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id", "url")


def make_labelled_pages_df(spark, counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled pages from each host's (bad, total) page counts."""
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://new.clean.test/", None)],
        "url string, bad boolean",
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#a": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, None),
        "x://com/fr/\n://b": ("com", "/fr/\n://b", "com/fr/", "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = with_rules(
        add_extra_columns(make_pages_df(spark, cases), "host", "verdict"), URL_RULES
    )
    assert result_df.select("host", "path", "rule", "verdict").collect() == list(
        cases.values()
    )
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "org")


def test_low_count_host_estimates_shrink_towards_domain_and_suffix(spark):
    counts = {
        f"h{n}.{name}": (bad, 40)
        for n in range(99)
        for name, bad in (("junk.co.uk", 38), ("clean.test", 1))
    }
    counts |= {f"site{n}.shady": (29, 30) for n in range(8)} | {
        f"site{n}.co.uk": (1, 30) for n in range(8)
    }
    counts |= {"unlucky.clean.test": (1, 1), "rogue.clean.test": (2_900, 3_000)}
    expected = {
        "http://h0.junk.co.uk/": "block",
        "http://h0.junk.co.uk/fine": "allow",
        "http://new.junk.co.uk/": "block",
        "http://new.co.uk/": "allow",
        "http://unlucky.clean.test/": "allow",
        "http://new.clean.test/": "allow",
        "http://user@rogue.clean.test.:8080/": "block",
        None: "allow",
    }
    pages = add_extra_columns(
        make_pages_df(spark, [*expected, "http://new.shady/"] * 2),
        "reputation",
        "bad_rate",
        "n",
    )
    rows = classify_urls(
        pages, make_labelled_pages_df(spark, counts), [Rule("allow", "uk", "/fine")]
    ).collect()
    by_url = {row.url: row for row in rows}
    assert (
        len(rows) == 18 and {url: by_url[url].verdict for url in expected} == expected
    )
    assert (
        by_url["http://new.shady/"].bad_rate
        > 0.7
        > 0.3
        > by_url["http://new.co.uk/"].bad_rate
    )
    assert all(
        row.reputation == row.n == "mine" and 0 <= row.bad_rate_bound < row.bad_rate < 1
        for row in rows
    )


def test_estimates_outperform_raw_rates_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(3, 7, 40), 10)
    true_rates = pd.Series(
        rng.beta(20 * domain_rates, 20 * (1 - domain_rates)),
        [f"h{n}.d{n // 10}.test" for n in range(400)],
    )
    n_pages = rng.integers(1, 30, 400)
    n_bad = rng.binomial(n_pages, true_rates)
    labels_df = make_labelled_pages_df(
        spark, dict(zip(true_rates.index, zip(n_bad.tolist(), n_pages.tolist())))
    )

    estimates = host_reputations(
        spark.createDataFrame(pd.DataFrame({"host": true_rates.index})), labels_df
    ).toPandas()

    estimates = estimates.set_index("host").loc[true_rates.index]
    assert (
        np.square(estimates.bad_rate - true_rates).mean()
        < 0.4 * np.square(n_bad / n_pages - true_rates).mean()
    )
    assert (
        0.9 < (estimates.bad_rate_bound < true_rates).mean() < 0.99
        and (estimates.n_labelled == n_pages).all()
    )


def test_handles_empty_tables(spark):
    empty_labels_df = make_labelled_pages_df(spark, {}).limit(0)
    assert (
        classify_urls(
            make_pages_df(spark, ["http://a.test/" + "x" * 10**6]), empty_labels_df
        )
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(make_pages_df(spark, []), empty_labels_df).isEmpty()

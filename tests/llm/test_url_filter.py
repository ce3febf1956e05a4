"""URL rules take precedence over host reputation, which falls back on related hosts when a host has few labels."""

from collections import Counter

import numpy as np
import pytest

from fwdlake.errors import InvalidInputError
from fwdlake.llm import queries
from fwdlake.llm.url_filter import Rule, compute_host_reputation, classify_urls
from tests.builders import rows_of
from tests.llm.corpora import create_df, stored, with_conflicting_columns

OUTCOMES_SCHEMA = "url string, bad boolean"
CASES = {
    "https://a.com/x": ("a.com", "/x", "com/", "allow"),
    "https://a.com": ("a.com", "", None, "allow"),
    "https://a.com?/en/": ("a.com", "", None, "allow"),
    "HTTP://Blog.EXAMPLE.com/en/1?q=/es/#top": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://m.www.example.com/en/a\nb": (
        "m.www.example.com",
        "/en/a\nb",
        "www.example.com/en/",
        "allow",
    ),
    "x://net/es/#?": ("net", "/es/", "net/es/", "block"),
    "http://É.net/fr/http://a.com/": ("É.net", "/fr/http://a.com/", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://internet/fr/"
    + "x" * 100_000: ("internet", "/fr/" + "x" * 100_000, None, "allow"),
    "a.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_pages(counts_by_host: dict[str, tuple[int, int]]) -> list[tuple]:
    """Build (url, bad) rows from each host's bad and total page counts."""
    return [
        (f"http://{host}/", i < num_bad)
        for host, (num_bad, num_pages) in counts_by_host.items()
        for i in range(num_pages)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = [*enumerate(CASES), (None, None), (0, "https://a.com/x")]
    pages_df = with_conflicting_columns(create_df(spark, "pages", rows))
    classified_df = classify_urls(
        pages_df, create_df(spark, OUTCOMES_SCHEMA, []), queries.URL_RULES
    )
    actual = rows_of(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter((page_id, *CASES[url]) for page_id, url in rows)


def test_host_inherits_domain_reputation_until_it_has_enough_labels(spark, as_if_huge):
    counts_by_host = {
        **{f"{i}.spam.co.uk": (28, 30) for i in range(60)},
        **{f"{i}.site{i % 4}.co.uk": (1, 30) for i in range(200)},
        "honest.spam.co.uk": (10, 200),
        "unlucky.site0.co.uk": (1, 1),
        "hacked.site0.co.uk": (55, 60),
    }
    expected = {
        "http://new.spam.co.uk/": "block",
        "http://user@new.spam.co.uk.:8080/": "block",
        "http://honest.spam.co.uk/": "allow",
        "http://unlucky.site0.co.uk/": "allow",
        "http://hacked.site0.co.uk/": "block",
        "http://hacked.site0.co.uk/vetted/": "allow",
        "http://unknown.org/": "allow",
        "http://192.0.2.1/": "allow",
    }
    pages_df = create_df(spark, "pages", enumerate(expected))
    rules = [Rule("allow", "co.uk", "/vetted/")]
    classified_df = classify_urls(
        pages_df,
        create_df(spark, OUTCOMES_SCHEMA, make_labelled_pages(counts_by_host)),
        rules,
    )
    assert sorted(rows_of(classified_df, "page_id", "verdict")) == list(
        enumerate(expected.values())
    )


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_means = rng.beta(3, 7, 40)
    true_shares = {
        f"h{host}.d{domain}.org": rng.beta(30 * mean, 30 * (1 - mean))
        for domain, mean in enumerate(domain_means)
        for host in range(15)
    }
    counts_by_host = {
        host: (int(rng.binomial(8, share)), 8) for host, share in true_shares.items()
    }
    estimates = rows_of(
        compute_host_reputation(
            create_df(spark, OUTCOMES_SCHEMA, make_labelled_pages(counts_by_host))
        ),
        "host",
        "bad_share",
        "lower_bound",
    )
    raw_mse = np.mean(
        [
            (counts_by_host[host][0] / 8 - share) ** 2
            for host, share in true_shares.items()
        ]
    )
    assert (
        np.mean([(share - true_shares[host]) ** 2 for host, share, _ in estimates])
        < raw_mse / 2.5
    )
    assert (
        0.92
        < np.mean(
            [lower_bound <= true_shares[host] for host, _, lower_bound in estimates]
        )
        < 0.995
    )


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    pages_df = create_df(spark, "pages", [])
    outcomes_df = create_df(spark, OUTCOMES_SCHEMA, [])
    assert rows_of(classify_urls(pages_df, outcomes_df)) == []
    with pytest.raises(InvalidInputError):
        classify_urls(pages_df, outcomes_df, [Rule("deny", "com")])


def test_query_classifies_every_page_using_labels(spark, corpus):
    actual = rows_of(
        queries.url_verdicts(spark, corpus), "page_id", "rule", "verdict", "bad_share"
    )
    assert sorted(row[:1] for row in actual) == sorted(
        stored(corpus, "pages", "page_id")
    )
    assert {row[1:3] for row in actual} <= {
        (None, "allow"),
        *((rule.name, rule.verdict) for rule in queries.URL_RULES),
    }
    assert all(0.05 < row[3] < 0.45 for row in actual)

"""URL filtering by allow/block rules and host reputation, using only built-in DataFrame functions.

The bad-page rate is estimated for each public suffix, registered domain and host. Each estimate is the posterior of a
beta-binomial model whose prior is centred on the parent level. The prior strength is estimated from the data: the more
overdispersed the groups at a level, the weaker the prior. A host with few labels is thus shrunk towards its domain's
rate, while one with many keeps its own. A host is blocked only if its posterior lower bound exceeds the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import total
from fwdlake.llm.corpus import coalesce_to_empty
from fwdlake.operators.lineage import ScratchSpace, materialize_as_parquet
from fwdlake.operators.skew import lookup_join

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "host")
# Intraclass correlation of pages in a group: the default when it cannot be estimated, and the bounds on an estimate.
_USUAL_CORRELATION = 0.1
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5


class Rule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _host() -> Column:
    return F.translate(
        F.regexp_extract(coalesce_to_empty("url"), _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add `domain` and `suffix`, ignoring userinfo, port and a trailing dot. An IP address is its own domain."""
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    suffix_length = F.coalesce(
        *(
            F.when(F.substring_index(hostname, ".", -n).isin(*suffixes), n)
            for n in lengths
        ),
        F.lit(1),
    )
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])\z")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                get_last_labels(suffix_length + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(suffix_length)
            ),
        }
    )


def _effective_sample_size(correlation: float) -> Column:
    """Discount the page count for within-group correlation, which caps a large host's weight among its siblings."""
    return F.col("labelled") / (1 + (F.col("labelled") - 1) * correlation)


def _estimate_intraclass_correlation(
    groups: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the overdispersion of rates among sibling groups by weighted method of moments (Kleinman, 1973)."""
    n_labelled = F.col("labelled")
    weight = _effective_sample_size(_USUAL_CORRELATION)
    bad_share = F.col("bad") / n_labelled
    mean = F.sum(weight * bad_share) / F.sum(weight)

    def expected_sum_sq(relative_variance: Column | int) -> Column:
        variance_factor = F.sum(weight * relative_variance) - F.sum(
            weight**2 * relative_variance
        ) / F.sum(weight)
        return mean * (1 - mean) * variance_factor

    sum_sq = F.sum(weight * bad_share**2) - F.sum(weight) * mean**2
    binomial_sum_sq = expected_sum_sq(1 / n_labelled)
    parent_stats = (
        groups.filter(n_labelled > 0)
        .groupBy(*parent_keys)
        .agg(
            (sum_sq - binomial_sum_sq).alias("excess"),
            (expected_sum_sq(1) - binomial_sum_sq).alias("most_excess"),
        )
    )
    excess, max_excess = parent_stats.agg(total("excess"), total("most_excess")).first()
    estimate = excess / max_excess if max_excess > 1e-6 else _USUAL_CORRELATION
    return min(max(estimate, _LEAST_CORRELATION), _MOST_CORRELATION)


def _with_posteriors(
    groups: DataFrame, levels: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add each group's posterior mean (`bad_share`) and concentration (`strength`, measured in pages)."""
    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    groups, group_count = scratch.store_counted(groups)
    parent_keys = levels[:-1]
    correlation = _estimate_intraclass_correlation(groups, parent_keys)
    effective_size = _effective_sample_size(correlation)
    effective_bad = total(effective_size * F.try_divide(n_bad, n_labelled))
    parents = groups.groupBy(*parent_keys).agg(
        total(effective_size).alias("labelled"), effective_bad.alias("bad")
    )
    if parent_keys:
        priors = _with_posteriors(parents, parent_keys, scratch).select(
            *parent_keys, "bad_share", "strength"
        )
        groups = lookup_join(groups, priors, parent_keys, table_rows=group_count)
    else:
        global_prior = parents.select(
            ((n_bad + 0.5) / (n_labelled + 1)).alias("bad_share"),
            (n_labelled + 1).alias("strength"),
        ).first()
        groups = groups.withColumns(
            {name: F.lit(value) for name, value in global_prior.asDict().items()}
        )
    # The prior variance combines the variance among siblings with the uncertainty in the parent's estimate.
    prior_strength = 1 / (correlation + (1 - correlation) / (F.col("strength") + 1)) - 1
    strength = n_labelled + prior_strength
    return groups.withColumns(
        {
            "bad_share": (n_bad + prior_strength * F.col("bad_share")) / strength,
            "strength": strength,
        }
    )


def compute_host_reputation(
    url_labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Aggregate (`url`, `bad`) rows by `host` into `labelled` and `bad` counts, `bad_share` and its `lower_bound`.

    Rows where `bad` is null are not counted, but their hosts are still scored. The bound is one-sided and uses the
    normal approximation to the beta posterior.
    """
    is_bad = F.col("bad").cast("boolean")
    bad_share = F.col("bad_share")
    hosts = url_labels.groupBy(_host().alias("host")).agg(
        F.count(is_bad).cast("double").alias("labelled"),
        F.count_if(is_bad).cast("double").alias("bad"),
    )
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        bad_share * (1 - bad_share) / (F.col("strength") + 1)
    )
    with ScratchSpace(url_labels.sparkSession) as scratch:
        posteriors = _with_posteriors(
            _with_domain_and_suffix(hosts, suffixes), _LEVELS, scratch
        )
        counts = (F.col(name).cast("bigint") for name in ("labelled", "bad"))
        lower_bound = F.greatest(bad_share - margin, F.lit(0.0)).alias("lower_bound")
        return materialize_as_parquet(
            posteriors.select(*_LEVELS, *counts, bad_share, lower_bound)
        )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.name),
                -len(rule.host),
                rule.verdict == "allow",
            ),
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    **options: object,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule` and `verdict`, with its host's `bad_share` and `lower_bound`.

    The longest matching rule applies; ties go to the longer host, then to block rules. If none matches, a page is
    blocked when its host's lower bound from `compute_host_reputation` on `url_labels` exceeds `max_bad_share`. A URL
    that is null or lacks "://" gets an empty host and path, and that host is scored like any other. Without labels,
    nothing is blocked by reputation. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise InvalidInputError(
            f"a rule must allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    normalized_labels = url_labels.select(
        coalesce_to_empty("url").alias("url"), F.col("bad").cast("boolean")
    )
    reputation = compute_host_reputation(
        normalized_labels.union(pages.select(coalesce_to_empty("url"), F.lit(None))),
        **options,
    )
    parsed_urls = pages.select(
        "page_id",
        _host().alias("host"),
        F.regexp_extract(coalesce_to_empty("url"), _URL_PATTERN, 2).alias("path"),
    )
    reputation_verdict = F.when(
        F.col("lower_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return (
        lookup_join(
            parsed_urls, reputation.select("host", "bad_share", "lower_bound"), ["host"]
        )
        .withColumn("fit", _match_longest_rule(rules))
        .select(
            *parsed_urls.columns,
            F.col("fit.name").alias("rule"),
            F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
            "bad_share",
            "lower_bound",
        )
    )

"""Longest-prefix matching implemented as an equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.prefixes import truncate_prefix
from fwdlake.operators.lineage import materialize_with_count
from fwdlake.operators.skew import lookup_join


def longest_prefix_match(
    probes_df: DataFrame,
    routes_df: DataFrame,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add the `route` of the longest matching prefix to each distinct row of `probes_df`; null if none matches.

    Both inputs need a `prefix` column, and `by` lists additional join keys. With `strict`, a prefix does not
    match itself. If a prefix has multiple routes, the minimum is used.

    Each probe is truncated to every route prefix length in its address family (at most 129) and looked up once
    per length.
    """
    lookup_df, prefix_count = materialize_with_count(
        routes_df.filter(F.col("prefix").isNotNull())
        .groupBy(*by, F.col("prefix").alias("_network"))
        .agg(F.min("route").alias("route"))
    )
    is_ipv4 = F.col("_network.ipv4")
    prefix_length = F.col("_network.bits")
    lengths_by_family = lookup_df.agg(
        F.collect_set(F.when(is_ipv4, prefix_length)),
        F.collect_set(F.when(~is_ipv4, prefix_length)),
    ).first()
    ipv4_lengths, ipv6_lengths = (
        F.lit(sorted(lengths)).cast("array<int>") for lengths in lengths_by_family
    )

    max_length = F.col("prefix.bits") - int(strict)
    candidate_lengths = F.filter(
        F.when(F.col("prefix.ipv4"), ipv4_lengths).otherwise(ipv6_lengths),
        lambda length: length <= max_length,
    )
    candidates_df = probes_df.withColumn(
        "_bits", F.explode_outer(candidate_lengths)
    ).withColumn("_network", truncate_prefix("prefix", F.col("_bits")))
    return (
        lookup_join(candidates_df, lookup_df, [*by, "_network"], "left", prefix_count)
        .groupBy(*probes_df.columns)
        .agg(
            F.max_by("route", F.when(F.col("route").isNotNull(), F.col("_bits"))).alias(
                "route"
            )
        )
    )

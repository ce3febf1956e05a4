"""IP alias resolution: infer which reply addresses are interfaces of the same router.

A router forwards the same way regardless of the ingress interface, so its addresses share their successors.
Two addresses are considered aliases if

* they are numerically close and share at least half of the smaller successor set, or
* they have identical successor sets of at least a minimum size;

and they belong to the same AS, neither is a successor of the other, and no flow sees them in disjoint TTL ranges.
To avoid an all-pairs comparison, each address is only compared with its numeric neighbours and with the smallest
address that has the same successor set. Parallel routers with identical successors are indistinguishable here;
`probed_aliases` separates them where follow-up probes were sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis.topology import explode_replies
from fwdlake.functions.prefixes import host_prefix
from fwdlake.model.observations import join_directives, filter_link_observations
from fwdlake.model.routes import resolve_address_origins
from fwdlake.operators.graph import connected_components
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import FLOW_KEY

_PAIR_COLUMNS = ["address", "other"]


def _nearby_address_pairs(
    forwarders: DataFrame, edges: DataFrame, max_distance: int
) -> DataFrame:
    numeric_addresses = forwarders.select(
        "address", "asn", "fanout", host_prefix("address").alias("place")
    ).select("*", "place.high", "place.low")
    shifted = numeric_addresses.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(max_distance)))
    ).withColumn("low", F.try_subtract("low", "step"))
    neighbours = numeric_addresses.select(
        "asn",
        "high",
        "low",
        F.col("address").alias("other"),
        F.col("fanout").alias("other_fanout"),
    )
    pairs, pair_count = materialize_with_count(
        shifted.join(neighbours, ["asn", "high", "low"]).select(
            *_PAIR_COLUMNS, F.least("fanout", "other_fanout").alias("fewer")
        )
    )
    return (
        lookup_join(edges, pairs, ["address"], table_rows=pair_count)
        .join(edges.toDF("other", "successor"), ["other", "successor"])
        .groupBy(*_PAIR_COLUMNS, "fewer")
        .count()
        .filter(F.col("count") * 2 >= F.col("fewer"))
        .select(*_PAIR_COLUMNS)
    )


def _same_successor_pairs(
    forwarders: DataFrame, forwarder_count: int, least_successors: int
) -> DataFrame:
    group_keys = ["asn", "fanout", "fingerprint"]
    candidates = forwarders.filter(F.col("fanout") >= least_successors)
    representatives = candidates.groupBy(*group_keys).agg(
        F.min("address").alias("other")
    )
    return (
        lookup_join(candidates, representatives, group_keys, table_rows=forwarder_count)
        .filter(F.col("address") != F.col("other"))
        .select(*_PAIR_COLUMNS)
    )


def _disjoint_ttl_pairs(
    pairs: DataFrame, pair_count: int, observations: DataFrame, directives: DataFrame
) -> DataFrame:
    """Return pairs with disjoint TTL ranges in any flow. They cannot be aliases: a path crosses a router only once."""
    replies = explode_replies(observations).select("pd_id", "hop", "address").distinct()
    ttl = F.col("near_ttl") + F.col("hop")
    ttl_ranges = (
        join_directives(replies, directives, [*FLOW_KEY, "near_ttl"])
        .groupBy(*FLOW_KEY, "address")
        .agg(F.min(ttl).alias("first"), F.max(ttl).alias("last"))
    )
    return (
        lookup_join(ttl_ranges, pairs, ["address"], table_rows=pair_count)
        .join(
            ttl_ranges.toDF(*FLOW_KEY, "other", "other_first", "other_last"),
            [*FLOW_KEY, "other"],
        )
        .filter(F.greatest("first", "other_first") > F.least("last", "other_last"))
        .select(*_PAIR_COLUMNS)
    )


def infer_routers(
    observations: DataFrame,
    directives: DataFrame,
    origins: DataFrame,
    max_distance: int = 2,
    least_successors: int = 4,
) -> DataFrame:
    """Return each reply `address` with its `asn`, `router_id` (the router's smallest address) and interface count."""
    addresses = materialize(
        resolve_address_origins(explode_replies(observations), origins).select(
            "address", "asn"
        )
    )
    edges = materialize(
        filter_link_observations(observations)
        .select("near_addr", "far_addr")
        .distinct()
        .toDF("address", "successor")
    )
    forwarders, forwarder_count = materialize_with_count(
        edges.groupBy("address")
        .agg(
            F.count("*").alias("fanout"),
            F.bit_xor(F.xxhash64("successor")).alias("fingerprint"),
        )
        .join(addresses, "address")
    )
    pairs, pair_count = materialize_with_count(
        _nearby_address_pairs(forwarders, edges, max_distance).union(
            _same_successor_pairs(forwarders, forwarder_count, least_successors)
        )
    )
    excluded_pairs = (
        _disjoint_ttl_pairs(pairs, pair_count, observations, directives)
        .union(edges)
        .union(edges.select("successor", "address"))
    )
    routers = connected_components(
        pairs.subtract(excluded_pairs).toDF("source", "target")
    ).withColumnRenamed("node", "address")
    return addresses.join(routers, "address", "left").select(
        "address",
        "asn",
        F.coalesce("component", "address").alias("router_id"),
        F.coalesce("size", F.lit(1)).alias("interfaces"),
    )

"""Analysis of observations at the autonomous system (AS) level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis.sequences import get_switch_steps
from fwdlake.analysis.topology import explode_replies
from fwdlake.functions.prefixes import prefix_length
from fwdlake.model.observations import (
    LINK_KEY,
    filter_fully_answered,
    join_directives,
    filter_link_observations,
)
from fwdlake.model.routes import (
    UNROUTED,
    resolve_address_origins,
    get_as_adjacencies,
    as_routes,
    resolve_prefix_origins,
)
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.prefix_match import longest_prefix_match
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import HANDLE_KEY


def with_origins(
    df: DataFrame, origins: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Add the origin AS of each non-null address column, resolving each distinct address once.

    `column_map` maps address column names to output ASN column names.
    """
    df = materialize(df)
    addresses = df.select(F.explode(F.array(*column_map)).alias("address"))
    lookup, address_count = materialize_with_count(
        resolve_address_origins(addresses, origins).select("address", "asn")
    )
    for address_col, asn_col in column_map.items():
        df = lookup_join(
            df,
            lookup.toDF(address_col, asn_col),
            [address_col],
            table_rows=address_count,
        )
    return df


def resolve_campaign_origins(
    observations: DataFrame, directives: DataFrame, origins: DataFrame
) -> DataFrame:
    """Resolve the prefix and origin AS of every reply address and probe destination."""
    addresses = (
        explode_replies(observations)
        .select("address")
        .union(directives.select("destination_addr"))
    )
    return resolve_address_origins(addresses, origins)


def find_origin_conflicts(origins: DataFrame) -> DataFrame:
    """Find prefixes whose origin AS differs between peers or from that of the covering prefix."""
    routes = materialize(as_routes(origins))
    parents = routes.filter(prefix_length("prefix") > 0)
    return (
        longest_prefix_match(
            routes.drop("route"), parents, by=["dump_date"], strict=True
        )
        .filter((F.col("origins") > 1) | (F.col("route.asn") != F.col("asn")))
        .select(
            "dump_date",
            "cidr",
            "asn",
            "origins",
            (F.col("votes") / F.col("all_votes")).alias("winner_share"),
            F.col("route.cidr").alias("parent_cidr"),
            F.col("route.asn").alias("parent_asn"),
        )
    )


def find_inter_as_links(observations: DataFrame, dump: DataFrame) -> DataFrame:
    """Find observed inter-AS links and flag whether each AS pair is adjacent in the given routing-table dump."""
    asn_cols = ("near_asn", "far_asn")
    links = with_origins(
        filter_link_observations(observations).groupBy(*LINK_KEY).count(),
        resolve_prefix_origins(dump),
        dict(zip(LINK_KEY, asn_cols)),
    )
    return (
        links.withColumns(
            {"low_asn": F.least(*asn_cols), "high_asn": F.greatest(*asn_cols)}
        )
        .filter(
            (F.col("low_asn") != UNROUTED) & (F.col("low_asn") != F.col("high_asn"))
        )
        .groupBy(*asn_cols, "low_asn", "high_asn")
        .agg(F.count("*").alias("links"), F.sum("count").alias("observations"))
        .join(
            get_as_adjacencies(dump).withColumn("in_routes", F.lit(True)),
            ["low_asn", "high_asn"],
            "left",
        )
        .select(
            *asn_cols,
            "links",
            "observations",
            F.col("in_routes").isNotNull().alias("in_routes"),
        )
    )


def find_inter_as_switches(decisions: DataFrame, origins: DataFrame) -> DataFrame:
    """Aggregate next-hop switches from one AS to another by the router's AS and the old and new next-hop AS."""
    steps, _ = get_switch_steps(decisions)
    transitions = steps.groupBy(
        *HANDLE_KEY, F.col("previous.far_addr").alias("old_far_addr"), "far_addr"
    ).agg(
        F.count("*").alias("switches"),
        F.min("capture_time").alias("first"),
        F.max("capture_time").alias("last"),
    )
    return (
        with_origins(
            transitions,
            origins,
            {"near_addr": "near_asn", "old_far_addr": "old_asn", "far_addr": "new_asn"},
        )
        .filter(F.col("old_asn") != F.col("new_asn"))
        .groupBy("near_asn", "old_asn", "new_asn")
        .agg(
            F.sum("switches").alias("switches"),
            F.count_distinct(*HANDLE_KEY).alias("handles"),
            F.min("first").alias("first_switch"),
            F.max("last").alias("last_switch"),
        )
    )


def build_forwarding_tables(
    observations: DataFrame, directives: DataFrame, origins: DataFrame
) -> DataFrame:
    """List the next hops per near address and routed prefix, and count distinct next-hop sets across destinations.

    Observations are pre-aggregated before the join with directives, and each destination is prefix-matched once.
    """
    entry_key = ["near_addr", "cidr", "asn"]
    destinations = resolve_address_origins(
        directives.select(F.col("destination_addr").alias("address")), origins
    )
    routed, routed_count = materialize_with_count(
        destinations.dropna().withColumnRenamed("address", "destination_addr")
    )
    link_counts = (
        filter_fully_answered(observations).groupBy("pd_id", *LINK_KEY).count()
    )
    hops = join_directives(link_counts, directives, ["destination_addr"])
    hops = materialize(
        lookup_join(hops, routed, ["destination_addr"], table_rows=routed_count)
    )
    next_hop_stats = (
        hops.groupBy(*entry_key, "far_addr")
        .agg(F.sum("count").alias("rows"))
        .groupBy(*entry_key)
        .agg(
            F.sum("rows").alias("observations"),
            F.sort_array(F.collect_list("far_addr")).alias("next_hops"),
            F.min(F.struct(-F.col("rows"), "far_addr"))["far_addr"].alias(
                "main_next_hop"
            ),
        )
    )
    destination_stats = (
        hops.groupBy(*entry_key, "destination_addr")
        .agg(F.sort_array(F.collect_set("far_addr")).alias("used"))
        .groupBy(*entry_key)
        .agg(
            F.count("*").alias("destinations"),
            F.count_distinct("used").alias("next_hop_sets"),
        )
    )
    return next_hop_stats.join(destination_stats, entry_key).select(
        *entry_key,
        "observations",
        "destinations",
        "next_hops",
        "main_next_hop",
        "next_hop_sets",
    )

"""Network topology inferred from observations: addresses, links, paths and graph metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import format_ip, ip_version
from fwdlake.functions.times import HOUR, period_index, utc_date
from fwdlake.model.observations import (
    LINK_KEY,
    join_directives,
    filter_link_observations,
    with_replies,
)
from fwdlake.operators import graph
from fwdlake.operators.lineage import materialize
from fwdlake.schemas import FLOW_KEY


def explode_replies(observations: DataFrame) -> DataFrame:
    """Return one row per reply, with its `address` and `hop` (0 for the near probe, 1 for the far probe)."""
    replies = with_replies(observations).select(
        "*", F.posexplode(F.array(*LINK_KEY)).alias("hop", "address")
    )
    return replies.dropna(subset=["address"])


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("capture_time").alias("first_seen"), F.max("capture_time").alias(
        "last_seen"
    )


def build_address_catalog(observations: DataFrame) -> DataFrame:
    """Return every responding address with its text form, reply counts, and first and last seen times."""
    return (
        explode_replies(observations)
        .groupBy("address")
        .agg(
            F.count_if(F.col("hop") == 0).alias("near_rows"),
            F.count_if(F.col("hop") == 1).alias("far_rows"),
            F.count_distinct("pd_id").alias("directives"),
            *_first_and_last_seen(),
        )
        .withColumns(
            {"address_text": format_ip("address"), "ip_version": ip_version("address")}
        )
        .select(
            "address",
            "address_text",
            "ip_version",
            "near_rows",
            "far_rows",
            "directives",
            "first_seen",
            "last_seen",
        )
    )


def links(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Return every link with its lifetime and its distinct directive, agent and destination counts."""
    links_df = filter_link_observations(observations)
    activity = links_df.groupBy(*LINK_KEY).agg(
        *_first_and_last_seen(),
        F.count_distinct(period_index("capture_time", HOUR)).alias("active_hours"),
    )
    link_counts = (
        join_directives(
            links_df.groupBy(*LINK_KEY, "pd_id").count(),
            directives,
            ["agent_id", "destination_addr"],
            "left",
        )
        .groupBy(*LINK_KEY)
        .agg(
            F.sum("count").alias("observations"),
            F.count("*").alias("directives"),
            F.count_distinct("agent_id").alias("agents"),
            F.count_distinct("destination_addr").alias("destinations"),
        )
    )
    return link_counts.join(activity, list(LINK_KEY))


def build_hop_paths(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Build each flow's daily path from the most frequent reply address at each TTL. A path has at most 257 hops."""
    path_keys = [*FLOW_KEY, "path_date"]
    reply_counts = (
        explode_replies(observations)
        .groupBy("pd_id", utc_date("capture_time").alias("path_date"), "hop", "address")
        .count()
    )
    return (
        join_directives(reply_counts, directives, [*FLOW_KEY, "near_ttl"])
        .groupBy(*path_keys, (F.col("near_ttl") + F.col("hop")).alias("ttl"), "address")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*path_keys, "ttl")
        .agg(F.min(F.struct(-F.col("votes"), "address"))["address"].alias("address"))
        .groupBy(*path_keys)
        .agg(F.sort_array(F.collect_list(F.struct("ttl", "address"))).alias("route"))
        .select(
            *path_keys,
            F.col("route.ttl").alias("ttls"),
            F.col("route.address").alias("hops"),
        )
        .withColumn(
            "missing_hops",
            F.array_max("ttls") - F.array_min("ttls") + 1 - F.size("ttls"),
        )
        .withColumn("reached", F.array_contains("hops", F.col("destination_addr")))
    )


def _edges(links_df: DataFrame, *graph_keys: str) -> DataFrame:
    return links_df.select(
        *graph_keys,
        F.col("near_addr").alias("source"),
        F.col("far_addr").alias("target"),
    ).distinct()


def find_connected_components(observations: DataFrame) -> DataFrame:
    """Find the connected components of the observed network, each identified by its smallest address."""
    members = graph.connected_components(_edges(filter_link_observations(observations)))
    return members.select(
        F.col("node").alias("address"),
        "component",
        F.col("size").alias("component_size"),
    )


def compute_gateway_distances(
    observations: DataFrame, directives: DataFrame
) -> DataFrame:
    """Compute each address's hop distance from the nearest gateway (an agent's first hop); null if unreachable."""
    edges = materialize(_edges(filter_link_observations(observations)))
    first_hops = join_directives(
        with_replies(observations),
        directives.filter(F.col("near_ttl") == 1),
        [],
        "left_semi",
    )
    distances = graph.find_nearest_origins(
        edges, first_hops.select(F.col("near_addr").alias("node")).dropna()
    )
    return (
        graph.compute_degrees(edges)
        .join(distances, "node", "full")
        .select(
            F.col("node").alias("address"),
            "distance",
            F.col("origin").alias("nearest_gateway"),
        )
    )


def rank(observations: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each address's PageRank in the graph of distinct links."""
    scores = graph.page_rank(_edges(filter_link_observations(observations)), iterations)
    return scores.select("node", "in_degree", "out_degree", "score").toDF(
        "address", "in_links", "out_links", "score"
    )


def detect_forwarding_loops(
    observations: DataFrame, directives: DataFrame
) -> DataFrame:
    """Find the addresses that form a forwarding loop, per destination and UTC day."""
    graph_keys = ("destination_addr", "loop_date")
    links_df = join_directives(
        filter_link_observations(observations), directives, ["destination_addr"]
    )
    edges = _edges(
        links_df.withColumn("loop_date", utc_date("capture_time")), *graph_keys
    )
    members = graph.strongly_connected_components(edges, graph_keys).select(
        *graph_keys, "node", "component", "size"
    )
    return members.toDF(*graph_keys, "address", "loop_id", "loop_size")

"""Address, link, path and graph queries on the observed network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import sketches, topology
from fwdlake.analysis.aliases import infer_routers
from fwdlake.analysis.probed_aliases import resolve_routers
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.sources.archive import Archive


def reply_address_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of all reply addresses."""
    return with_hex_addresses(
        topology.build_address_catalog(Archive(spark, data_dir).observations())
    )


def router_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed link with its lifetime and observing agents."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        topology.links(archive.observations(), archive.directives())
    )


def hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily hop-by-hop path from each flow's observations."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        topology.build_hop_paths(archive.observations(), archive.directives())
    )


def router_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the observed network."""
    return with_hex_addresses(
        topology.find_connected_components(Archive(spark, data_dir).observations())
    )


def router_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's hop distance from the nearest agent gateway."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        topology.compute_gateway_distances(archive.observations(), archive.directives())
    )


def router_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank addresses by centrality in the forwarding graph."""
    return with_hex_addresses(topology.rank(Archive(spark, data_dir).observations()))


def forwarding_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that form a forwarding loop for a destination."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        topology.detect_forwarding_loops(archive.observations(), archive.directives())
    )


def approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter links that account for at least 0.1% of all probing."""
    return with_hex_addresses(
        sketches.find_heavy_hitter_links(Archive(spark, data_dir).observations())
    )


def agent_view_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in observed links for each pair of agents."""
    archive = Archive(spark, data_dir)
    return sketches.estimate_agent_overlap(archive.observations(), archive.directives())


def infer_router_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reply addresses into routers."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        infer_routers(
            archive.observations(), archive.directives(), archive.latest_origins()
        )
    )


def probed_router_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into routers when their alias probe replies share a source address or IP ID counter."""
    return with_hex_addresses(
        resolve_routers(Archive(spark, data_dir).table("alias_probes"))
    )

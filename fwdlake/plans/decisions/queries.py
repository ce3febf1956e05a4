"""Queries for building the forwarding-decision table and analyzing each handle's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import sequences, sketches
from fwdlake.analysis.captures import reconcile_source_counts
from fwdlake.analysis.causes import locate_causes
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs.campaign import Campaign
from fwdlake.jobs.decisions import build_decisions, store_hourly_summaries
from fwdlake.model.events import get_connection_events
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive


def compute_fdhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forwarding-decision table by joining observations with their directives."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_decisions(
        warehouse, archive.observations(), archive.directives(), "decisions"
    )
    return with_hex_addresses(warehouse.read("decisions"))


def build_campaign_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directive, observation and decision tables in one run, and reconcile them per agent."""
    archive = Archive(spark, data_dir)
    campaign = Campaign(Warehouse.scratch(spark), "campaign")
    return campaign.build(
        archive.directives(), archive.table("directive_lines"), archive.capture_source()
    )


def fdh_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained and unmatched source row counts before building the decision table."""
    archive = Archive(spark, data_dir)
    return reconcile_source_counts(archive.observations(), archive.directives()).drop(
        "repeated_pd_ids"
    )


def fdh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the decisions, using an approximate distinct handle count to reduce cost."""
    return sketches.summarize_decisions(Archive(spark, data_dir).decisions())


def approx_handle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and estimate distinct handles and near addresses per hour, per day and overall."""
    warehouse = Warehouse.scratch(spark)
    store_hourly_summaries(warehouse, Archive(spark, data_dir).decisions(), "summaries")
    return sketches.roll_up_summaries(warehouse.read("summaries"))


def fdh_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change of next hop."""
    return with_hex_addresses(sequences.switches(Archive(spark, data_dir).decisions()))


def fdh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each handle's next-hop history."""
    return with_hex_addresses(sequences.runs(Archive(spark, data_dir).decisions()))


def fdh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each handle's history."""
    return with_hex_addresses(
        sequences.find_decision_gaps(Archive(spark, data_dir).decisions())
    )


def fdh_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a next-hop stability score for each handle."""
    return with_hex_addresses(
        sequences.compute_stability(Archive(spark, data_dir).decisions())
    )


def fdh_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find handles that leave a next hop and return to it within an hour."""
    return with_hex_addresses(sequences.flaps(Archive(spark, data_dir).decisions()))


def load_balancer_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish load balancing from rerouting at each near address."""
    return with_hex_addresses(
        sequences.classify_load_balancers(Archive(spark, data_dir).decisions())
    )


def switch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of near-simultaneous next-hop changes across multiple handles of one router."""
    return with_hex_addresses(
        sequences.detect_switch_bursts(Archive(spark, data_dir).decisions())
    )


def forwarding_daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a day-over-day diff of added handles, removed handles and changed next hops."""
    return with_hex_addresses(
        sequences.diff_daily_next_hops(Archive(spark, data_dir).decisions())
    )


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of next-hop run duration per agent and IP version."""
    return sequences.compute_run_duration_quantiles(
        Archive(spark, data_dir).decisions()
    )


def locate_route_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hour's next-hop changes to a router, network, agent or load balancer."""
    archive = Archive(spark, data_dir)
    connections_df = get_connection_events(archive.table("event_lines"))
    return locate_causes(
        archive.observations(),
        archive.directives(),
        archive.latest_origins(),
        connections_df,
    )

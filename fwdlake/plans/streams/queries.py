"""Replay the archive through the incremental jobs in batches and read their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs.handle_state import HandleState
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive
from fwdlake.streaming.base import StreamJob
from fwdlake.streaming.connection_state import ConnectionState
from fwdlake.streaming.ingest import DecisionIngest
from fwdlake.streaming.link_discovery import LinkDiscovery
from fwdlake.streaming.replay import split_into_batches, replay
from fwdlake.streaming.reply_windows import ReplyWindows
from fwdlake.streaming.switch_counts import SwitchCounts


def _replay_captures(job: StreamJob, archive: Archive) -> DataFrame:
    return replay(job, archive.table("captures").drop("row_pos"), "interval_start")


def upsert_fdh_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each handle's current next hop as batches of capture files arrive."""
    archive = Archive(spark, data_dir)
    state = HandleState(Warehouse.scratch(spark), "handles")
    for batch_df in split_into_batches(archive.table("captures"), "file_path"):
        state.apply(batch_df, archive.directives())
    return with_hex_addresses(state.read())


def stream_fdh_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming captures to forwarding decisions, deduplicating redelivered observations."""
    archive = Archive(spark, data_dir)
    job = DecisionIngest(Warehouse.scratch(spark), "decisions", archive.directives())
    return with_hex_addresses(_replay_captures(job, archive))


def stream_agent_reply_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each agent's volume, replies and delay in sliding windows as captures arrive."""
    archive = Archive(spark, data_dir)
    return _replay_captures(
        ReplyWindows(Warehouse.scratch(spark), "windows", archive.directives()), archive
    )


def stream_fdh_switch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of next-hop switches per handle as captures arrive."""
    archive = Archive(spark, data_dir)
    job = SwitchCounts(Warehouse.scratch(spark), "switches", archive.directives())
    return with_hex_addresses(_replay_captures(job, archive))


def stream_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly discovered links per hour."""
    return _replay_captures(
        LinkDiscovery(Warehouse.scratch(spark), "links"), Archive(spark, data_dir)
    )


def stream_agent_connection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each agent's connection state from event log files, which may arrive out of order."""
    job = ConnectionState(Warehouse.scratch(spark), "connections")
    return with_hex_addresses(
        replay(job, Archive(spark, data_dir).table("event_lines"), "file_name")
    )

"""Streaming job that tracks each agent's connection status and address from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.model.events import (
    LOG_ORDER,
    get_connection_events,
    get_invalid_connection_lines,
)
from fwdlake.sinks.incremental import BatchTable, VersionedTable, hash_shard
from fwdlake.sinks.warehouse import Warehouse, quarantine_table_name
from fwdlake.streaming.base import StreamJob


def _per_agent(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("connects", "disconnects"))
    return rows.groupBy("agent_id").agg(*counts, F.max("newest").alias("newest"))


class ConnectionState(StreamJob):
    """Maintains one row per agent with its latest event by event time, so late data never overwrites newer state."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.table = VersionedTable(self.location)
        self.quarantine = BatchTable(warehouse.location(quarantine_table_name(name)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        self.quarantine.add(batch_id, get_invalid_connection_lines(batch_df))
        updates_df = get_connection_events(batch_df).select(
            "agent_id",
            F.col("connected").cast("int").alias("connects"),
            (~F.col("connected")).cast("int").alias("disconnects"),
            F.struct("event_time", *LOG_ORDER, "agent_address").alias("newest"),
        )
        self.table.upsert(batch_id, updates_df, _per_agent, hash_shard("agent_id"))

    def read(self) -> DataFrame:
        latest_event = F.col("newest")
        return self.table.read().select(
            "agent_id",
            "connects",
            "disconnects",
            latest_event["event_time"].alias("last_event_time"),
            latest_event["agent_address"].isNotNull().alias("connected"),
            latest_event["agent_address"].alias("current_address"),
        )

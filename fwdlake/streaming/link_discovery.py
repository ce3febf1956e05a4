"""Streaming job that tracks when each link was first seen, to detect when a campaign stops discovering new links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.times import DAY, HOUR, period_index, period_start
from fwdlake.model.observations import (
    LINK_KEY,
    filter_link_observations,
    with_capture_time,
)
from fwdlake.operators.ordered import Ordering, with_running_total
from fwdlake.sinks.incremental import BatchTable, VersionedTable, hash_shard
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.streaming.base import StreamJob


def _aggregate_by_link(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LINK_KEY).agg(F.min("discovered").alias("discovered"))


class LinkDiscovery(StreamJob):
    """Maintains each link's `discovered` time in the table, and the hours it was observed in `<name>_hours`."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.links = VersionedTable(self.location)
        self.link_hours = BatchTable(warehouse.location(f"{name}_hours"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.links.has_applied(batch_id):
            return
        hour = period_start("capture_time", HOUR).alias("hour_start")
        observations = filter_link_observations(with_capture_time(batch_df))
        self.link_hours.add(
            batch_id,
            observations.groupBy(*LINK_KEY, hour).agg(
                F.min("capture_time").alias("first_seen")
            ),
        )
        updates_df = self.link_hours.read_batch(batch_id).select(
            *LINK_KEY, F.col("first_seen").alias("discovered")
        )
        self.links.upsert(
            batch_id, updates_df, _aggregate_by_link, hash_shard("near_addr")
        )

    def read(self) -> DataFrame:
        """Return hourly counts of distinct and newly discovered links, with a running total of discovered links."""
        seen_counts = (
            self.link_hours.read()
            .groupBy("hour_start")
            .agg(F.count_distinct(*LINK_KEY).alias("seen_links"))
        )
        new_counts = (
            self.links.read()
            .groupBy(period_start("discovered", HOUR).alias("hour_start"))
            .agg(F.count("*").alias("new_links"))
        )
        hourly_counts = (
            seen_counts.join(new_counts, "hour_start", "left")
            .fillna(0)
            .withColumn("day", period_index("hour_start", DAY))
        )
        return with_running_total(
            hourly_counts,
            Ordering((), ("day",), ("hour_start",)),
            F.col("new_links"),
            "total_links",
        ).drop("day")

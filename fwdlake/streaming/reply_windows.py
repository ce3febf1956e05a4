"""Streaming job that monitors each agent's observation count, reply counts and transit delay over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import is_usable
from fwdlake.functions.times import DAY, period_index
from fwdlake.model.observations import join_directives, with_capture_time
from fwdlake.sinks.incremental import VersionedTable
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.streaming.base import StreamJob

_COUNT_COLUMNS = ("observations", "near_replies", "far_replies")


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return rows.groupBy("agent_id", "window_start").agg(
        *counts, F.max("max_transit_s").alias("max_transit_s")
    )


class ReplyWindows(StreamJob):
    """Maintains one row per agent and window. Windows never close, so late data still updates its event-time windows."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        directives: DataFrame,
        window_duration: str = "15 minutes",
        slide_duration: str = "5 minutes",
    ):
        super().__init__(warehouse, name)
        self.directives = directives
        self.window = F.window("capture_time", window_duration, slide_duration)
        self.table = VersionedTable(self.location)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        updates_df = join_directives(
            with_capture_time(batch_df), self.directives, ["agent_id"]
        ).select(
            "agent_id",
            self.window["start"].alias("window_start"),
            F.lit(1).alias("observations"),
            is_usable("near_reply_addr").cast("int").alias("near_replies"),
            is_usable("far_reply_addr").cast("int").alias("far_replies"),
            F.col("fie_transit_s").alias("max_transit_s"),
        )
        self.table.upsert(
            batch_id,
            updates_df,
            _aggregate_by_window,
            period_index("window_start", DAY),
        )

    def read(self) -> DataFrame:
        return self.table.read()

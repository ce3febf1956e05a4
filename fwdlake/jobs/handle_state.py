"""Incrementally update each handle's current next hop from batches of capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.model.observations import to_decisions, with_capture_time
from fwdlake.operators.lineage import materialize_with_count
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import HANDLE_KEY
from fwdlake.sinks.incremental import VersionedTable, hash_shard
from fwdlake.sinks.warehouse import Warehouse


def _aggregate_by_handle(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*HANDLE_KEY).agg(
        F.sum("observations").alias("observations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("latest_reply").alias("latest_reply"),
    )


class HandleState:
    """A state table with one row per handle, stored together with the list of processed files.

    Every column is merged by sum, min or max, so the result is independent of batching and file order. The state
    and file list are committed in a single rename, so an interrupted run cannot lose or double-count a file.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = VersionedTable(warehouse.location(name))

    def apply(self, captures: DataFrame, directives: DataFrame) -> int:
        """Merge a batch of complete capture files into the state and return the number of new files."""
        version = self.table.latest()
        input_files = captures.select("file_path").distinct()
        new_files, new_count = materialize_with_count(
            input_files
            if version is None
            else input_files.subtract(self.applied_files())
        )
        if new_count == 0 and version is not None:
            return 0
        new_captures = with_capture_time(
            lookup_join(captures, new_files, ["file_path"], "left_semi", new_count)
        )
        last_seen = F.max("capture_time")
        latest_reply = F.struct(last_seen.alias("capture_time"), "pd_id", "far_addr")
        updates = (
            to_decisions(new_captures, directives)
            .groupBy(*HANDLE_KEY, "pd_id", "far_addr")
            .agg(
                F.count("*").alias("observations"),
                F.min("capture_time").alias("first_seen"),
                last_seen.alias("last_seen"),
                F.when(F.col("far_addr").isNotNull(), latest_reply).alias(
                    "latest_reply"
                ),
            )
            .drop("pd_id", "far_addr")
        )
        files = self.table.with_stored(new_files, "files")
        self.table.upsert(
            0 if version is None else version + 1,
            updates,
            _aggregate_by_handle,
            hash_shard("agent_id"),
            files=files,
        )
        return new_count

    def applied_files(self) -> DataFrame:
        return self.table.read("files")

    def read(self) -> DataFrame:
        """Return each handle's observation count, first and last seen times, and latest known next hop."""
        latest_reply = F.col("latest_reply")
        next_hop_columns = {
            "current_far_addr": latest_reply["far_addr"],
            "current_far_time": latest_reply["capture_time"],
        }
        return self.table.read().withColumns(next_hop_columns).drop("latest_reply")

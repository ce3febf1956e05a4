"""Streaming job that converts incoming capture files into forwarding decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.model.observations import (
    DIRECTIVE_LOOKUP_COLUMNS,
    project_decisions,
    join_directives,
    with_capture_time,
)
from fwdlake.operators.lineage import ScratchSpace
from fwdlake.sinks.incremental import BatchTable
from fwdlake.sinks.warehouse import Warehouse, quarantine_table_name
from fwdlake.streaming.base import StreamJob


class DecisionIngest(StreamJob):
    """Appends decisions to the table, and observations with no matching directive to `<name>_quarantine`.

    Duplicate deliveries of an observation land in the same capture file, and file sources never split a file
    across micro-batches. Deduplicating within each micro-batch is therefore sufficient and requires no state.
    """

    def __init__(self, warehouse: Warehouse, name: str, directives: DataFrame):
        super().__init__(warehouse, name)
        self.directives = directives
        self.decisions = BatchTable(self.location)
        self.unmatched = BatchTable(warehouse.location(quarantine_table_name(name)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup_df = self.directives.withColumn("is_known", F.lit(True))
        lookup_columns = [*DIRECTIVE_LOOKUP_COLUMNS, "is_known"]
        with ScratchSpace(batch_df.sparkSession) as scratch:
            # Deduplicate the batch in a single shuffle and reuse the result for both tables.
            joined_df = scratch.store(
                join_directives(
                    batch_df.drop("row_pos"),
                    lookup_df,
                    lookup_columns,
                    "left",
                    drop_copies=True,
                )
            )
            self.unmatched.add(
                batch_id,
                joined_df.filter(F.col("is_known").isNull()).drop(*lookup_columns),
            )
            self.decisions.add(
                batch_id,
                project_decisions(with_capture_time(joined_df.filter("is_known"))),
            )

    def read(self) -> DataFrame:
        return self.decisions.read()

"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fwdlake.errors import InvalidInputError
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.feeds import Feed


class StreamJob(ABC):
    """Maintains the table `name`. The checkpoint is stored in the warehouse, so a restarted job resumes from it."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.location = warehouse.location(name)
        self._progress = warehouse.root / "_progress" / name

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables, unless it has already been applied."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _apply_sized(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch with parallelism scaled to its row count, since triggers limit only the file count."""
        with scale_parallelism(batch_df.sparkSession, batch_df.count()):
            self.apply(batch_df, batch_id)

    def start(self, feed: Feed, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as "1 minute"; if omitted, process available data and stop."""
        if self.location.exists() and not self._progress.exists():
            # Without the checkpoint, batch IDs would restart and new batches would be skipped as already applied.
            raise InvalidInputError(
                f"{self.location} exists, but not the record of the stream that made it"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            feed.arrivals.writeStream.option("checkpointLocation", self._progress.path)
            .trigger(**trigger)
            .foreachBatch(
                lambda arrivals, batch_id: self._apply_sized(
                    feed.rows_of(arrivals), batch_id
                )
            )
            .start()
        )

    def catch_up(self, feed: Feed) -> DataFrame:
        """Process all available data and return the result."""
        self.start(feed).awaitTermination()
        return self.read()

"""Backfill an incremental job by replaying an archived table in its original file arrival order."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.locations import Location
from fwdlake.operators.lineage import new_scratch_path
from fwdlake.sources.feeds import Feed
from fwdlake.streaming.base import StreamJob

ARRIVALS_PER_BATCH = 48


def split_into_batches(
    df: DataFrame, arrival_column: str, per_batch: int = ARRIVALS_PER_BATCH
) -> list[DataFrame]:
    """Split rows into batches of up to `per_batch` distinct values of `arrival_column`, which is constant per file.

    No data is copied: each batch is a range filter pushed down to the scan. An empty table still yields one batch.
    """
    arrival_values = (
        df.select(arrival_column)
        .distinct()
        .toArrow()
        .sort_by(arrival_column)[arrival_column]
        .to_pylist()
    )
    return [
        df.filter(F.col(arrival_column).between(chunk[0], chunk[-1]))
        for chunk in batched(arrival_values, per_batch)
    ] or [df]


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_column: str,
    per_batch: int = ARRIVALS_PER_BATCH,
) -> DataFrame:
    """Stream the batches from `split_into_batches` through the job, one per trigger, and return its result."""
    spark = df.sparkSession
    batches = split_into_batches(df, arrival_column, per_batch)
    with Location(spark, new_scratch_path(spark)).staging() as marker_dir:
        for batch_index in range(len(batches)):
            (marker_dir / f"{batch_index:012d}").write_text(str(batch_index))
        marker_stream = spark.readStream.option("maxFilesPerTrigger", 1).text(
            marker_dir.escaped
        )
        return job.catch_up(
            Feed(marker_stream, lambda marker_df: batches[int(marker_df.first().value)])
        )

"""Vectorised detection of sorted runs, used to validate merged output."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each contiguous sorted run within a segment to its first row.

    Adds the run's row count (`rows`), `last_pd_id` and `last_time` as columns.
    """
    for batch in filter(len, batches):
        deltas = {name: np.diff(batch[name].to_numpy()) for name in batch.schema.names}
        is_adjacent = (
            (deltas["output_no"] == 0)
            & (deltas["part"] == 0)
            & (deltas["place"] == 1)
            & (deltas["segment"] == 0)
        )
        is_sorted = (deltas["pd_id"] > 0) | (
            (deltas["pd_id"] == 0) & (deltas["capture_time"] >= 0)
        )
        run_starts = np.flatnonzero(np.append(True, ~(is_adjacent & is_sorted)))
        run_ends = np.append(run_starts[1:], len(batch)) - 1
        yield (
            batch.take(run_starts)
            .append_column("rows", pa.array(run_ends - run_starts + 1))
            .append_column("last_pd_id", batch["pd_id"].take(run_ends))
            .append_column("last_time", batch["capture_time"].take(run_ends))
        )

"""Running Python on Arrow batches inside tasks, with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fwdlake.locations import Location
from fwdlake.operators.lineage import new_scratch_path

Batches = Iterable[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors once, so that it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for file in package.rglob("*.py"):
            archive.writestr(
                file.relative_to(package.parent).as_posix(), file.read_bytes()
            )
    target = (
        Location(spark, new_scratch_path(spark))
        / f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, work: Callable[..., Iterable], schema: str, **arguments: object
) -> DataFrame:
    """Run `work(batches, **arguments)` on each partition. It yields tuples of columns in the order of `schema`."""
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for columns in work(
            (batch for batch in batches if batch.num_rows), **arguments
        ):
            yield pa.record_batch(list(columns), schema=arrow_fields)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, fields)


def slices(batches: Batches, column: str, most_bytes: int = 1 << 20) -> Batches:
    """Cut batches so that a slice holds about `most_bytes` of a text column, plus at most one long text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most_bytes)) + 1
        for start, stop in pairwise([0, *cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Batches, column: str) -> Iterator[tuple]:
    """The rows as tuples, converted a slice of the text column at a time."""
    for batch in slices(batches, column):
        yield from zip(*(values.to_pylist() for values in batch.columns))


def build_list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """An array column whose rows take their lengths' worth of `values` in turn."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), values)

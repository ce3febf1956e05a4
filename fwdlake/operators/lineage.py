"""Fault-tolerant materialization of intermediate results that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.locations import Location
from fwdlake.session import temporarily


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    On a cluster, `spark.checkpoint.dir` is required. A local session falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise InvalidInputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fwdlake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fwdlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its plan contains a shuffle join, so that it is cheap to scan repeatedly."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    return (
        materialize(rows)
        if "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        else rows
    )


def _materialize_and_observe(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = keep(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate metric computed in the same job."""
    return _materialize_and_observe(materialize, rows, metric)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    return materialize_with_metric(rows, F.count("*"))


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    # Upstream shuffle files are no longer needed once the write is committed.
    with temporarily(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, for compact storage, column pruning and size statistics."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


class ScratchSpace:
    """Context manager that stores intermediate tables in a new checkpoint subdirectory and deletes it on exit.

    Results needed after the `with` block must be persisted inside it with `materialize_as_parquet` or `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Location(spark, new_scratch_path(spark))
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove_own()

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        return _write_and_read_back(
            rows, f"{self._folder}/{next(self._numbers)}", partition_by
        )

    def store_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        return _materialize_and_observe(self.store, rows, metric)

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        return self.store_measured(rows, F.count("*"))

"""Scale parallelism with the row count to keep the number of rows per task bounded."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from fwdlake.session import temporarily

# Config key and default for the target number of rows per sort, join or aggregation task.
TASK_ROWS_CONF = ("spark.fwdlake.taskRows", "500000")

_PARTITION_COUNT_CONF_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)


def scale_parallelism(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that raises scan and shuffle parallelism to fit `row_count`, never lowering it.

    Spark sizes tasks by compressed bytes, but repetitive data needs far more memory when sorted or hashed.
    Only actions run inside the `with` block are affected, not lazy DataFrames evaluated after it exits.
    """
    target_partitions = math.ceil(row_count / int(spark.conf.get(*TASK_ROWS_CONF)))
    default_parallelism = spark.sparkContext.defaultParallelism
    keys_to_override = (
        key
        for key in _PARTITION_COUNT_CONF_KEYS
        if int(spark.conf.get(key, None) or default_parallelism) < target_partitions
    )
    return temporarily(spark, dict.fromkeys(keys_to_override, str(target_partitions)))

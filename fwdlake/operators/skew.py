"""Skewed key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fwdlake.operators.lineage import materialize_with_count

# Config key and default for the maximum number of rows per key that a single task should process.
GROUP_ROWS_CONF = ("spark.fwdlake.groupRows", "200000")

_SAMPLES_PER_HEAVY_KEY = 100
_MAX_BROADCAST_HEAVY_KEYS = 1_000_000


def _estimate_value_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 8 + sum(_estimate_value_bytes(field.dataType) for field in data_type)
    return 32 if isinstance(data_type, StringType | BinaryType | ArrayType) else 8


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether a narrow DataFrame with `row_count` rows fits within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return row_count * _estimate_value_bytes(df.schema) <= threshold


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(*GROUP_ROWS_CONF))


def _broadcast_if_small(heavy_keys_df: DataFrame, key_count: int) -> DataFrame:
    """Broadcast a heavy-key table under a dedicated size limit, since a shuffle join on these keys would be skewed."""
    return (
        F.broadcast(heavy_keys_df)
        if key_count <= _MAX_BROADCAST_HEAVY_KEYS
        else heavy_keys_df
    )


class HeavyKeys:
    """Skewed keys with too many rows for a single task, stored as a DataFrame of any size. Falsy if there are none.

    Row counts are estimated in one sampling pass. The estimates affect only partitioning, never query results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._types = {key: rows.schema[key].dataType for key in keys}
        max_group_rows = get_max_group_rows(rows.sparkSession)
        sample_threshold = min(_SAMPLES_PER_HEAVY_KEY, max_group_rows)
        self._table, self._count = materialize_with_count(
            rows.select(*keys)
            .sample(sample_threshold / max_group_rows, seed=0)
            .groupBy(F.xxhash64(*keys).alias("_key_hash"))
            .count()
            .filter(F.col("count") >= sample_threshold)
            .select(
                "_key_hash", F.ceil(F.col("count") / sample_threshold).alias("_tasks")
            )
        )

    def __bool__(self) -> bool:
        return self._count > 0

    def with_tasks(self, rows: DataFrame) -> DataFrame:
        """Add `_tasks`, the number of tasks needed for the row's key; null if the key is not skewed."""
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(data_type) for key, data_type in self._types.items())
        )
        heavy_keys_df = _broadcast_if_small(self._table, self._count)
        return (
            rows.withColumn("_key_hash", key_hash)
            .join(heavy_keys_df, "_key_hash", "left")
            .drop("_key_hash")
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a narrow lookup table with few rows per key.

    The lookup table is counted, unless `table_rows` provides an upper bound, and broadcast if it is small enough.
    Otherwise both sides are shuffled: each heavy key is salted in proportion to its row count, and its lookup rows
    are replicated for every salt value. `how` is "inner", "left", "left_semi" or "left_anti".
    With `drop_copies`, `rows` is deduplicated, which adds no extra shuffle to a shuffle join.
    """

    def maybe_deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.repartition(*partition_cols).distinct() if drop_copies else df

    if can_broadcast(
        lookup_df, lookup_df.count() if table_rows is None else table_rows
    ):
        return (rows.distinct() if drop_copies else rows).join(
            F.broadcast(lookup_df), list(join_keys), how
        )
    heavy_keys = HeavyKeys(rows, join_keys)
    if not heavy_keys:
        return maybe_deduplicate(rows, *join_keys).join(lookup_df, list(join_keys), how)
    salt_count = F.coalesce("_tasks", F.lit(1))
    # Salt by input partition ID, which distributes even exact duplicates and is stable across retries.
    # When deduplicating, salt by row hash instead so that duplicates land in the same partition.
    salt = F.xxhash64(*rows.columns) if drop_copies else F.spark_partition_id()
    salted_df = heavy_keys.with_tasks(rows.withColumn("_salt", salt))
    salted_df = maybe_deduplicate(
        salted_df.withColumn("_salt", F.pmod("_salt", salt_count)).drop("_tasks"),
        *join_keys,
        "_salt",
    )
    replicated_df = (
        heavy_keys.with_tasks(lookup_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .drop("_tasks")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def grid_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two deduplicated DataFrames whose join keys may be skewed on both sides.

    For each skewed key, both sides are hashed into buckets, and each task joins one pair of left and right buckets.
    """
    rows_per_bucket = math.isqrt(get_max_group_rows(left_df.sparkSession))
    tagged_keys_df = left_df.select(*join_keys, F.lit(True).alias("_is_left")).union(
        right_df.select(*join_keys, F.lit(False))
    )
    bucket_counts = F.array(
        *(
            F.ceil(F.count_if(F.col("_is_left") == is_left) / rows_per_bucket)
            for is_left in (True, False)
        )
    )
    bucket_counts_df = tagged_keys_df.groupBy(*join_keys).agg(
        bucket_counts.alias("_bands")
    )
    bucket_counts_df, heavy_key_count = materialize_with_count(
        bucket_counts_df.filter(F.col("_bands")[0] * F.col("_bands")[1] > 1)
    )

    def salt_and_replicate(
        rows: DataFrame, this_side: int, other_side: int
    ) -> DataFrame:
        this_bucket_count, other_bucket_count = (
            F.coalesce(F.col("_bands")[side], F.lit(1))
            for side in (this_side, other_side)
        )
        return (
            rows.join(
                _broadcast_if_small(bucket_counts_df, heavy_key_count),
                list(join_keys),
                "left",
            )
            .withColumn(
                f"_band_{this_side}",
                F.pmod(F.xxhash64(*rows.columns), this_bucket_count),
            )
            .withColumn(
                f"_band_{other_side}",
                F.explode(F.sequence(F.lit(0), other_bucket_count - 1)),
            )
            .drop("_bands")
        )

    bucket_cols = ["_band_0", "_band_1"]
    return (
        salt_and_replicate(left_df, 0, 1)
        .join(salt_and_replicate(right_df, 1, 0), [*join_keys, *bucket_cols])
        .drop(*bucket_cols)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small or unsplittable files to parallelize expensive per-row processing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    split_count = df.rdd.getNumPartitions()
    # Spark creates one split per core even for a small file, but a single row group is read by only one split.
    has_low_parallelism = (
        split_count <= parallelism
        and min(split_count, len(df.inputFiles()) or split_count) * 2 <= parallelism
    )
    return df.repartition(parallelism) if has_low_parallelism else df

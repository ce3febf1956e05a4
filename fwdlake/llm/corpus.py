"""Shared helpers for corpus operators: table reads, row keys, sampling and deduplication."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake.locations import Location
from fwdlake.operators.lineage import materialize_as_parquet


def read_table(spark: SparkSession, data_dir: str | PathLike, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").escaped)


def coalesce_to_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate IDs. Keys sort by ID, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(coalesce_to_empty()).alias("text_hash"),
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Return a deterministic uniform sample of at most `max_rows` rows for model training."""
    random_value = deterministic_uniform(*key_cols)
    return (
        df.filter(random_value * df.count() <= 1.1 * max_rows + 100)
        .orderBy(random_value)
        .limit(max_rows)
    )


def join_texts(
    texts_df: DataFrame, keys_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join text rows to a narrow key table using a shuffle hash join.

    The key table grows with the corpus, so it is never broadcast. Each task builds a hash table from its partition of
    the keys and streams the text rows, which avoids sorting them.
    """
    return texts_df.join(keys_df.hint("shuffle_hash"), on, how)


def deduplicate_by_group(docs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep only the canonical document of each duplicate group, preserving all columns.

    `members_df` holds each document's `row` key, the key of its group's canonical row (`keeper`) and the `group_size`.
    If the canonical row itself is duplicated, one copy is kept.
    """
    duplicates_df = materialize_as_parquet(
        members_df.filter(F.col("group_size") > 1)
        .groupBy("row", (F.col("row") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_df = docs_df.select(F.struct("*").alias("doc"), row_key().alias("row"))
    deduplicated_df = join_texts(keyed_df, duplicates_df, "row", "left_anti")
    repeated_canonical_df = duplicates_df.filter("stays")
    if not repeated_canonical_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            join_texts(
                keyed_df, repeated_canonical_df, "row", "left_semi"
            ).dropDuplicates(["row"])
        )
    return deduplicated_df.select("doc.*")

"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame functions only.

Each text is keyed by a 64-bit hash of its normalised bytes. A directory maps key prefixes to buckets and doubles
whenever a bucket exceeds its capacity and has to split (Fagin et al., 1979). Each bucket is a key range processed by
one task, which resolves collisions by chaining and comparing bytes, so equality never depends on the hash alone.
Splitting cannot shrink a bucket skewed by duplicates. Such a bucket gets overflow pages, each with its own task, and
only one partial aggregate per text and page is merged afterwards. Every text is shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.functions.columns import total
from fwdlake.llm.corpus import deduplicate_by_group, coalesce_to_empty, row_key
from fwdlake.operators.lineage import ScratchSpace, materialize_as_parquet

# Cap the directory at 2 ** 20 slots so that it can be broadcast. Beyond that, buckets grow instead.
_MAX_DEPTH = 20
_ENTRY_BYTES = 64


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space, treating null as empty."""
    # Most runs are already a single space, so the pattern skips them.
    return F.regexp_replace(
        coalesce_to_empty(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " "
    )


def _slot(depth: int) -> Column:
    return F.shiftright("cell", _MAX_DEPTH - depth).alias("slot")


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index whose directory and pages are stored in the session's shared folder.

    `directory` has 2 ** `depth` slots, each with its `bucket` and that bucket's `local_depth`, `first_page` and page
    count (`pages`). `entries` has one row per page and distinct text, with its hash `key`, its position in the
    collision `chain` and the keys of the `rows` that contain it.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame

    def members(self) -> DataFrame:
        """Return each document's `row` key, canonical row key (`keeper`), `group_size` and `text_sha256`."""
        entry_key = ["page", "key", "chain"]
        text_key = ["key", "overflow"]
        output_cols = [
            F.explode("rows").alias("row"),
            "keeper",
            "group_size",
            "text_sha256",
        ]
        overflow_df = self.entries.filter(F.col("overflow").isNotNull())
        groups_df = overflow_df.groupBy(*text_key).agg(
            F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )
        entry_groups_df = (
            overflow_df.select(*entry_key, "overflow")
            .join(groups_df, text_key)
            .drop("overflow")
        )
        merged_overflow_df = overflow_df.drop("keeper", "group_size").join(
            entry_groups_df, entry_key
        )
        return (
            self.entries.filter(F.col("overflow").isNull())
            .select(*output_cols)
            .union(merged_overflow_df.select(*output_cols))
        )


def _grow_directory(
    cells_df: DataFrame, depth: int, capacity: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Repeatedly double the directory, splitting only overfull buckets, until no further split would help."""
    slot = F.col("slot")
    needs_split = F.col("splits").isNotNull()
    directory_df = cells_df.sparkSession.range(0, 1 << depth, 1, 1).select(
        F.col("id").alias("slot"),
        F.col("id").alias("bucket"),
        F.lit(depth).alias("local_depth"),
    )
    while depth < _MAX_DEPTH:
        # A cell cannot be split, so cap its load at a quarter of a bucket and leave the excess to overflow pages.
        slot_loads_df = cells_df.groupBy(_slot(depth)).agg(
            F.sum(F.least("load", F.lit(capacity // 4))).alias("splits")
        )
        overfull_df, overfull_count = scratch.store_counted(
            slot_loads_df.filter(F.col("splits") > capacity)
        )
        if not overfull_count:
            break
        directory_df = (
            directory_df.join(F.broadcast(overfull_df), "slot", "left")
            .withColumn("slot", F.explode(F.array(2 * slot, 2 * slot + 1)))
            .select(
                slot,
                F.when(needs_split, slot)
                .otherwise(2 * F.col("bucket"))
                .alias("bucket"),
                (F.col("local_depth") + needs_split.cast("int")).alias("local_depth"),
            )
        )
        depth += 1
    return directory_df, depth


def _with_pages(
    directory_df: DataFrame, cells_df: DataFrame, depth: int, capacity: int
) -> DataFrame:
    """Assign each bucket a range of page numbers in key order. Empty buckets get no pages."""
    pages_df = (
        cells_df.select(_slot(depth), "load")
        .join(F.broadcast(directory_df), "slot")
        .groupBy("bucket")
        .agg(F.ceil(F.sum("load") / capacity).alias("pages"))
        .withColumn(
            "first_page", F.sum("pages").over(Window.orderBy("bucket")) - F.col("pages")
        )
    )
    return directory_df.join(F.broadcast(pages_df), "bucket", "left")


def _build_entries(
    keyed_df: DataFrame, directory_df: DataFrame, depth: int
) -> DataFrame:
    """Build index entries by repartitioning texts by page and grouping on hash key and exact bytes."""
    page_count = (
        directory_df.agg(F.max(F.col("first_page") + F.col("pages"))).first()[0] or 1
    )
    page = (F.col("first_page") + F.pmod("draw", "pages")).cast("int")
    return (
        keyed_df.select(
            "*", _slot(depth), F.xxhash64("row", F.spark_partition_id()).alias("draw")
        )
        .join(F.broadcast(directory_df), "slot", "left")
        .select("row", "key", "bytes", "pages", page.alias("page"))
        .repartitionById(page_count, "page")
        .groupBy("key", "page", "pages", "bytes")
        .agg(F.collect_list("row").alias("rows"))
        .select(
            "page",
            "key",
            F.row_number()
            .over(Window.partitionBy("key", "page").orderBy("bytes"))
            .alias("chain"),
            F.sha2("bytes", 256).alias("text_sha256"),
            "rows",
            F.array_min("rows").alias("keeper"),
            F.size("rows").cast("bigint").alias("group_size"),
            F.when(F.col("pages") > 1, F.col("bytes")).alias("overflow"),
        )
    )


def build_index(
    docs_df: DataFrame, bucket_bytes: int = 32 << 20, key_bits: int = 64
) -> HashIndex:
    """Index all documents. Bucket and key sizes do not affect results, but short keys cause long collision chains."""
    keyed_df = (
        docs_df.select(
            row_key().alias("row"), normalised_text().cast("binary").alias("bytes")
        )
        .withColumn("key", F.xxhash64("bytes").bitwiseAND(F.lit(-1 << (64 - key_bits))))
        .withColumn("cell", F.shiftrightunsigned("key", 64 - _MAX_DEPTH))
    )
    with ScratchSpace(docs_df.sparkSession) as scratch:
        cell_bytes = F.sum(F.length("bytes") + _ENTRY_BYTES).alias("load")
        cells_df, total_bytes = scratch.store_measured(
            keyed_df.groupBy("cell").agg(cell_bytes), total("load")
        )
        bytes_per_core = (
            total_bytes // docs_df.sparkSession.sparkContext.defaultParallelism
        )
        capacity = max(
            min(bucket_bytes, bytes_per_core),
            2 * total_bytes >> _MAX_DEPTH,
            4 * _ENTRY_BYTES,
        )
        # Skip lower depths, where the average bucket would exceed its capacity.
        min_depth = int(math.log2(max(1, total_bytes // capacity)))
        directory_df, depth = _grow_directory(cells_df, min_depth, capacity, scratch)
        directory_df = materialize_as_parquet(
            _with_pages(directory_df, cells_df, depth, capacity)
        )
    return HashIndex(
        depth,
        directory_df,
        materialize_as_parquet(_build_entries(keyed_df, directory_df, depth)),
    )


def exact_duplicates(docs_df: DataFrame, **index_options: int) -> DataFrame:
    """Return each row's `doc_id`, canonical ID (`keep_id`), `group_size`, `kept` flag and `text_sha256`.

    Texts are compared by `normalised_text`; null and empty texts form one group. The smallest ID is kept, and a null
    ID only if its group has no other. Repeated rows are each counted and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    doc_id = F.col("row.doc_id")
    keep_id = F.col("keeper.doc_id")
    is_canonical = doc_id.eqNullSafe(keep_id).alias("kept")
    members_df = build_index(docs_df, **index_options).members()
    return members_df.select(
        doc_id, keep_id.alias("keep_id"), "group_size", is_canonical, "text_sha256"
    )


def drop_exact_duplicates(docs_df: DataFrame, **index_options: int) -> DataFrame:
    """Deduplicate to one row per text, as chosen by `exact_duplicates`, preserving all columns."""
    return deduplicate_by_group(
        docs_df, build_index(docs_df, **index_options).members()
    )

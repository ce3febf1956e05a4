"""Near-duplicate detection using circulant MinHash LSH, exact Jaccard verification and connected components.

1. Documents with the same shingle set are collapsed into one *node*, so exact duplicates add no further work.
2. Nodes that match in an LSH band share a bucket. Buckets with the same minimum node form a *cell*.
3. Each cell is split into slightly overlapping blocks of bounded size. A task compares the full sets within a block and
   returns only a spanning forest of the edges. This fully resolves small cells and connects most of any large group.
4. Multi-block cells may still have edges between components. A node can have such an edge only if enough of its
   shingles occur in other components. This exact bound prunes, in linear time, pages that only share boilerplate and
   heavily edited copies. The remaining blocks are compared pairwise, except within the cell's largest component.

No task holds more than two blocks, no candidate pair that could change a component is skipped, and only spanning
forest edges are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import total
from fwdlake.llm import minhash
from fwdlake.llm.components import find_component_roots, min_component_labels
from fwdlake.llm.corpus import (
    join_texts,
    deduplicate_by_group,
    coalesce_to_empty,
    row_key,
)
from fwdlake.llm.workers import (
    Batches,
    iter_rows,
    build_list_array,
    map_batches,
    slices,
)
from fwdlake.operators.lineage import ScratchSpace, materialize_as_parquet
from fwdlake.operators.skew import lookup_join

_ROW_KEY_SCHEMA = "row struct<unnamed boolean, doc_id bigint, text_hash bigint>"
_SHINGLES_PER_SHARD = 1_000_000
# A shingle found in more than this many nodes of a batch is treated as shared, so that it cannot skew its shard.
_COMMON_SHINGLE_THRESHOLD = 16
_NO_OWNER = -1
# One in this many nodes is also assigned to a second block, which connects the blocks of a large group.
_BRIDGE_INTERVAL = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH candidate generation settings.

    A pair with Jaccard similarity s shares no band with probability (1 - s ** `rows_per_band`) ** `bands`. With the
    defaults, this false negative rate is 3 in 10 million at the threshold and falls quickly above it. `block_nodes` and
    `block_shingles` limit the average block size and do not affect the results.
    """

    percent: int = 75
    words_per_shingle: int = 5
    bands: int = 40
    rows_per_band: int = 4
    seed: int = 0
    block_nodes: int = 128
    block_shingles: int = 1 << 18

    def __post_init__(self):
        sizes = (
            self.words_per_shingle,
            self.bands,
            self.rows_per_band,
            self.block_nodes,
            self.block_shingles,
        )
        if not 0 < self.percent <= 100 or min(sizes) < 1:
            raise InvalidInputError(
                "the similarity must be from 1 to 100 percent, and all sizes positive"
            )

    def share_of_a_block(self) -> Column:
        shingle_fraction = F.least(
            F.col("n_shingles") / self.block_shingles, F.lit(0.5)
        )
        return F.greatest(shingle_fraction, F.lit(1 / self.block_nodes))

    def is_reached(self, overlap, size, other_size):
        """Check the Jaccard threshold given two set sizes and their overlap. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _sign(batches: Batches, rule: SimilarityConfig) -> Iterator[tuple]:
    def compute_bucket_keys(shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        return minhash.band_keys(
            minhash.compute_signature(
                shingles, rule.bands * rule.rows_per_band, rule.seed
            ),
            rule.bands,
        )

    for batch in slices(batches, "text"):
        shingle_sets = [
            minhash.shingle_set(text, rule.words_per_shingle)
            for text in batch["text"].to_pylist()
        ]
        keys = list(map(compute_bucket_keys, shingle_sets))
        digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        yield batch["row"], list(map(len, shingle_sets)), digests, build_list_array(
            np.concatenate(keys), map(len, keys)
        )


def _confirm_links(batches: Batches, rule: SimilarityConfig) -> Iterator[tuple]:
    def iter_forest_edges() -> Iterator[tuple[int, int]]:
        for _, rows in groupby(iter_rows(batches, "text"), itemgetter(0)):
            shingle_sets = {
                node: minhash.shingle_set(text, rule.words_per_shingle)
                for _, node, text in rows
            }
            nodes, sizes = list(shingle_sets), np.array(
                [len(shingles) for shingles in shingle_sets.values()]
            )
            adjacency = rule.is_reached(
                minhash.intersection_sizes(list(shingle_sets.values())),
                sizes,
                sizes[:, None],
            )
            roots = min_component_labels(len(nodes), *np.nonzero(adjacency))
            yield from (
                (nodes[root], node)
                for node, root in zip(nodes, roots)
                if nodes[root] != node
            )

    for edges in batched(iter_forest_edges(), 10_000):
        yield zip(*edges)


def _links_within(tiles: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return a spanning forest of the similarity graph within each `tile`."""
    rows = (
        tiles.select("tile", "node", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(rows, _confirm_links, "source bigint, target bigint", rule=rule)


def _collapse_shared_shingles(
    postings: np.ndarray, max_frequency: float = math.inf
) -> np.ndarray:
    """Collapse each shingle found in several components or more than `max_frequency` nodes to one `_NO_OWNER` posting.

    Each column of `postings` is a (shingle, node, root) triple.
    """
    postings = postings[:, np.argsort(postings[0])]
    is_run_start = minhash.run_start_mask(postings[0])
    roots = postings[2]
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(roots))
    is_exclusive = (
        np.minimum.reduceat(roots, run_starts) == np.maximum.reduceat(roots, run_starts)
    ) & (counts <= max_frequency)
    is_exclusive = np.repeat(is_exclusive, counts)
    postings[1:, ~is_exclusive] = _NO_OWNER
    return postings[:, is_exclusive | is_run_start]


def _deal_shingles(
    batches: Batches, rule: SimilarityConfig, shard_count: int
) -> Iterator[tuple]:
    for batch in slices(batches, "text", 4 << 20):
        shingle_sets = [
            minhash.shingle_set(text, rule.words_per_shingle)
            for text in batch["text"].to_pylist()
        ]
        owners = np.repeat(
            [batch["node"].to_numpy(), batch["root"].to_numpy()],
            list(map(len, shingle_sets)),
            axis=1,
        )
        postings = _collapse_shared_shingles(
            np.vstack([np.concatenate(shingle_sets).view(np.int64), owners]),
            _COMMON_SHINGLE_THRESHOLD,
        )
        postings = postings[:, np.argsort(postings[0] % shard_count)]
        shards, sizes = np.unique(postings[0] % shard_count, return_counts=True)
        yield shards.astype(np.int32), *(
            build_list_array(np.ascontiguousarray(values), sizes) for values in postings
        )


def _count_confined(batches: Batches) -> Iterator[tuple]:
    if shard_batches := list(batches):
        shard = pa.concat_batches(shard_batches)
        nodes = _collapse_shared_shingles(
            np.vstack(
                [shard[name].flatten() for name in ("shingles", "nodes", "roots")]
            )
        )[1]
        yield np.unique(nodes[nodes != _NO_OWNER], return_counts=True)


def _with_overlap_bound(
    nodes: DataFrame, shingle_count: int, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add `shareable`, an upper bound on a node's shingle overlap with any node that has a different `root`."""
    shard_count = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        shingle_count // _SHINGLES_PER_SHARD,
    )
    postings = map_batches(
        join_texts(texts, nodes, "node").select("node", "root", "text"),
        _deal_shingles,
        "shard int, shingles array<bigint>, nodes array<bigint>, roots array<bigint>",
        rule=rule,
        shard_count=shard_count,
    )
    partial_counts = map_batches(
        postings.repartitionById(shard_count, "shard"),
        _count_confined,
        "node bigint, confined bigint",
    )
    exclusive_counts = partial_counts.groupBy("node").agg(
        F.sum("confined").alias("confined")
    )
    max_overlap = F.col("n_shingles") - F.coalesce("confined", F.lit(0))
    return nodes.join(exclusive_counts, "node", "left").select(
        *nodes.columns, max_overlap.alias("shareable")
    )


def _with_summary(
    rows: DataFrame, summary: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Join rows to their per-group aggregates on a join key that may be heavily skewed."""
    summary, group_count = scratch.store_counted(summary)
    return lookup_join(rows, summary, [key], table_rows=group_count)


def _cell_members(
    nodes: DataFrame, rule: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per `cell` and member `node`, with the number of `blocks` the cell needs."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.count("*").alias("size")
    )
    shared_buckets = bucket_stats.filter(F.col("size") > 1).drop("size")
    members = scratch.store(
        _with_summary(entries, shared_buckets, "bucket", scratch)
        .drop("bucket")
        .distinct()
    )
    cells = members.groupBy("cell").agg(
        F.ceil(F.sum(rule.share_of_a_block())).alias("blocks")
    )
    return scratch.store(_with_summary(members, cells, "cell", scratch))


def _single_block_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Hash each cell's members into overlapping blocks, with one `tile` (comparison group) per block."""
    primary_hash, secondary_hash, bridge_hash = (
        F.xxhash64(F.lit(salt), "cell", "node") for salt in range(3)
    )
    extra_hash = F.when(bridge_hash % _BRIDGE_INTERVAL == 0, secondary_hash).otherwise(
        primary_hash
    )
    blocks = F.array(F.pmod(primary_hash, "blocks"), F.pmod(extra_hash, "blocks"))
    assignments = join_texts(texts, members, "node").withColumn(
        "block", F.explode(F.array_distinct(blocks))
    )
    return assignments.withColumn("tile", F.xxhash64("cell", "block"))


def _unresolved_members(
    split_members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the members of multi-block cells that may have an edge to another component.

    `is_main` marks the component with the most candidates in each cell.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("shareable")
    nodes = split_members.select("node", size).distinct().join(roots, "node", "left")
    nodes, shingle_count = scratch.store_measured(
        nodes.withColumn("root", F.coalesce("root", "node")), total(size)
    )
    candidates = _with_overlap_bound(nodes, shingle_count, texts, rule).filter(
        rule.is_reached(max_overlap, size, max_overlap)
    )
    members = scratch.store(
        split_members.select("cell", "node").join(candidates, "node")
    )
    cells = (
        members.groupBy("cell", "root")
        .agg(F.count("*").alias("nodes"), F.min(size).alias("smallest"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("nodes", "root"))["root"].alias("main"),
            F.min("smallest").alias("smallest"),
        )
    )
    return (
        _with_summary(members, cells, "cell", scratch)
        .filter(rule.is_reached(max_overlap, size, F.greatest(max_overlap, "smallest")))
        .select("cell", "node", size, (F.col("root") == F.col("main")).alias("is_main"))
    )


def _block_pair_tiles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles that pair each block outside a cell's main component with every block of that cell exactly once."""
    is_main = F.col("is_main")
    non_main_blocks = F.col("outer")
    main_blocks = F.col("inner")
    block_fraction = rule.share_of_a_block()
    node_hash = F.xxhash64("cell", "node")
    cells = members.groupBy("cell").agg(
        F.ceil(total(block_fraction, ~is_main)).alias("outer"),
        F.ceil(total(block_fraction, is_main)).alias("inner"),
    )
    return (
        join_texts(
            texts,
            _with_summary(members, cells.filter(non_main_blocks > 0), "cell", scratch),
            "node",
        )
        .withColumn(
            "block",
            F.when(is_main, non_main_blocks + F.pmod(node_hash, main_blocks)).otherwise(
                F.pmod(node_hash, non_main_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    non_main_blocks + F.when(is_main, 0).otherwise(main_blocks) - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")),
        )
    )


def _find_roots(
    nodes: DataFrame, rows: DataFrame, rule: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the connected component `root` of each `node` that has an edge."""
    members = _cell_members(nodes, rule, scratch)
    candidates = scratch.store(
        nodes.join(members, "node", "left_semi").select("row", "node")
    )
    texts = scratch.store(
        join_texts(rows, candidates, "row").select("node", "text").distinct()
    )
    edges, edge_count = scratch.store_counted(
        _links_within(_single_block_tiles(members, texts), rule)
    )
    roots, root_count = find_component_roots(edges, edge_count, scratch)
    split_members = members.filter(F.col("blocks") > 1)
    if split_members.isEmpty():
        return roots
    tiles = _block_pair_tiles(
        scratch.store(_unresolved_members(split_members, roots, texts, rule, scratch)),
        texts,
        rule,
        scratch,
    )
    new_edges, new_edge_count = scratch.store_counted(_links_within(tiles, rule))
    return (
        find_component_roots(
            new_edges.union(roots), new_edge_count + root_count, scratch
        )[0]
        if new_edge_count
        else roots
    )


def _component_members(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each document's `row` key, `n_shingles`, canonical row key (`keeper`) and `group_size`."""
    rows = docs.select(
        row_key().alias("row"), coalesce_to_empty().cast("binary").alias("text")
    )
    signatures = map_batches(
        rows,
        _sign,
        f"{_ROW_KEY_SCHEMA}, n_shingles bigint, digest binary, buckets array<bigint>",
        rule=rule,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        # Materialize node ids before using them, so that a task retry cannot change them.
        signatures = scratch.store(
            signatures.withColumn("node", F.monotonically_increasing_id())
        )
        nodes = scratch.store(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min(F.struct("row", "node", "n_shingles", "buckets")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("digest", "first.*", "copies")
        )
        duplicate_nodes, duplicate_count = scratch.store_counted(
            nodes.join(_find_roots(nodes, rows, rule, scratch), "node", "left")
            .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
            .select("digest", "row", "copies", F.coalesce("root", "node").alias("root"))
        )
        groups = duplicate_nodes.groupBy("root").agg(
            F.min("row").alias("keeper"), F.sum("copies").alias("group_size")
        )
        groups_by_digest = lookup_join(
            duplicate_nodes.select("digest", "root"),
            groups,
            ["root"],
            table_rows=duplicate_count,
        ).drop("root")
        members = lookup_join(
            signatures.select("digest", "row", "n_shingles"),
            groups_by_digest,
            ["digest"],
            "left",
            duplicate_count,
        )
        singleton_defaults = {
            "keeper": F.coalesce("keeper", "row"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
        return materialize_as_parquet(
            members.withColumns(singleton_defaults).drop("digest")
        )


def near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, a `kept` flag and `component_size` (in rows) for each input row.

    A component is identified by its smallest id, which is the one kept; a null id is used only if there is no other.
    Null, empty and blank texts have no shingles and never match. Duplicate rows are counted separately and get the
    same result. Other columns are ignored. Empty input returns no rows.
    """
    doc_id = F.col("row.doc_id")
    component_id = F.col("keeper.doc_id")
    return _component_members(docs, rule).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        F.col("group_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per component, the one `near_duplicates` keeps, with all columns unchanged."""
    return deduplicate_by_group(docs, _component_members(docs, rule))

"""Approximate nearest neighbour search by cosine similarity, using an IVF index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split into
equal-sized shards (the `shelf` column), one per task, so a large list spans many tasks and small lists share one. A
query is routed only to the shards of the lists it probes. Each task keeps its shard in memory and streams the queries
in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.llm.corpus import bounded_sample
from fwdlake.llm.dimension_scan import (
    TopKNeighbours,
    BlockedVectors,
    critical_distance_ratios,
    rescale_vectors,
    l2_normalize,
)
from fwdlake.llm.workers import Batches, map_batches
from fwdlake.operators.lineage import materialize_as_parquet
from fwdlake.session import create_empty_df

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_VECTOR_SCHEMA = "vec_id bigint, vector array<double>"
_ROWS_PER_CHUNK = 256
_SAMPLE_ROWS_PER_LIST = 32
_TRIAL_QUERIES = 1000


@dataclass(frozen=True)
class _SearchPlan:
    """State broadcast to the tasks of one search. Its size scales with lists and dimensions, not with rows."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    shelf_rows: int
    probes: int
    k: int
    block: int
    shares: list[float]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return rescale_vectors(matrix)


def _split_batch(batch: pa.RecordBatch, size: int) -> Batches:
    return (batch.slice(start, size) for start in range(0, batch.num_rows, size))


def _spherical_k_means(
    sample: np.ndarray, cluster_count: int, iterations: int = 10
) -> np.ndarray:
    centroids = sample[:cluster_count].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        is_nonzero = np.linalg.norm(sums, axis=1) > 1e-6
        centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
    return centroids


def _file_vectors(batches: Batches, centroids: Broadcast) -> Iterator[tuple]:
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch, 2048)):
        nearest = (
            _to_matrix(chunk["vector"], centroids.value.shape[1]) @ centroids.value.T
        ).argmax(axis=1)
        yield nearest.astype(np.int32), chunk["vec_id"], chunk["vector"]


def _route_queries(batches: Batches, route: Broadcast) -> Iterator[tuple]:
    """Replicate each query to every shard it must search, with a bitmask of the lists it probes."""
    plan: _SearchPlan = route.value
    list_ends = np.cumsum(plan.list_sizes)
    shard_starts = np.arange(0, list_ends[-1], plan.shelf_rows)
    list_ranges = list(
        zip(
            np.searchsorted(list_ends, shard_starts, "right"),
            np.searchsorted(list_ends, shard_starts + plan.shelf_rows) + 1,
        )
    )
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch, 1024)):
        probe_order = np.argsort(
            -_to_matrix(chunk["vector"], len(plan.rotation)) @ plan.centroids.T,
            axis=1,
            kind="stable",
        )
        sizes = plan.list_sizes[probe_order]
        # Probe additional lists until there are enough candidates to fill the top k.
        should_probe = (np.arange(len(list_ends)) < plan.probes) | (
            sizes.cumsum(axis=1) - sizes < 32 * (plan.k + 1)
        )
        probed = np.zeros_like(should_probe)
        np.put_along_axis(probed, probe_order, should_probe, axis=1)
        bitmasks = pa.array([row.tobytes() for row in np.packbits(probed, axis=1)])
        for shard_id, (start, stop) in enumerate(list_ranges):
            if len(query_indices := np.flatnonzero(probed[:, start:stop].any(axis=1))):
                yield np.full(len(query_indices), shard_id, np.int32), *chunk.take(
                    query_indices
                ).columns, bitmasks.take(query_indices)


def _scan_shelf(batches: Batches, route: Broadcast) -> Iterator[tuple]:
    """Find each query's top k in one shard. Expects the shard's rows sorted by list, followed by its queries."""
    plan: _SearchPlan = route.value
    dimensions = len(plan.rotation)

    def to_blocked_vectors(rows: pa.RecordBatch) -> BlockedVectors:
        return BlockedVectors(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["vector"], dimensions),
            plan.rotation,
            plan.block,
        )

    shard_batches, shard = [], None
    for batch in batches:
        if row_count := batch["probed"].null_count:
            shard_batches.append(batch.slice(0, row_count))
        if not shard_batches or row_count == batch.num_rows:
            continue
        if shard is None:
            rows = pa.concat_batches(shard_batches)
            shard = to_blocked_vectors(rows)
            list_ids = rows["list_no"].to_numpy()
            boundaries = sorted(
                {
                    *range(0, len(list_ids), _ROWS_PER_CHUNK),
                    *np.flatnonzero(np.diff(list_ids)) + 1,
                    len(list_ids),
                }
            )
        for chunk in _split_batch(
            batch.slice(row_count), max(16, 16_384 // dimensions)
        ):
            queries = to_blocked_vectors(chunk)
            probed = np.array(
                [
                    np.unpackbits(np.frombuffer(bitmask, np.uint8))
                    for bitmask in chunk["probed"].to_pylist()
                ]
            )
            top_k = TopKNeighbours(queries, plan.k, plan.shares)
            for start, stop in pairwise(boundaries):
                if len(query_indices := np.flatnonzero(probed[:, list_ids[start]])):
                    top_k.scan(query_indices, shard, start, stop)
            is_filled = np.isfinite(top_k.scores)
            yield queries.ids[np.nonzero(is_filled)[0]], top_k.ids[
                is_filled
            ], top_k.scores[is_filled]


class VectorIndex:
    """An inverted file (IVF) index over all valid (`vec_id`, `embedding`) rows, stored in the session's shared folder.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or non-finite element.
    Shorter vectors are zero-padded. Other columns are ignored. The centroids and the number of lists to probe are
    estimated from a sample of at most `sample_rows` rows.
    """

    def __init__(self, vectors: DataFrame, sample_rows: int = 32_768, seed: int = 0):
        self._spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        self.row_count, self.dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        if not self.row_count:
            return
        sample = bounded_sample(
            valid_vectors, sample_rows, F.lit(seed), "vec_id", "vector"
        ).toArrow()
        sample = sample if sample.num_rows else valid_vectors.limit(1).toArrow()
        self._sample = l2_normalize(
            _to_matrix(sample["vector"], self.dimensions)
        ).astype(np.float32)
        list_count = max(
            1,
            min(math.isqrt(self.row_count), len(self._sample) // _SAMPLE_ROWS_PER_LIST),
        )
        # Hold out every second row from centroid training to use as a validation query.
        self._centroids = _spherical_k_means(self._sample[::2], list_count)
        self._rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(self.dimensions, self.dimensions))
        ).Q
        centroids = self._spark.sparkContext.broadcast(self._centroids)
        self._rows = materialize_as_parquet(
            map_batches(
                valid_vectors,
                _file_vectors,
                f"list_no int, {_VECTOR_SCHEMA}",
                centroids=centroids,
            )
        )
        sizes = dict(self._rows.groupBy("list_no").count().collect())
        self.list_sizes = np.array(
            [sizes.get(list_id, 0) for list_id in range(list_count)]
        )

    def probes_for(self, k: int, recall: float) -> int:
        """Estimate how many lists to probe to reach the target recall@k, using brute-force search on the sample."""
        sample = self._sample
        list_count = len(self._centroids)
        if recall >= 1 or len(sample) <= k + 1:
            return list_count
        list_ids = (sample @ self._centroids.T).argmax(axis=1)
        ranks = []
        query_indices = np.arange(1, len(sample), 2)[:_TRIAL_QUERIES]
        for chunk in np.array_split(query_indices, math.ceil(len(query_indices) / 50)):
            similarities = sample[chunk] @ sample.T
            similarities[np.arange(len(chunk)), chunk] = -np.inf
            list_ranks = np.argsort(
                np.argsort(-sample[chunk] @ self._centroids.T, axis=1, kind="stable"),
                axis=1,
            )
            ranks.append(
                np.take_along_axis(
                    list_ranks,
                    list_ids[np.argpartition(similarities, -k, axis=1)[:, -k:]],
                    axis=1,
                )
            )
        return 1 + int(np.quantile(np.concatenate(ranks), recall, method="higher"))

    def _shelved(self, rows_per_shard: int) -> DataFrame:
        sizes = self.list_sizes
        layout = pa.table(
            {
                "list_no": np.arange(len(sizes)),
                "start": sizes.cumsum() - sizes,
                "size": sizes,
            }
        )
        position = F.col("start") + F.pmod("draw", "size")
        return (
            self._rows.withColumn("draw", F.xxhash64("vec_id", "_metadata.row_index"))
            .join(F.broadcast(self._spark.createDataFrame(layout)), "list_no")
            .select(
                F.floor(position / rows_per_shard).cast("int").alias("shelf"),
                *self._rows.columns,
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.98,
        significance: float = 0.001,
        block: int = 16,
        shelf_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Return up to k approximate nearest neighbours per query, with the columns of `NEIGHBOURS_SCHEMA`.

        `score` is the exact cosine similarity of the input vectors; ties are broken by the smaller id. Rows with the
        query's own id are excluded; other duplicate rows are separate candidates. Invalid queries return no rows, and
        queries are deduplicated by id, keeping the smallest vector. `recall` is the target fraction of true neighbours
        in the probed lists. `significance` is the probability that the test after one `block` of dimensions wrongly
        prunes a true neighbour. The search is exact with `recall=1` and `significance=0`.
        """
        if k < 1:
            raise InvalidInputError("k must be positive")
        if not self.row_count:
            return create_empty_df(self._spark, NEIGHBOURS_SCHEMA)
        sc = self._spark.sparkContext
        rows_per_shard = math.ceil(
            min(
                shelf_bytes / 8 / self.dimensions,
                self.row_count / sc.defaultParallelism,
            )
        )
        probes = self.probes_for(k, recall)
        distance_ratios = critical_distance_ratios(self.dimensions, block, significance)
        route = sc.broadcast(
            _SearchPlan(
                self._rotation,
                self._centroids,
                self.list_sizes,
                rows_per_shard,
                probes,
                k,
                block,
                distance_ratios,
            )
        )
        dimension_check = F.assert_true(
            F.size("vector") <= self.dimensions,
            "a query has more dimensions than the index",
        ).isNull()
        valid_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .filter(dimension_check)
        )
        routed_queries = map_batches(
            valid_queries,
            _route_queries,
            f"shelf int, {_VECTOR_SCHEMA}, probed binary",
            route=route,
        )
        shards = (
            self._shelved(rows_per_shard)
            .unionByName(routed_queries, allowMissingColumns=True)
            .repartitionById(math.ceil(self.row_count / rows_per_shard), "shelf")
            .sortWithinPartitions(F.asc_nulls_last("list_no"), "vec_id")
        )
        candidates = map_batches(
            shards,
            _scan_shelf,
            "query_id bigint, vec_id bigint, score double",
            route=route,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def measure_recall(self, queries: DataFrame, k: int, **options: float) -> float:
        """Return the recall@k of `search` with these options against exact search, or 1 if there are no neighbours."""
        join_keys = ["query_id", "vec_id"]
        approximate = (
            self.search(queries, k, **options)
            .select(*join_keys, F.lit(1).alias("hit"))
            .distinct()
        )
        exact = self.search(queries, k, recall=1, significance=0).join(
            approximate, join_keys, "left"
        )
        hit_count, expected_count = exact.agg(F.count("hit"), F.count("*")).first()
        return hit_count / expected_count if expected_count else 1.0

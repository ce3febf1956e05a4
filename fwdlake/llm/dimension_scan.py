"""Nearest-neighbour scan over blocks of dimensions with early candidate pruning (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows a beta
distribution, regardless of the vectors. A candidate is pruned as soon as its partial distance rejects the
hypothesis that its full distance is within that of the query's current k-th nearest neighbour.
"""

from __future__ import annotations

import numpy as np

# Blocks are stored as float32. This tolerance absorbs rounding error so that ties always reach exact scoring.
_TOLERANCE = 1e-5


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow when squaring. Cosine similarities stay bit-identical."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def critical_distance_ratios(
    dimensions: int, block_size: int, significance: float
) -> list[float]:
    """Return, per block, the partial-to-full squared distance ratio exceeded with probability `significance`."""
    grid, ratios = np.linspace(0, 1, 20_001), []
    midpoints = (grid[:-1] + grid[1:]) / 2
    for scanned_dims in range(block_size, dimensions, block_size):
        log_density = (scanned_dims / 2 - 1) * np.log(midpoints) + (
            (dimensions - scanned_dims) / 2 - 1
        ) * np.log1p(-midpoints)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        ratios.append(
            grid[
                1
                + np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
            if significance
            else 1.0
        )
    return [*ratios, 1.0]


class BlockedVectors:
    """Original vectors for exact scoring, plus normalised, rotated copies split into column blocks for scanning."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        block_size: int,
    ):
        self.ids, self.given = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        rotated = (vectors / self.lengths[:, None]) @ rotation
        self.blocks = [
            rotated[:, start : start + block_size].astype(np.float32)
            for start in range(0, len(rotation), block_size)
        ]


class TopKNeighbours:
    """Running top-k candidates per query, ordered by descending cosine similarity, then ascending ID."""

    def __init__(self, queries: BlockedVectors, k: int, critical_ratios: list[float]):
        self._queries = queries
        self._shares = critical_ratios
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def scan(
        self,
        active_queries: np.ndarray,
        candidates: BlockedVectors,
        start: int,
        stop: int,
    ) -> int:
        """Update the top k of the queries indexed by `active_queries` with the candidates in `start:stop`.

        Return the number of pairs that were scored exactly.
        """
        queries = self._queries
        thresholds = 2 - 2 * self.scores[:, -1]
        query_block = queries.blocks[0][active_queries]
        candidate_block = candidates.blocks[0][start:stop]
        partial_dist = (
            (query_block * query_block).sum(axis=1)[:, None]
            + (candidate_block * candidate_block).sum(axis=1)
            - 2 * query_block @ candidate_block.T
        )
        unpruned = np.nonzero(
            partial_dist
            <= thresholds[active_queries, None] * self._shares[0] + _TOLERANCE
        )
        query_idx = active_queries[unpruned[0]]
        candidate_idx = start + unpruned[1]
        partial_dist = partial_dist[unpruned]
        for query_block, candidate_block, ratio in zip(
            queries.blocks[1:], candidates.blocks[1:], self._shares[1:]
        ):
            diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
                candidate_idx, axis=0
            )
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            unpruned = partial_dist <= thresholds[query_idx] * ratio + _TOLERANCE
            query_idx = query_idx[unpruned]
            candidate_idx = candidate_idx[unpruned]
            partial_dist = partial_dist[unpruned]
        is_not_self = queries.ids[query_idx] != candidates.ids[candidate_idx]
        query_idx = query_idx[is_not_self]
        candidate_idx = candidate_idx[is_not_self]
        cosines = (queries.given[query_idx] * candidates.given[candidate_idx]).sum(
            axis=1
        ) / (queries.lengths[query_idx] * candidates.lengths[candidate_idx])
        self._admit(query_idx, candidates.ids[candidate_idx], cosines)
        return len(query_idx)

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.flatnonzero(np.bincount(query_idx))
        k = self.scores.shape[1]
        query_idx = np.append(np.repeat(updated_queries, k), query_idx)
        ids = np.append(self.ids[updated_queries], ids)
        scores = np.append(self.scores[updated_queries], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )

"""Tests for approximate nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from fwdlake.llm import queries
from fwdlake.llm.dimension_scan import (
    TopKNeighbours,
    BlockedVectors,
    critical_distance_ratios,
)
from fwdlake.llm.neighbours import VectorIndex
from tests.builders import rows_of
from tests.llm.corpora import create_df, stored, with_conflicting_columns
from tests.support import sample_archive_path


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def compute_recall(
    results: list[tuple], rows: list[tuple], every: int, k: int
) -> float:
    """Return recall@k, asserting that every query has k ranked neighbours with exact scores."""
    ids, matrix = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = []
    for query_idx in np.flatnonzero(ids % every == 0):
        similarities = {
            vec_id: cosine
            for vec_id, cosine in zip(ids, matrix @ matrix[query_idx])
            if vec_id != ids[query_idx]
        }
        ranks, neighbour_ids, scores = zip(
            *sorted(row[1:] for row in results if row[0] == ids[query_idx])
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [similarities[neighbour_id] for neighbour_id in neighbour_ids], abs=1e-14
        )
        hits += [
            vec_id in neighbour_ids
            for vec_id in sorted(similarities, key=similarities.get)[-k:]
        ]
    assert len(results) == len(hits)
    return np.mean(hits)


def test_query_has_high_recall(spark):
    corpus = sample_archive_path("sf0.1")
    results = rows_of(queries.nearest_neighbours(spark, corpus))
    assert (
        compute_recall(
            results, stored(corpus, "embeddings", "vec_id", "embedding"), every=50, k=5
        )
        >= 0.93
    )


def test_clustered_vectors_need_few_probes_despite_skew(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 40))[
        np.where(np.arange(6000) % 3 == 0, 0, rng.integers(60, size=6000))
    ]
    points = (centres + rng.normal(size=(6000, 40)) * 0.3) * rng.uniform(
        1, 9, (6000, 1)
    )
    rows = list(enumerate(points.tolist()))
    embeddings = create_embeddings_df(spark, rows)
    index = VectorIndex(embeddings, sample_rows=2000)
    query_vectors = embeddings.filter("vec_id % 20 = 0")
    assert index.list_sizes.sum() == 6000
    assert index.probes_for(5, 0.98) < len(index.list_sizes) / 3
    recall = compute_recall(
        rows_of(index.search(query_vectors, 5, shelf_bytes=100_000)),
        rows,
        every=20,
        k=5,
    )
    assert recall >= 0.95
    assert index.measure_recall(query_vectors, 5, shelf_bytes=100_000) == pytest.approx(
        recall
    )


def test_handles_invalid_vectors_ties_duplicates_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [3.0, 4.0]),
        (9, [6.0, 8.0]),
        (2, [3.0, 4.0]),
        (3, [-1e300]),
        (4, [0.0, 1e-300]),
        (4, [0.0, 1e-300]),
    ]
    embeddings = create_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors, 100),
            *valid_rows,
            valid_rows[0],
            (None, [3.0, 4.0]),
        ],
    )
    results = VectorIndex(embeddings).search(
        embeddings.filter("vec_id = 0 OR vec_id >= 100"), k=8
    )
    assert sorted(rows_of(results)) == [
        (0, 1, 2, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 4, 0.8),
        (0, 4, 4, 0.8),
        (0, 5, 3, -0.6),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "only the query"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = create_embeddings_df(spark, rows)
    assert rows_of(VectorIndex(embeddings).search(embeddings, k=5)) == []


def test_critical_distance_ratios_match_significance_level():
    squares = np.random.default_rng(0).normal(size=(40_000, 64)) ** 2
    ratios = (squares.cumsum(axis=1) / squares.sum(axis=1, keepdims=True))[
        :, [15, 31, 47]
    ]
    assert (ratios > critical_distance_ratios(64, 16, 0.01)[:3]).mean(
        axis=0
    ) == pytest.approx([0.01] * 3, rel=0.2)


def test_distant_candidates_are_pruned_before_all_dimensions_are_scanned():
    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 64))
    rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    near_vectors = query + rng.normal(size=(3, 64)) * 0.1
    far_vectors = rng.normal(size=(500, 64))
    candidates = BlockedVectors(
        np.arange(1, 504), np.vstack([near_vectors, far_vectors]), rotation, 16
    )
    # Truncate the later blocks so that reading them for a distant candidate fails.
    candidates.blocks[1:] = [block[:3] for block in candidates.blocks[1:]]
    top_k = TopKNeighbours(
        BlockedVectors(np.array([0]), query, rotation, 16),
        3,
        critical_distance_ratios(64, 16, 0.001),
    )
    assert [
        top_k.scan(np.array([0]), candidates, *row_range)
        for row_range in ((0, 3), (3, 503))
    ] == [3, 0]
    assert sorted(top_k.ids[0]) == [1, 2, 3]

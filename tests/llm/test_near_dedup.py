"""Tests that near-duplicate components match an all-pairs comparison, even for groups split into many blocks."""

import re
import string
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from fwdlake.errors import InvalidInputError
from fwdlake.llm import minhash, near_dedup, queries
from fwdlake.llm.components import find_component_roots
from fwdlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from fwdlake.operators.lineage import ScratchSpace
from fwdlake.session import temporarily
from tests import brute_force
from tests.builders import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    stored,
    random_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_near_dedup(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = dict(enumerate(range(len(rows)))) | {
        node: label for node, label, _ in brute_force.connected_components(edges)
    }
    expected = Counter()
    for index, (doc_id, _) in enumerate(rows):
        ids = [
            rows[other][0]
            for other in component_ids
            if component_ids[other] == component_ids[index]
        ]
        keep_id = min(set(ids) - {None}, default=None)
        expected[
            doc_id, len(shingle_sets[index]), keep_id, doc_id == keep_id, len(ids)
        ] += 1
    return expected


def apply_random_edits(rng: Random, words: list[str], edit_count: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), edit_count), random_words(rng, edit_count))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def make_edge_case_rows() -> list[tuple]:
    rng = Random(0)
    base = random_words(rng, 104)
    long_doc = random_words(rng, 200_000)
    edit_chain = [random_words(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    other_base = random_words(rng, 104)
    at_and_below_threshold = [base, base[:79], other_base, other_base[:78]]
    word_lists = [
        *at_and_below_threshold,
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:1000],
        *edit_chain,
    ]
    short_texts = ["a B c", "A\tb\nC ", "a b c d", "é", "É", "a " * 9, "a " * 5]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        *map(" ".join, word_lists),
    ]
    return [
        *enumerate(texts, -3),
        (1, "x"),
        (1, "another text of a taken id"),
        (None, "a b c"),
        (None, "no id"),
    ]


def test_query_matches_brute_force(spark, corpus):
    expected = brute_force_near_dedup(stored(corpus, "documents", "doc_id", "text"))
    assert Counter(rows_of(queries.near_duplicates(spark, corpus))) == expected


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    assert Counter(
        rows_of(near_duplicates(documents(spark, make_edge_case_rows())))
    ) == brute_force_near_dedup(make_edge_case_rows())


def test_finds_duplicate_pairs_across_blocks(spark):
    # All texts share most of their shingles, so duplicate pairs often share buckets with other texts. Blocks are tiny.
    rng = Random(1)
    base = random_words(rng, 400)
    suffixes = [random_words(rng, 80) for _ in range(15)]
    rows = list(
        enumerate(
            " ".join(base + suffix)
            for suffix in [
                *suffixes,
                *(apply_random_edits(rng, suffix, 1) for suffix in suffixes),
            ]
        )
    )
    config = SimilarityConfig(bands=8, rows_per_band=1, block_nodes=3)
    expected = brute_force_near_dedup(rows)
    assert {size for *_, size in expected} == {2}
    assert Counter(rows_of(near_duplicates(documents(spark, rows), config))) == expected


def test_skewed_group_and_boilerplate_need_few_comparisons(
    spark, as_if_huge, monkeypatch
):
    rng, tile_sizes = Random(2), []
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 100)
    skewed_group = [
        apply_random_edits(rng, base, rng.choice((1, 1, 1, 2, 9))) for _ in range(200)
    ]
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    *skewed_group,
                    *(boilerplate + random_words(rng, 45) for _ in range(200)),
                ],
            )
        )
    )
    original_links_within = near_dedup._links_within

    def spy_links_within(tiles, *args):
        tile_sizes.append(Counter(rows_of(tiles, "tile")))
        return original_links_within(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_within", spy_links_within)
    with temporarily(spark, {"spark.fwdlake.groupRows": "5000"}):
        assert Counter(
            rows_of(
                near_duplicates(
                    documents(spark, rows), SimilarityConfig(block_nodes=16)
                )
            )
        ) == brute_force_near_dedup(rows)
    within_block_sizes, cross_block_sizes = tile_sizes
    assert max(within_block_sizes.values()) < 40
    assert cross_block_sizes.total() < len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs = documents(
        spark,
        [
            (3, "a b"),
            (2, "A B"),
            (2, "A B"),
            (None, "a b"),
            (5, None),
            (6, None),
            (7, "c"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(rows_of(deduplicated, "doc_id", "text")) == [
        (2, "A B"),
        (5, None),
        (6, None),
        (7, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(near_duplicates(documents(spark, []))) == []


def test_invalid_similarity_threshold_is_rejected():
    with pytest.raises(InvalidInputError):
        SimilarityConfig(percent=0)


def test_signature_takes_minima_over_circular_shifts_of_one_permutation():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    initial_permutation, shifted_ranks = minhash.permutations(160, 0)
    positions = initial_permutation[elements >> np.uint64(42)]
    ranks = shifted_ranks[:, 0]
    assert (np.sort(ranks) == np.sort(initial_permutation)).all()
    for shift in (0, 1, 159):
        assert (
            minhash.compute_signature(elements, 160, 0)[shift]
            == np.roll(ranks, -shift)[positions].min()
        )


def test_band_collision_rate_matches_independent_hashes():
    rng, collisions = np.random.default_rng(1), []
    for _ in range(500):
        union = rng.integers(0, 2**64, 80, np.uint64)
        left_keys, right_keys = (
            minhash.band_keys(minhash.compute_signature(subset, 160, 0), 40)
            for subset in (union[:70], union[10:])
        )
        collisions.append((left_keys == right_keys).sum())
    assert min(collisions) > 0
    assert np.mean(collisions) == pytest.approx(40 * 0.75**4, rel=0.04)
    assert np.var(collisions) == pytest.approx(40 * 0.75**4 * (1 - 0.75**4), rel=0.2)


def test_finds_components_spanning_many_tasks(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(900, 990)),
        (2001, 2000),
        (2000, 2001),
    ]
    with temporarily(spark, {"spark.fwdlake.groupRows": "100"}), ScratchSpace(
        spark
    ) as scratch:
        roots, node_count = find_component_roots(
            create_df(spark, "source long, target long", edges), len(edges), scratch
        )
        root_by_node = dict(rows_of(roots))
    assert node_count == len(root_by_node) == 393
    assert (
        len(
            {
                (root_by_node[node], label)
                for node, label, _ in brute_force.connected_components(edges)
            }
        )
        == 3
    )
    assert len(set(root_by_node.values())) == 3

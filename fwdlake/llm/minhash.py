"""Shingling, circulant MinHash, LSH banding and exact intersection sizes for single texts or small batches."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNIVERSE_BITS = 22
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1048576}\S*")
_SHINGLES_PER_CHUNK = 4096


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit fingerprints of a text's distinct word shingles, after lowercasing A-Z.

    Words are split on ASCII whitespace. A text with fewer than `words_per_shingle` words produces a single shingle,
    and a text with no words produces none.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    width = max(1, min(words_per_shingle, len(hashes)))
    shingles = hashes[: len(hashes) - width + 1].copy()
    for offset in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[run_start_mask(shingles)]


@lru_cache(maxsize=1)
def permutations(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each element's ranks under `length` circular shifts of a second one."""
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.int32))
        for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: length - 1]]), length
    )


def compute_signature(shingles: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Compute the circulant MinHash signature of a non-empty set (Li and Li, 2022).

    An initial permutation shuffles the elements. Value k is their minimum rank under a second permutation shifted by k.
    """
    initial_perm, shifted_ranks = permutations(length, seed)
    indices = initial_perm[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
    chunks = (
        indices[start : start + _SHINGLES_PER_CHUNK]
        for start in range(0, len(indices), _SHINGLES_PER_CHUNK)
    )
    return np.min([shifted_ranks[chunk].min(axis=0) for chunk in chunks], axis=0)


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of a signature to a 64-bit key, seeded with the band index to keep bands distinct."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in signature.astype(np.uint64).reshape(-1, num_bands):
        keys = keys * _HASH_MULTIPLIER + row
    return keys.view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix, skipping elements unique to one set."""
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    set_ids = set_ids[order[is_shared]]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_CHUNK)), len(columns)]
    ):
        incidence_matrix = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence_matrix[set_ids[start:stop], columns[start:stop] - columns[start]] = 1
        sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    return np.triu(sizes, 1)

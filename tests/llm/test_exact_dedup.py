"""Tests for exact deduplication with the hash index, including key collisions and bucket splits."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from fwdlake.llm import queries, statements
from fwdlake.llm.exact_dedup import build_index, drop_exact_duplicates, exact_duplicates
from tests.builders import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, run_sql
from tests.support import assert_same_rows


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_dedup(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalise_whitespace(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = min(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    return expected


def make_edge_case_rows() -> list[tuple]:
    rng = Random(0)
    whitespace_variants = [
        "".join(rng.choices("aA \t\n\x0b\x0c\r\x85", k=rng.randrange(5)))
        for _ in range(400)
    ]
    long_texts = ["long " * 200_000, "long\n" * 200_000, "long " * 199_999 + "lone "]
    id_edge_cases = [
        (-5, None),
        (7, "other text of a taken id"),
        (None, "hot text"),
        (None, "no id"),
        (None, "no id"),
    ]
    return [
        *enumerate(
            [*EDGE_CASE_TEXTS, *whitespace_variants, *["hot text"] * 200, *long_texts],
            -5,
        ),
        *id_edge_cases,
    ]


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.exact_duplicates(spark, corpus).toArrow(),
        run_sql(statements.EXACT_DUPLICATES_SQL, corpus),
    )


@pytest.mark.parametrize(
    "options", [{}, {"key_bits": 2}], ids=["full keys", "colliding keys"]
)
def test_duplicate_groups_match_brute_force(spark, options):
    assert Counter(
        rows_of(exact_duplicates(documents(spark, make_edge_case_rows()), **options))
    ) == brute_force_dedup(make_edge_case_rows())


def test_index_splits_only_oversized_buckets_and_distributes_hot_key(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id}")
        for doc_id in range(900)
    ]
    index = build_index(documents(spark, rows), bucket_bytes=3000)
    slots = rows_of(index.directory, "slot", "bucket", "local_depth")
    assert sorted(slot for slot, _, _ in slots) == list(range(2**index.depth))
    assert (
        min(depth for _, _, depth in slots)
        < max(depth for _, _, depth in slots)
        == index.depth
    )
    assert all(
        bucket == slot - slot % 2 ** (index.depth - depth)
        for slot, bucket, depth in slots
    )
    assert max(
        rows_of(
            index.entries.groupBy("page").agg(F.sum("group_size").alias("rows")), "rows"
        )
    ) < (70,)
    assert Counter(rows_of(index.members(), "group_size")) == {(1,): 600, (300,): 300}


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, either_size):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in brute_force_dedup(make_edge_case_rows())
    }
    actual = [
        (i, hashlib.sha256(normalise_whitespace(text).encode()).hexdigest())
        for i, text in rows_of(deduplicated, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(exact_duplicates(documents(spark, []))) == []

"""Tests for source mixing: hierarchical token budgets, sibling-first shortfall reallocation and seeded sampling."""

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.llm import queries
from fwdlake.llm.corpus import row_key
from fwdlake.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.builders import rows_of
from tests.llm.corpora import documents, stored
from tests.support import sample_archive_path

TWO_DOMAIN_RECIPE = MixConfig(
    domain_of_source={"wiki": "curated", "books": "curated"},
    unlisted_domain="web",
    tokens=1600,
)


@pytest.mark.parametrize(
    ("supplies", "quotas"),
    [
        ((900, 900, 900, 9000), (200, 200, 400, 800)),
        ((50, 900, 900, 9000), (50, 350, 400, 800)),
        ((50, 100, 900, 9000), (50, 100, 650, 800)),
        ((50, 100, 200, 9000), (50, 100, 200, 1250)),
        ((50, 100, 200, 300), (50, 100, 200, 300)),
    ],
    ids=[
        "plenty",
        "sibling source helps",
        "sibling language helps",
        "other domain helps",
        "all run short",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, supplies, quotas):
    leaves = [("en", "wiki"), ("en", "books"), ("de", "wiki"), ("en", "crawl")]
    docs = documents(
        spark,
        [
            (0, "", *leaf, available_tokens)
            for leaf, available_tokens in zip(leaves, supplies)
        ],
    )
    plan_rows = rows_of(
        plan_mix(docs, TWO_DOMAIN_RECIPE, docs.n_chars), "lang", "source", "quota"
    )
    assert {row[:2]: row[2] for row in plan_rows} == dict(zip(leaves, quotas))


def test_each_leaf_samples_full_epochs_then_shortest_prefix_meeting_quota(
    spark, either_size
):
    rng = Random(0)
    rows = [
        (doc_id, "", "en", "rare" if doc_id < 30 else "hot", rng.randrange(40))
        for doc_id in range(12_000)
    ]
    docs = documents(spark, rows)
    config = MixConfig(source_weights={"hot": 49}, tokens=75_000, most_epochs=4, seed=7)
    sort_key_cols = [
        F.xxhash64(F.xxhash64(F.lit(7), row_key()), F.lit(epoch).cast("bigint"))
        for epoch in range(4)
    ]
    sort_keys = dict(rows_of(docs, "doc_id", F.array(*sort_key_cols)))
    expected = []
    for source, remaining_quota in (("rare", 1500), ("hot", 73_500)):
        source_docs = [(row[0], row[4]) for row in rows if row[3] == source]
        candidates = [
            (epoch, sort_keys[doc_id][epoch], doc_id, n_tokens)
            for doc_id, n_tokens in source_docs
            for epoch in range(4)
        ]
        for epoch, _, doc_id, n_tokens in sorted(candidates):
            if remaining_quota > 0:
                expected.append((doc_id, epoch))
                remaining_quota -= n_tokens
    assert max(epoch for _, epoch in expected) == 2
    mixed = mix_sources(docs.repartition(5), config, docs.n_chars)
    assert sorted(rows_of(mixed, "doc.doc_id", "epoch")) == sorted(expected)


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c " * 500_000, "en", "x"),
        (4, None, "en", "x"),
    ]
    docs = documents(spark, [*rows, (5, " ", "de", "blank"), (6, "d", "en", "banned")])
    mixed = mix_sources(
        docs, MixConfig(source_weights={"banned": 0}, share_of_corpus=9, most_epochs=2)
    )
    assert mixed.select("doc.*").dtypes == docs.dtypes
    assert Counter(
        rows_of(mixed, "doc.doc_id", "doc.text", "doc.lang", "doc.source")
    ) == Counter(rows * 2)


def test_empty_input_returns_no_rows_and_invalid_config_is_rejected(spark):
    assert rows_of(mix_sources(documents(spark, []), TWO_DOMAIN_RECIPE)) == []
    with pytest.raises(InvalidInputError):
        replace(TWO_DOMAIN_RECIPE, lang_weights={"en": -1})


def test_query_matches_configured_weights(spark):
    corpus = sample_archive_path("sf0.1")
    token_counts = defaultdict(int)
    for domain, lang, n_tokens in rows_of(
        queries.source_mix(spark, corpus), "domain", "lang", "n_tokens"
    ):
        token_counts[domain] += n_tokens
        token_counts[lang] += n_tokens
    budget = 0.8 * sum(
        len(text.encode().split()) for (text,) in stored(corpus, "documents", "text")
    )
    weights = {**queries.MIX_CONFIG.domain_weights, **queries.MIX_CONFIG.lang_weights}
    assert token_counts == pytest.approx(
        {name: budget * weight / 100 for name, weight in weights.items()}, rel=0.05
    )

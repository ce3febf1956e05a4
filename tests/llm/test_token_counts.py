"""Token counts from merged chunks match the counts from encoding each full text."""

import json
import logging
from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from fwdlake.errors import InvalidInputError
from fwdlake.llm import queries
from fwdlake.llm.token_counts import count_tokens
from tests.builders import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, stored

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t'.-é日🙂\xa0\x1c²",
    "e\u0301",
    "   ",
    "'s",
    "'ll",
    " the",
    "ing",
    "2025",
    "<|endoftext|>",
    "<|endof",
]


def reference_token_counts(rows: list[tuple], tokenizer_path: str) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return Counter(
        (i, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for i, text in texts
    )


def test_query_matches_reference_tokenizer(spark, corpus):
    actual = rows_of(queries.document_token_counts(spark, corpus))
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    assert Counter(row[:3] for row in actual) == reference_token_counts(
        stored(corpus, "documents", "doc_id", "text"), tokenizer_path
    )
    assert all(over_limit == (n_tokens > 512) for _, _, n_tokens, over_limit in actual)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_counts_edge_case_texts_with_small_chunks(spark, name):
    rng = Random(0)
    tokenizer_path = queries.resolve_tokenizer_path(name)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice((5, 20, 45, 400))))
        for _ in range(1500)
    ]
    texts_without_boundaries = [
        "a" * 3000,
        "x" + " " * 900 + "y",
        "some words " * 30 + "=" * 200 + " and more" * 30,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, *texts_without_boundaries]),
        *[(None, "a copy " * 99), (3, "a copy " * 99)] * 2,
    ]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path, chunk_chars=100, overlap=48
    )
    assert Counter(rows_of(counts_df)) == reference_token_counts(rows, tokenizer_path)


def test_counts_long_text_and_empty_input_with_default_settings(spark):
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = [(1, "".join(Random(1).choices(EDGE_CASE_FRAGMENTS, k=400_000)))]
    assert Counter(
        rows_of(count_tokens(documents(spark, rows), tokenizer_path))
    ) == reference_token_counts(rows, tokenizer_path)
    assert rows_of(count_tokens(documents(spark, []), tokenizer_path)) == []


def test_reencodes_only_spans_around_failed_chunk_merges(spark, caplog):
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    prose = "Some plain words, and 12 more. " * 3000
    rows = [(1, prose + "=" * 2500 + prose + "a" * 1500 + prose)] * 2
    with caplog.at_level(logging.INFO, "fwdlake.llm.token_counts"):
        counts_df = count_tokens(
            documents(spark, rows), tokenizer_path, chunk_chars=1000, overlap=100
        )
    assert Counter(rows_of(counts_df)) == reference_token_counts(rows, tokenizer_path)
    reencoded_chars = [
        record.args[0]
        for record in caplog.records
        if record.name == "fwdlake.llm.token_counts"
    ]
    assert 4000 <= max(reencoded_chars) <= 8400


def test_supports_tokenizer_with_add_prefix_space(spark, tmp_path):
    with open(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)) as file:
        tokenizer_config = json.load(file)
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    rows = [
        (length, "one,two;" * length + "=" * 150 + "three." * 40)
        for length in range(30, 45)
    ]
    counts_df = count_tokens(
        documents(spark, rows), tmp_path / "spaced.json", chunk_chars=100, overlap=48
    )
    assert Counter(rows_of(counts_df)) == reference_token_counts(
        rows, str(tmp_path / "spaced.json")
    )


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    with open(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)) as file:
        (tmp_path / "unsplit.json").write_text(
            json.dumps({**json.load(file), "pre_tokenizer": None})
        )
    with pytest.raises(InvalidInputError, match="across words"):
        count_tokens(documents(spark, []), tmp_path / "unsplit.json")

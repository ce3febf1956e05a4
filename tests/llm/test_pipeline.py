"""Tests that each pipeline stage processes the previous stage's output. All texts and toxic terms are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from fwdlake.llm.__main__ import main
from tests.builders import rows_of
from tests.llm.corpora import documents, create_df, random_words


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a corpus of documents 0-299 (every tenth is toxic), plus duplicates and edge cases from ID 1000."""
    rng = Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        " ".join(
            random_words(rng, 100, "abcdef", 3) + ["zork", "zyzzy"] * (i % 10 == 0)
        )
        for i in range(300)
    ]
    extra_texts = [
        texts[1],
        texts[2].replace(" ", "\n"),
        texts[3] + " ab",
        texts[4].upper(),
        None,
        "",
        "ab " * 300_000,
    ]
    rows = [(i, text, "en", f"src{i % 3 * 4}") for i, text in enumerate(texts)]
    documents(spark, [*rows, rows[5], *enumerate(extra_texts, 1000)]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(
        spark, "labels", [(i, 1, int(i % 10 == 0)) for i in range(200)]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_exactly_the_expected_documents(spark, planted, tmp_path):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    input_dtypes = docs.dtypes
    stage_id_counts = [Counter(i for (i,) in rows_of(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_id_counts.append(Counter(i for (i,) in rows_of(docs, "doc_id")))
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = stage_id_counts
    assert raw - non_toxic == Counter(range(0, 300, 10))
    assert non_toxic - exact_deduped == Counter([5, 1000, 1001, 1005])
    assert exact_deduped - near_deduped == Counter([1002, 1003])
    assert (
        mixed != near_deduped
        and set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 2
    )
    assert encoded == mixed
    assert set(rows_of(docs, "round_trip")) == {(True,)}
    assert sorted(rows_of(corpus_pipeline.run(spark, planted))) == sorted(rows_of(docs))


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_returns_no_rows_for_empty_input(spark, planted, stage):
    assert rows_of(stage(spark, documents(spark, []), planted)) == []


def test_query_runs_from_command_line(spark, planted, tmp_path):
    main(["document_token_counts", planted, str(tmp_path / "counts")])
    assert (1006, 900_000, 300_001, True) in rows_of(
        spark.read.parquet(str(tmp_path / "counts"))
    )

"""Tests for the maximal-segment scan and detection of injected toxic passages. The toxic words are synthetic."""

from itertools import batched
from random import Random

import pytest

from fwdlake.llm import queries
from fwdlake.llm.minhash import shingle_set
from fwdlake.llm.toxicity import Lexicon, drop_toxic, fit_toxicity, score_toxicity
from tests.builders import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    stored,
    random_words,
)
from tests.support import sample_archive_path

TOXIC_WORDS = ("zork", "Zworp", "zyzzy")


def maximal_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse left and right."""
    spans = [
        (sum(scores[lo:hi]), lo - hi, lo, hi)
        for lo in range(start, stop)
        for hi in range(lo + 1, stop + 1)
    ]
    best_score, _, lo, hi = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *maximal_segments(scores, start, lo),
            (lo, hi, best_score),
            *maximal_segments(scores, hi, stop),
        ]
        if best_score > 0
        else []
    )


def test_scan_finds_all_maximal_segments():
    rng = Random(0)
    lexicon = Lexicon({"a": 5, "b": 2, "c": 1, "d": -3, "e": -6}, background=-1)
    for _ in range(500):
        tokens = rng.choices("abcdeAx", k=rng.randrange(25))
        scores = [lexicon.scores.get(token.lower(), -1) for token in tokens]
        expected = [
            (2 * start, 2 * stop - 1, score)
            for start, stop, score in maximal_segments(scores, 0, len(scores))
        ]
        assert lexicon.scan(" ".join(tokens)) == (expected, len(tokens))


def make_non_toxic_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words, "abcdef", longest=3))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        make_non_toxic_text(rng, 80)
        + " "
        + " ".join(rng.sample(TOXIC_WORDS, 2)) * (i % 5 == 0)
        for i in range(400)
    ]
    # Duplicating a toxic text 100 times must not cause its non-toxic words to be scored as toxic.
    texts += ["harmless quoted words around one zork"] * 100
    labels = [(i, 1, int(i % 5 == 0 or i >= 400)) for i in range(500)]
    labels += [(0, 1, 0), (1, 1, None), (None, 1, 1), (999, 1, 1)]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), (5, None)]),
        create_df(spark, "labels", labels),
        450,
    )


def test_finds_toxic_passages_in_long_text_without_length_bias(spark, model):
    filler = make_non_toxic_text(Random(2), 150_000)
    toxic_text = f"{filler} ZORK, zyzzy zork ab zworp! İ {filler} zyzzy zork zworp zork"
    docs_df = documents(
        spark, enumerate([toxic_text, filler, "harmless quoted words around one"])
    )
    (_, toxic_score, passages), *non_toxic_rows = sorted(
        rows_of(score_toxicity(docs_df, model))
    )
    assert toxic_score > 0.9
    assert [
        toxic_text[passage["start"] : passage["stop"]]
        for passage in passages
        if passage["p_value"] < 0.01
    ] == [
        "ZORK, zyzzy zork ab zworp",
        "zyzzy zork zworp zork",
    ]
    assert all(score < 0.1 for _, score, _ in non_toxic_rows)


def test_flags_unseen_toxic_variants_but_not_common_word_with_same_prefix(spark):
    rng = Random(3)

    def make_text(is_toxic: bool) -> str:
        toxic_variants = [f"zork{suffix}" for suffix in random_words(rng, 3 * is_toxic)]
        return " ".join(
            [
                make_non_toxic_text(rng, 80),
                *toxic_variants,
                *["zorkshire"] * (rng.random() < 0.2),
            ]
        )

    docs_df = documents(spark, [(i, make_text(i % 8 == 0)) for i in range(400)])
    model = fit_toxicity(
        docs_df,
        create_df(spark, "labels", [(i, 1, int(i % 8 == 0)) for i in range(400)]),
    )
    filler = make_non_toxic_text(rng, 80)
    toxic_text = f"Zorkyx zorkuz zork {filler}"
    non_toxic_text = f"Zorkshire zorkshire zorkshires {filler}"
    assert [
        toxic_text[start:stop] for start, stop, *_ in model.judge(toxic_text)[1]
    ] == ["Zorkyx zorkuz zork"]
    assert rows_of(
        drop_toxic(
            documents(spark, enumerate([toxic_text, non_toxic_text])), model, 0.3
        ),
        "text",
    ) == [(non_toxic_text,)]


def test_toxic_word_without_variants_does_not_generalize_by_prefix(model):
    assert model.judge("zork zyzzy")[0] > 0.9
    assert model.judge("zorro zyzzyva zwolle") == (pytest.approx(0, abs=0.1), [])


def test_fit_removes_near_duplicates_but_keeps_partially_overlapping_texts(spark):
    rng = Random(4)
    # Synthetic texts: the shared passage contains each text's minimum shingle but is only a third of its length.
    passages = [make_non_toxic_text(rng, 30) for _ in range(41)]
    shared_passage, *unique_passages = sorted(
        passages, key=lambda passage: shingle_set(passage.encode(), 5)[0]
    )
    overlapping_texts = [
        f"{shared_passage} {before} zork {after}"
        for before, after in batched(unique_passages, 2)
    ]
    base_text = f"{make_non_toxic_text(rng, 80)} quoted"
    near_duplicates = [f"{base_text} {suffix}" for suffix in random_words(rng, 20)]
    texts = [
        *overlapping_texts,
        *near_duplicates,
        *(make_non_toxic_text(rng, 80) for _ in range(200)),
    ]
    labels_df = create_df(
        spark, "labels", [(i, 1, int(i < 40)) for i in range(len(texts))]
    )
    lexicon = fit_toxicity(documents(spark, enumerate(texts)), labels_df).lexicon
    assert lexicon.score("zork") > 0 > lexicon.score("quoted")


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    non_toxic_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ab"), (0, None)]
    docs_df = documents(
        spark, [*non_toxic_rows, (None, "zork zyzzy"), (1, "zork zyzzy")]
    )
    assert all(
        0 <= score <= 1 for (score,) in rows_of(score_toxicity(docs_df, model), "score")
    )
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows_of(filtered_df, "doc_id", "text") == non_toxic_rows


@pytest.mark.parametrize("labels", [[], [(0, 1, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, labels):
    model = fit_toxicity(
        documents(spark, [(0, "zork")]), create_df(spark, "labels", labels)
    )
    assert model.judge("zork") == (pytest.approx(0, abs=0.001), [])
    assert rows_of(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.75), ("sf0.1", 0.92)])
def test_query_precision_and_recall_on_held_out_labels(spark, scale, least):
    corpus = sample_archive_path(scale)
    labels = dict(stored(corpus, "labels", "doc_id", "toxic"))
    predictions = rows_of(
        queries.toxicity_scores(spark, corpus), "doc_id", "held_out", "predicted"
    )
    assert len(predictions) == len(stored(corpus, "documents", "doc_id"))
    label_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    true_positives = label_pairs.count((1, 1))
    assert true_positives / (true_positives + label_pairs.count((1, 0))) > least
    assert true_positives / (true_positives + label_pairs.count((0, 1))) > least

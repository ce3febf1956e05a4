"""Tests for language identification on held-out texts, using synthetic languages that include closely related ones."""

from collections import Counter
from random import Random

import pytest

from fwdlake.llm import queries
from fwdlake.llm.language import fit_languages, identify_languages
from tests.builders import rows_of
from tests.llm.corpora import documents, stored, random_words

# (alphabet, suffix) per language. Only the suffix distinguishes languages in the same family.
LANGUAGES = {
    "n1": ("abcdefg", "ada"),
    "n2": ("abcdefg", "ege"),
    "n3": ("abcdefg", "fcf"),
    "s1": ("efghijk", "kik"),
    "s2": ("efghijk", "hjh"),
    "alone": ("абвгд", "да"),
}
FAMILIES = {"north": ("n1", "n2", "n3", "unseen"), "south": ("s1", "s2")}


def make_labelled_texts(rng: Random, texts_per_language: int) -> list[tuple]:
    return [
        (
            " ".join(
                word + suffix * (rng.random() < 0.4)
                for word in random_words(rng, 60, alphabet)
            ),
            lang,
        )
        for lang, (alphabet, suffix) in LANGUAGES.items()
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "n1"), ("123", "digits"), ("abc", None), ("abc", "")]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*make_labelled_texts(Random(0), 250), *edge_cases]
        )
    ]
    return fit_languages(
        documents(spark, rows + rows[:1] * 700), FAMILIES, per_language=80
    )


def test_distinguishes_languages_within_family(spark, model):
    held_out = make_labelled_texts(Random(1), 50)
    predictions = sorted(
        rows_of(
            identify_languages(
                documents(spark, enumerate(text for text, _ in held_out)), model
            )
        )
    )
    assert [row[1] for row in predictions] == ["north"] * 150 + ["south"] * 100 + [
        "alone"
    ] * 50
    assert sum(row[2] == lang for row, (_, lang) in zip(predictions, held_out)) >= 297
    assert {
        name: classifier.weights.shape[1] for name, classifier in model.contests.items()
    } == {
        "": 3,
        "north": 3,
        "south": 1,
        "alone": 0,
    }


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    non_alphabetic_rows = [(None, None), (1, ""), (1, ""), (2, " 12 ½ ² _ 🙂")]
    misleading_prefix_row = (3, "abc " * 300_000 + "вгда " * 2_000_000)
    predictions = rows_of(
        identify_languages(
            documents(spark, [*non_alphabetic_rows, misleading_prefix_row]), model
        )
    )
    assert Counter(predictions[:4]) == Counter(
        (doc_id, None, "und", 0.0) for doc_id, _ in non_alphabetic_rows
    )
    assert predictions[4][2] == "alone" and 0 < predictions[4][3] <= 1


def test_handles_single_language_and_empty_training_sets(spark):
    assert fit_languages(documents(spark, [(1, "abc", "en")])).predict("x") == (
        "germanic",
        "en",
        1.0,
    )
    empty_model = fit_languages(documents(spark, []))
    assert empty_model.predict("abc") == (None, "und", 0.0)
    assert rows_of(identify_languages(documents(spark, []), empty_model)) == []


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    lang_by_doc_id = dict(stored(corpus, "documents", "doc_id", "lang"))
    predictions = rows_of(
        queries.document_languages(spark, corpus), "doc_id", "held_out", "lang_pred"
    )
    is_correct = [
        lang == lang_by_doc_id[doc_id]
        for doc_id, held_out, lang in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(lang_by_doc_id)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert sum(is_correct) / len(is_correct) > 0.97

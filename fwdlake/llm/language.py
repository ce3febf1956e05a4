"""Hierarchical language identification: predict the family first, then the language within it.

Both levels use one-vs-one voting among linear support vector machines (SVMs) over hashed character n-grams of the
full text. Closely related languages therefore get a classifier focused on their differences, and a text is scored
only by the language classifiers of its predicted family. Each SVM is trained in its own task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.llm.corpus import coalesce_to_empty, row_key, deterministic_uniform
from fwdlake.llm.workers import Batches, iter_rows, map_batches, slices
from fwdlake.operators.lineage import ScratchSpace

UNDETERMINED = "und"

# Groups of related languages by ISO 639-1 code. An unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 3
_CHARS_PER_CHUNK = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each SVM has 64 KB of weights; this limit keeps the model small enough to broadcast.
_MAX_CLASSIFIERS = 4096
_FAMILY_LEVEL_KEY = ""


class _OneVsOneClassifier(NamedTuple):
    """Class labels (`rivals`) and one weight column per pair of classes, in `combinations` order."""

    rivals: Sequence[str]
    weights: np.ndarray

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its minimum pairwise margin.

        Ties go to the class with the larger minimum margin.
        """
        margins = {label: [math.inf] for label in self.rivals}
        for (positive, negative), margin in zip(
            combinations(self.rivals, 2), (values @ self.weights[indices]).tolist()
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        prediction = max(
            self.rivals,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return prediction, (1 + math.tanh(2 * min(margins[prediction]))) / 2


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of the hashed n-grams' relative frequencies as a sparse unit vector (indices, values)."""
    counts = 0
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        code_points = np.frombuffer(
            f" {text[start : start + _CHARS_PER_CHUNK].lower()} ".encode("utf-32-le"),
            np.uint32,
        )
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            )
        counts = counts + np.bincount(
            np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS),
            minlength=1 << _FEATURE_BITS,
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())


@dataclass(frozen=True)
class LanguageModel:
    """A family-level classifier plus one language classifier per family."""

    contests: Mapping[str, _OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str | None, str, float]:
        """Return the predicted family, the predicted language and their combined confidence."""
        if not self.contests or not any(map(str.isalpha, text)):
            return None, UNDETERMINED, 0.0
        features = _extract_ngram_features(text)
        family, family_confidence = self.contests[_FAMILY_LEVEL_KEY].decide(*features)
        lang, lang_confidence = self.contests[family].decide(*features)
        return family, lang, family_confidence * lang_confidence


def _train_machine(batches: Batches, cost: float) -> Iterator[tuple]:
    """Train a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = [
        (svm_id, sign, *_extract_ngram_features(text))
        for svm_id, sign, text in iter_rows(batches, "text")
    ]
    if not examples:
        return
    weights = np.zeros(1 << _FEATURE_BITS)
    dual_coefs = np.zeros(len(examples))
    regularisation = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(50):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            _, sign, indices, values = examples[i]
            gradient = (
                sign * (weights[indices] @ values) - 1 + regularisation * dual_coefs[i]
            )
            if step := max(-dual_coefs[i], -gradient / (1 + regularisation)):
                dual_coefs[i] += step
                weights[indices] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    yield [examples[0][0]], [weights.astype(np.float32)]


def _sample(docs_df: DataFrame, per_language: int) -> DataFrame:
    """Sample up to `per_language` distinct texts containing letters for each `lang`, with a pseudorandom `rank`."""
    random_value = deterministic_uniform(row_key()).alias("draw")
    labelled_df = docs_df.select(
        F.col("lang").cast("string"), coalesce_to_empty().alias("text"), random_value
    )
    labelled_df = labelled_df.filter(
        (F.col("lang") != "") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("size")
    )
    lang_counts = lang_counts.limit(_MAX_CLASSIFIERS + 1).toArrow()
    if lang_counts.num_rows > _MAX_CLASSIFIERS:
        raise InvalidInputError(f"there are more than {_MAX_CLASSIFIERS} languages")
    return (
        labelled_df.join(
            F.broadcast(docs_df.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(F.col("draw") * F.col("size") <= 1.3 * per_language + 100)
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= per_language)
    )


def fit_languages(
    docs_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = 2000,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a model on the full text of up to `per_language` sampled documents for each `lang`.

    A family gets the same sample quota as a single language, split evenly among its members. Rows with a null or empty
    `lang`, or without letters, are ignored. If no rows remain, the model classifies every text as undetermined.
    """
    spark = docs_df.sparkSession
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    with ScratchSpace(spark) as scratch:
        sample_df, languages = scratch.store_measured(
            _sample(docs_df, per_language), F.sort_array(F.collect_set("lang"))
        )
        # Classifier name -> class label -> languages in that class.
        class_langs: dict[str, dict[str, list[str]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for lang in languages:
            family = family_by_lang.get(lang, lang)
            class_langs[_FAMILY_LEVEL_KEY][family].append(lang)
            class_langs[family][lang].append(lang)
        svm_specs = [
            (name, pair)
            for name, classes in class_langs.items()
            for pair in combinations(classes.values(), 2)
        ]
        if len(svm_specs) > _MAX_CLASSIFIERS:
            raise InvalidInputError(
                f"{len(svm_specs)} pairs of rivals are too many; group more languages into families"
            )
        weights = np.zeros((1 << _FEATURE_BITS, len(svm_specs)), np.float32)
        if svm_specs:
            assignments = [
                {
                    "machine": svm_id,
                    "lang": lang,
                    "sign": sign,
                    "quota": math.ceil(per_language / len(langs)),
                }
                for svm_id, (_, pair) in enumerate(svm_specs)
                for sign, langs in zip((1, -1), pair)
                for lang in langs
            ]
            train_df = (
                sample_df.join(
                    F.broadcast(
                        spark.createDataFrame(pa.Table.from_pylist(assignments))
                    ),
                    "lang",
                )
                .filter(F.col("rank") <= F.col("quota"))
                .repartitionById(len(svm_specs), F.col("machine").cast("int"))
                .sortWithinPartitions("draw", "sign")
                .select("machine", "sign", "text")
            )
            trained_svms = map_batches(
                train_df, _train_machine, "machine int, weights array<float>", cost=cost
            ).toArrow()
            for svm_id, svm_weights in zip(
                trained_svms["machine"].to_pylist(), trained_svms["weights"]
            ):
                weights[:, svm_id] = svm_weights.values
    classifier_by_svm = np.array([name for name, _ in svm_specs], str)
    return LanguageModel(
        {
            name: _OneVsOneClassifier(
                list(class_langs[name]), weights[:, classifier_by_svm == name]
            )
            for name in class_langs
        }
    )


def _predict(batches: Batches, model: Broadcast) -> Iterator[tuple]:
    for batch in slices(batches, "text"):
        yield batch["doc_id"], *zip(
            *map(model.value.predict, batch["text"].to_pylist())
        )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning `doc_id`, `family`, `lang_pred` and a confidence `score` in [0, 1].

    Text that is null or has no letters gets "und", a null family and a score of 0. Null IDs and duplicate rows pass
    through, other columns are ignored, and empty input returns no rows.
    """
    return map_batches(
        docs_df.select(
            F.col("doc_id").cast("bigint"), coalesce_to_empty().alias("text")
        ),
        _predict,
        "doc_id bigint, family string, lang_pred string, score double",
        model=docs_df.sparkSession.sparkContext.broadcast(model),
    )

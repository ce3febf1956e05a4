"""Toxic passage detection using maximal scoring segments of token log-odds.

1. Count tokens and their stems in toxic and clean documents. Strong toxicity indicators are scored by their log-odds,
   smoothed with a Dirichlet prior. Rare tokens are pooled by stem, which catches unseen forms of a heavily inflected
   insult but not words that merely share a prefix with one. All other tokens score slightly below zero.
2. Find every maximal scoring segment of a text in one linear scan (Ruzzo and Tompa, 1999).
3. In clean text of n tokens, about K n exp(-lambda S) segments exceed the minimum score by S (Karlin and Altschul,
   1990). With K and lambda fitted on clean documents, a passage's significance is the negative log of that number.
   This corrects for chance matches in long texts while still detecting a single toxic passage in a long clean text.
4. Logistic regression maps the sum and maximum of the significances to a probability.

Steps 3 and 4 use leave-one-out fitting: each training document is scanned with its own token counts excluded.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress, count, groupby, islice, repeat
from operator import itemgetter
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fwdlake.functions.columns import total
from fwdlake.llm.corpus import bounded_sample, join_texts, coalesce_to_empty
from fwdlake.llm.near_dedup import near_duplicates
from fwdlake.llm.workers import Batches, map_batches, ship_library, slices
from fwdlake.operators.lineage import ScratchSpace

RESULT_SCHEMA = "struct<score double, passages array<struct<start int, stop int, log_odds double, p_value double>>>"

_TOKEN_PATTERN = re.compile(r"\w+")
_CHUNK_PATTERN = re.compile(r"(?s).{1,262144}\w*")
_STEM_LENGTHS = range(8, 2, -1)
# Weaker log-odds of either sign reflect language and topic rather than insults, and accumulate as noise in long texts.
_MIN_TOXIC_LOG_ODDS = 1.5
# Critical value of the G-test at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# Background tokens must score below zero, or a passage would never end.
_MAX_BACKGROUND_SCORE = -0.005

_get_prefix = itemgetter(slice(min(_STEM_LENGTHS)))


class Segment(NamedTuple):
    """A text span from `start` to `stop`, with the sum of its token scores."""

    start: int
    stop: int
    log_odds: float


class _Candidate(NamedTuple):
    """A segment with its starting and ending cumulative scores, and the index of the last one that starts lower."""

    start: int
    stop: int
    low: float
    high: float
    lower: int


def _tokenize_in_chunks(text: str) -> Iterator[list[str]]:
    """Yield lowercase tokens one chunk at a time to bound memory use on very large texts."""
    return (
        list(map(str.lower, _TOKEN_PATTERN.findall(chunk[0])))
        for chunk in _CHUNK_PATTERN.finditer(text)
    )


def _get_stems(entry: str) -> list[str]:
    """Return the prefix stems of a token or longer stem, longest first. Stems are marked with a trailing hyphen."""
    term = entry.removesuffix("-")
    return [
        stem
        for length in _STEM_LENGTHS
        if length <= len(term) and (stem := f"{term[:length]}-") != entry
    ]


class _PrefixFilter:
    """Selects the few tokens that start with one of the given entries, so that only those need a lookup."""

    def __init__(self, entries: Iterable[str]):
        terms = sorted({entry.removesuffix("-") for entry in entries})
        self._by_head = {
            prefix: tuple(group) for prefix, group in groupby(terms, _get_prefix)
        }

    def places_in(self, tokens: Sequence[str]) -> Iterator[int]:
        return compress(
            count(),
            map(
                str.startswith,
                tokens,
                map(self._by_head.get, map(_get_prefix, tokens), repeat(())),
            ),
        )


@dataclass(frozen=True)
class Lexicon:
    """Token and stem `scores`, with a default `background` score for tokens that match no entry."""

    scores: Mapping[str, float]
    background: float

    @cached_property
    def _scored(self) -> _PrefixFilter:
        return _PrefixFilter(
            entry for entry, score in self.scores.items() if score != self.background
        )

    def score(self, token: str) -> float:
        return next(
            (
                self.scores[entry]
                for entry in (token, *_get_stems(token))
                if entry in self.scores
            ),
            self.background,
        )

    def scan(self, text: str) -> tuple[list[Segment], int]:
        """Return all maximal scoring segments of a text, and its token count."""
        segments, token_count = self.scan_tokens(_tokenize_in_chunks(text))
        matches = _TOKEN_PATTERN.finditer(text)
        spans = {}
        consumed = 0
        for index in sorted(
            {index for seg in segments for index in (seg.start, seg.stop - 1)}
        ):
            spans[index], consumed = (
                next(islice(matches, index - consumed, None)).span(),
                index + 1,
            )
        return [
            Segment(spans[seg.start][0], spans[seg.stop - 1][1], seg.log_odds)
            for seg in segments
        ], token_count

    def scan_tokens(
        self, token_lists: Iterable[Sequence[str]]
    ) -> tuple[list[Segment], int]:
        """Like `scan`, but return token ranges instead of character ranges. Background runs are skipped in one step."""
        token_scores, token_count = [], 0
        for tokens in token_lists:
            token_scores += [
                (token_count + index, self.score(tokens[index]))
                for index in self._scored.places_in(tokens)
            ]
            token_count += len(tokens)
        candidates: list[_Candidate] = []
        running_total, stop = 0.0, 0
        for index, score in token_scores:
            low = running_total + (index - stop) * self.background
            running_total, stop = low + score, index + 1
            if running_total <= low:
                continue
            start, prev_index = index, len(candidates) - 1
            while prev_index >= 0:
                prev = candidates[prev_index]
                if prev.low < low:
                    if prev.high >= running_total:
                        break
                    start, low = prev.start, prev.low
                    del candidates[prev_index:]
                prev_index = prev.lower
            candidates.append(_Candidate(start, stop, low, running_total, prev_index))
        return [
            Segment(seg.start, seg.stop, seg.high - seg.low) for seg in candidates
        ], token_count


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: `decay` is lambda, `rate` is K, `curve` is the logistic intercept and `evidence` weights."""

    lexicon: Lexicon
    decay: float = 1.0
    rate: float = 1.0
    curve: Sequence[float] = (-10.0, 0.0, 0.0)

    def significance(self, log_odds, token_count, functions: ModuleType = math):
        """Return -log of the expected number of such segments in a clean text of this length. Pass `F` for Columns."""
        return self.decay * (log_odds - _MIN_TOXIC_LOG_ODDS) - functions.log(
            self.rate * token_count
        )

    def evidence(
        self, log_odds: Sequence[float], token_count: int
    ) -> tuple[float, float, float]:
        significances = [
            0.0,
            *(max(0.0, self.significance(score, token_count)) for score in log_odds),
        ]
        return 1.0, math.sqrt(sum(significances)), math.sqrt(max(significances))

    def judge(self, text: str) -> tuple[float, list[tuple]]:
        """Return the probability that a text is toxic, and its significant passages with their p-values."""
        segments, token_count = self.lexicon.scan(text)
        logit = math.sumprod(
            self.curve,
            self.evidence([segment.log_odds for segment in segments], token_count),
        )
        scored_segments = (
            (segment, self.significance(segment.log_odds, token_count))
            for segment in segments
        )
        passages = [
            (*segment, -math.expm1(-math.exp(-value)))
            for segment, value in scored_segments
            if value > 0
        ]
        return (1 + math.tanh(logit / 2)) / 2, passages


class _LexiconBuilder:
    """Builds lexicons from the (clean, toxic) `counts` of tokens and stems, given `class_totals` over all tokens."""

    def __init__(
        self,
        counts: Mapping[str, Sequence[int]],
        class_totals: Sequence[int],
        prior: float,
    ):
        self._share = class_totals[1] / sum(class_totals)
        self._prior = prior
        self._counts = {
            entry: list(class_counts) for entry, class_counts in counts.items()
        }
        self._harmless = {
            entry
            for entry, class_counts in counts.items()
            if _is_harmless(*class_counts, self._share)
        }
        self._counted = _PrefixFilter(counts)
        scores = self._settle(self._counts)
        self._claims = {
            entry: _get_stem_deductions(*self._counts[entry], score)
            for entry, score in scores.items()
        }
        toxic_entry_counts = [
            self._claims[entry] for entry, score in scores.items() if score
        ]
        clean_background_rate, toxic_background_rate = (
            1 - np.sum([(0, 0), *toxic_entry_counts], axis=0) / class_totals
        )
        self._background = min(
            _MAX_BACKGROUND_SCORE,
            math.log(toxic_background_rate / clean_background_rate),
        )
        self.lexicon = self._as_lexicon(scores, self._harmless)

    def _as_lexicon(
        self, scores: Mapping[str, float], harmless: Iterable[str]
    ) -> Lexicon:
        background = self._background
        return Lexicon(
            {entry: scores.get(entry) or background for entry in (*scores, *harmless)},
            background,
        )

    def _score(self, clean: int, toxic: int) -> float | None:
        """Return the log-odds if significantly toxic, 0 if significantly below the threshold, and None otherwise."""
        log_odds = math.log(toxic / self._share + self._prior) - math.log(
            clean / (1 - self._share) + self._prior
        )
        if (
            log_odds > _MIN_TOXIC_LOG_ODDS
            and _g_statistic(clean, toxic, self._share) >= _G_TEST_CRITICAL_VALUE
        ):
            return log_odds
        return 0.0 if _is_harmless(clean, toxic, self._share) else None

    def _settle(self, counts: Mapping[str, list[int]]) -> dict[str, float]:
        """Score tokens, then stems from longest to shortest, deducting each scored entry's counts from its stems."""
        scores = {}
        for entry in sorted(
            counts, key=lambda entry: (entry.endswith("-"), -len(entry))
        ):
            if (score := self._score(*counts[entry])) is not None:
                scores[entry] = score
                clean, toxic = _get_stem_deductions(*counts[entry], score)
                _increment_counts(counts, _get_stems(entry), -clean, -toxic)
        return scores

    def lexicon_without(
        self, token_lists: Iterable[Sequence[str]], is_toxic: bool
    ) -> Lexicon:
        """Build the leave-one-out lexicon for a training text by excluding that text's own counts."""
        matched_tokens = {
            tokens[index]
            for tokens in token_lists
            for index in self._counted.places_in(tokens)
        }
        doc_entries = [
            entry
            for token in matched_tokens
            for entry in (token, *_get_stems(token))
            if entry in self._counts
        ]
        counts = {entry: self._counts[entry].copy() for entry in doc_entries}
        for entry in counts.keys() & self._claims.keys():
            _increment_counts(counts, _get_stems(entry), *self._claims[entry])
        _increment_counts(counts, doc_entries, -(not is_toxic), -is_toxic)
        return self._as_lexicon(
            self._settle(counts), self._harmless.intersection(counts)
        )


def _get_stem_deductions(clean: int, toxic: int, score: float) -> tuple[int, int]:
    """Return the counts to deduct from an entry's stems: all but one, so only many toxic variants can flag a stem."""
    return (clean, toxic - 1) if score > 0 else (clean - 1, toxic)


def _increment_counts(
    counts: Mapping[str, list[int]], entries: Iterable[str], clean: int, toxic: int
) -> None:
    for class_counts in filter(None, map(counts.get, entries)):
        class_counts[0] += clean
        class_counts[1] += toxic


def _log_odds_to_toxic_rate(log_odds: float, base_rate: float) -> float:
    """Convert a token's log-odds to the fraction of its occurrences that are in toxic documents."""
    return 1 / (1 + (1 / base_rate - 1) * math.exp(-log_odds))


def _g_statistic(clean, toxic, toxic_rate: float, functions: ModuleType = math):
    """Compute the G statistic of the two counts against an expected toxic rate. Pass `F` for Columns."""
    clean, toxic = clean + 1e-9, toxic + 1e-9
    expected = (clean + toxic) * toxic_rate
    return 2 * (
        toxic * functions.log(toxic / expected)
        + clean * functions.log(clean / (clean + toxic - expected))
    )


def _is_harmless(clean, toxic, base_rate: float, functions: ModuleType = math):
    threshold = _log_odds_to_toxic_rate(_MIN_TOXIC_LOG_ODDS, base_rate)
    return (toxic < (clean + toxic) * threshold) & (
        _g_statistic(clean, toxic, threshold, functions) >= _G_TEST_CRITICAL_VALUE
    )


def _count_tokens(batches: Batches) -> Iterator[tuple]:
    """Count document frequencies per class, so that repetition within a document cannot inflate a token's score."""
    for batch in slices(batches, "text", 8 << 20):
        clean, toxic = Counter(), Counter()
        for is_toxic, text in zip(batch["toxic"], batch["text"]):
            (toxic if is_toxic.as_py() else clean).update(
                set().union(*_tokenize_in_chunks(text.as_py()))
            )
        tokens = list(clean.keys() | toxic.keys())
        yield tokens, [clean[token] for token in tokens], [
            toxic[token] for token in tokens
        ]


def _scan_left_out(batches: Batches, tally: Broadcast) -> Iterator[tuple]:
    def scan(text: str, is_toxic: bool) -> tuple[list[float], int]:
        token_lists = list(_tokenize_in_chunks(text))
        segments, token_count = tally.value.lexicon_without(
            token_lists, is_toxic
        ).scan_tokens(token_lists)
        return [segment.log_odds for segment in segments], token_count

    for batch in slices(batches, "text"):
        yield batch["toxic"], *zip(
            *map(scan, batch["text"].to_pylist(), batch["toxic"].to_pylist())
        )


def _prepare_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates per label, so one widely copied text cannot skew token scores."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled = bounded_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_documents,
        "doc_id",
    )
    texts = (
        docs.select("doc_id", coalesce_to_empty().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .select("toxic", "text")
    )
    # Different texts may share an id, so assign surrogate ids and materialize them to keep them stable across retries.
    texts = scratch.store(texts.withColumn("doc_id", F.monotonically_increasing_id()))
    clustered = join_texts(
        texts, near_duplicates(texts).select("doc_id", "component_id"), "doc_id"
    )
    return (
        clustered.groupBy("component_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("component_id")
    )


def _explode_stems(entries: DataFrame) -> DataFrame:
    """Return one row per `stem` of each `entry`. An entry that is already a stem also maps to itself."""
    term = F.substring_index("entry", "-", 1)
    return (
        entries.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
        .where(F.col("length") <= F.length(term))
        .select(
            *entries.columns, F.concat(F.left(term, "length"), F.lit("-")).alias("stem")
        )
    )


def _collect_token_stats(
    texts: DataFrame, prior: float, max_tokens: int, scratch: ScratchSpace
) -> _LexiconBuilder:
    """Count all tokens and stems, then collect the toxic candidates and their harmless exceptions."""
    clean, toxic = F.col("clean"), F.col("toxic")
    sums = F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic")
    tokens = (
        map_batches(texts, _count_tokens, "entry string, clean bigint, toxic bigint")
        .groupBy("entry")
        .agg(*sums)
    )
    tokens, class_totals = scratch.store_measured(
        tokens, F.struct(total(clean) + 1, total(toxic) + 1)
    )
    base_rate = class_totals[1] / sum(class_totals)
    # Select candidates at half the thresholds, since leaving out a clean document may push them over the full ones.
    g_stat = _g_statistic(clean, toxic, base_rate, F)
    is_harmless = _is_harmless(clean, toxic, base_rate, F)
    is_candidate = (g_stat >= _G_TEST_CRITICAL_VALUE / 2) & (
        toxic
        > (clean + toxic) * _log_odds_to_toxic_rate(_MIN_TOXIC_LOG_ODDS / 2, base_rate)
    )
    stems = _explode_stems(tokens).groupBy("stem").agg(*sums)
    entries = scratch.store(tokens.union(stems).where(is_candidate | is_harmless))
    candidates = (
        entries.where(is_candidate).orderBy(g_stat.desc(), "entry").limit(max_tokens)
    )
    exceptions = (
        _explode_stems(entries.where(is_harmless))
        .join(
            F.broadcast(candidates.select(F.col("entry").alias("stem"))),
            "stem",
            "left_semi",
        )
        .drop("stem")
        .distinct()
        .orderBy(clean.desc(), "entry")
        .limit(max_tokens)
    )
    counts = {
        row.entry: (row.clean, row.toxic)
        for row in candidates.union(exceptions).collect()
    }
    return _LexiconBuilder(counts, class_totals, prior)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float = 0.1
) -> list[float]:
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge * weights
        )
    return weights.tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_tokens: int = 100_000,
    prior: float = 4.0,
) -> ToxicityModel:
    """Fit a model on the full texts of up to `max_documents` sampled documents with (`doc_id`, `toxic`) labels.

    The lexicon keeps the `max_tokens` most predictive tokens and stems, and up to as many harmless exceptions. `prior`
    is the pseudocount per entry, split between the classes in proportion to their size. Null labels and null ids are
    ignored, and a document with multiple labels is toxic if any of them is. Without examples of both classes, every
    text scores about 0.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.store(
            _prepare_training_texts(docs, labels, max_documents, scratch)
        )
        builder = _collect_token_stats(texts, prior, max_tokens, scratch)
        broadcast_builder = docs.sparkSession.sparkContext.broadcast(builder)
        schema = "toxic boolean, log_odds array<double>, tokens bigint"
        scans = map_batches(texts, _scan_left_out, schema, tally=broadcast_builder)
        is_clean = ~F.col("toxic")
        log_odds = F.col("log_odds")
        excess = F.aggregate(
            log_odds, F.lit(0.0), lambda acc, score: acc + score - _MIN_TOXIC_LOG_ODDS
        )
        metrics = F.size(log_odds), excess, F.col("tokens")
        # One pseudo-segment with S = 1 keeps the estimates finite if clean texts have none; in theory, lambda = 1.
        scans, clean_totals = scratch.store_measured(
            scans, F.struct(*(total(metric, is_clean) + 1 for metric in metrics))
        )
        model = ToxicityModel(
            builder.lexicon,
            decay=clean_totals[0] / clean_totals[1],
            rate=clean_totals[0] / clean_totals[2],
        )
        significant_scores = F.filter(
            log_odds, lambda score: model.significance(score, F.col("tokens"), F) > 0
        )
        examples = scans.select("toxic", significant_scores, "tokens").collect()
    targets = np.array([toxic for toxic, _, _ in examples], bool)
    if targets.all() or not targets.any():
        return model
    features = np.array(
        [model.evidence(scores, token_count) for _, scores, token_count in examples]
    )
    return replace(model, curve=_fit_logistic_regression(features, targets))


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    arrow_type = to_arrow_type(DataType.fromDDL(RESULT_SCHEMA))

    @F.arrow_udf(RESULT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.judge(text.as_py()) for text in texts], arrow_type
        )

    return score_texts(coalesce_to_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a full-text toxicity `score` from 0 to 1, and the significant `passages` for each row.

    Each passage has a zero-based, end-exclusive character range, log-odds and a p-value. Null and empty texts have no
    passages and score like any other text without them. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _build_score_column(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.where(_build_score_column(docs, model)["score"] < threshold)

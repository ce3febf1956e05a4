"""Exact token counts for documents of any length, computed by encoding and aligning overlapping chunks.

Long documents are split into overlapping chunks that are encoded in parallel. Tokens near a chunk's edges may be
wrong, so adjacent chunks are spliced at a stable boundary in their overlap: a letter or digit followed by a different
character class, where the offsets of both encodings show that a new word begins. The tokenizer merges only within
words and pre-tokenizes from left to right, so text on one side of such a boundary cannot affect tokens on the other.
Where splice points do not align, only the span between the nearest aligned ones is re-encoded, with increasing
overlaps and ultimately as a single chunk.
"""

from __future__ import annotations

import hashlib
import logging
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os import PathLike

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import total
from fwdlake.llm.corpus import join_texts, coalesce_to_empty
from fwdlake.llm.workers import Batches, iter_rows, map_batches, slices
from fwdlake.locations import Location
from fwdlake.operators.lineage import ScratchSpace, materialize_as_parquet
from fwdlake.operators.skew import lookup_join

log = logging.getLogger(__name__)

# Matches text up to the next space that follows a non-whitespace character. Such a space always begins a new word.
_SEGMENT_PATTERN = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*+|\s+")
_VALIDATION_TEXT = "It's one of the  2 best,\n \nin the U.S.A.  - or\tso é 日本 "
_WORD_CACHE_SIZE = 600_000
_OVERLAP_GROWTH_FACTOR = 8


class _CachingEncoder:
    """Tokenizer wrapper that disables truncation and padding and caches per-word token counts."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts: dict[str, int] = {}
        # Splitting a special token or contraction at a chunk boundary can affect up to this many characters.
        self.margin = max(
            [
                4,
                *(
                    len(token.content)
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )

    def encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def keeps_words_apart(self) -> bool:
        segmented_ids = chain.from_iterable(
            self.encode(segment).ids
            for segment in _SEGMENT_PATTERN.findall(_VALIDATION_TEXT)
        )
        return (
            self._tokenizer.pre_tokenizer is not None
            and list(segmented_ids) == self.encode(_VALIDATION_TEXT).ids
        )

    def count_whole(self, text: str) -> int:
        """Count the tokens in a single-chunk text. No offsets are needed because there is nothing to splice."""
        if len(self._counts) > _WORD_CACHE_SIZE:
            self._counts.clear()
        segments = _SEGMENT_PATTERN.findall(text)
        cache_misses = set(segments).difference(self._counts)
        self._counts.update(
            (segment, len(self.encode(segment))) for segment in cache_misses
        )
        count = sum(map(self._counts.__getitem__, segments))
        for segment in cache_misses:
            if len(segment) > 16:
                del self._counts[segment]
        return count

    def splice_point(
        self, text: str, encoding: Encoding, start: int, stop: int
    ) -> tuple[int, int] | None:
        """Return (offset, preceding token count) of the overlap's first stable boundary clear of the margins, if any."""
        indices = range(len(encoding))
        first_index = bisect_left(
            indices,
            start + self.margin,
            key=lambda index: encoding.token_to_chars(index)[1],
        )
        for index in indices[first_index:-1]:
            offset = encoding.token_to_chars(index)[1]
            if offset >= min(stop, len(text)) - self.margin:
                break
            before, after = text[offset - 1], text[offset]
            is_boundary = (before.isalpha() and not after.isalpha()) or (
                before.isdecimal() and not after.isnumeric()
            )
            if is_boundary and encoding.token_to_word(index) != encoding.token_to_word(
                index + 1
            ):
                return offset, index + 1
        return None


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _count_single_chunks(
    batches: Batches, definition: Broadcast, chunk_chars: int
) -> Iterator[tuple]:
    encoder = _get_encoder(definition.value)
    for batch in slices(batches, "text"):
        texts = batch["text"].to_pylist()
        counts = [
            encoder.count_whole(text) if len(text) <= chunk_chars else None
            for text in texts
        ]
        digests = [_digest(text) if len(text) > chunk_chars else None for text in texts]
        yield batch["doc_id"], batch["n_bytes"], counts, digests


def _cut_into_chunks(
    batches: Batches, chunk_chars: int, overlap: int
) -> Iterator[tuple]:
    """Split each span into chunks that overlap by `overlap` characters."""
    for digest, text, spans in iter_rows(batches, "text"):
        for span in spans:
            starts = range(
                span["start"],
                max(span["start"] + 1, span["stop"] - overlap),
                chunk_chars,
            )
            for start in starts:
                chunk = text[start : min(start + chunk_chars + overlap, span["stop"])]
                yield [digest], [start], [start == starts[0]], [start == starts[-1]], [
                    chunk
                ]


def _encode_chunks(
    batches: Batches, definition: Broadcast, overlap: int
) -> Iterator[tuple]:
    """Yield each chunk's token count and its head and tail splice points, with the token count outside each point."""
    encoder = _get_encoder(definition.value)

    def encode_chunk(start: int, is_first: bool, is_last: bool, text: str) -> tuple:
        encoding = encoder.encode(text)
        length, n_tokens = len(text), len(encoding)
        head = (0, 0) if is_first else encoder.splice_point(text, encoding, 0, overlap)
        tail = (
            (length, n_tokens)
            if is_last
            else encoder.splice_point(text, encoding, length - overlap, length)
        )
        return (
            start + length,
            n_tokens,
            head and (start + head[0], head[1]),
            tail and (start + tail[0], n_tokens - tail[1]),
        )

    for batch in slices(batches, "text"):
        results = map(
            encode_chunk,
            *(
                batch[name].to_pylist()
                for name in ("start", "is_first", "is_last", "text")
            ),
        )
        yield batch["digest"], batch["start"], batch["is_first"], *zip(*results)


def _merge_aligned_chunks(
    texts: DataFrame, definition: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return one row per run of chunks between aligned splice points, with the `tokens` it adds to its document.

    A splice point is aligned if both adjacent chunks report the same boundary. A single-chunk run is resolved. A longer
    run returns its `span` for re-encoding, and only subtracts the tokens outside its two outer splice points.
    """
    base_schema = "digest binary, start bigint, is_first boolean"
    splice_type = "struct<place bigint, beyond bigint>"
    chunk_schema = f"{base_schema}, is_last boolean, text string"
    encoded_schema = f"{base_schema}, stop bigint, tokens bigint, head {splice_type}, tail {splice_type}"
    # A single shuffle both deduplicates repeated documents and distributes their chunks across the cluster.
    chunks = map_batches(
        texts, _cut_into_chunks, chunk_schema, chunk_chars=chunk_chars, overlap=overlap
    ).distinct()
    doc_window = Window.partitionBy("digest").orderBy("start")
    begins_run = F.col("is_first") | (
        F.lag("tail.place").over(doc_window) == F.col("head.place")
    )
    is_resolved = F.count("*") == 1
    overlap_tokens = F.min_by("head.beyond", "start") + F.max_by("tail.beyond", "start")
    return (
        map_batches(
            chunks,
            _encode_chunks,
            encoded_schema,
            definition=definition,
            overlap=overlap,
        )
        .withColumn("begins_run", begins_run)
        .withColumn("run", F.count_if("begins_run").over(doc_window))
        .groupBy("digest", "run")
        .agg(
            (F.when(is_resolved, F.sum("tokens")).otherwise(0) - overlap_tokens).alias(
                "tokens"
            ),
            F.when(
                ~is_resolved,
                F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")),
            ).alias("span"),
        )
    )


def _compute_partial_token_counts(
    texts: DataFrame,
    definition: Broadcast,
    chunk_chars: int,
    overlap: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """For each (`digest`, `text`, `spans`), return rows whose `tokens` sum to the token count of its spans."""
    merged = _merge_aligned_chunks(
        texts, definition, max(chunk_chars, 2 * overlap), overlap
    )
    runs, unresolved_chars = scratch.store_measured(
        merged, total(F.col("span.stop") - F.col("span.start"))
    )
    if not unresolved_chars:
        return runs
    log.info(
        "%d characters are encoded again with overlaps wider than %d",
        unresolved_chars,
        overlap,
    )
    spans = (
        runs.filter(F.col("span").isNotNull())
        .groupBy("digest")
        .agg(F.collect_list("span").alias("spans"))
    )
    retry_texts = scratch.store(
        join_texts(texts.drop("spans").distinct(), spans, "digest")
    )
    return runs.union(
        _compute_partial_token_counts(
            retry_texts,
            definition,
            chunk_chars,
            overlap * _OVERLAP_GROWTH_FACTOR,
            scratch,
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    chunk_chars: int = 32_768,
    overlap: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, exactly as if encoded without chunking.

    The file must be a `tokenizers` definition that splits text into words before merging; others are rejected. No
    special tokens are added, but any in the text count as one token each. Null and empty texts have zero bytes and
    tokens. Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap) < 1:
        raise InvalidInputError("chunks and overlaps need at least one character")
    spark = docs.sparkSession
    tokenizer_bytes = Location(spark, tokenizer_file).read_bytes()
    if not _get_encoder(tokenizer_bytes).keeps_words_apart():
        raise InvalidInputError(
            f"the tokens of {tokenizer_file} reach across words, so chunks cannot be spliced"
        )
    definition = spark.sparkContext.broadcast(tokenizer_bytes)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), coalesce_to_empty().alias("text")
    )
    first_pass = map_batches(
        texts.withColumn("n_bytes", F.octet_length("text").cast("bigint")),
        _count_single_chunks,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, digest binary",
        definition=definition,
        chunk_chars=chunk_chars,
    )
    with ScratchSpace(spark) as scratch:
        doc_sizes, n_long_docs = scratch.store_measured(first_pass, F.count("digest"))
        result = doc_sizes.filter(F.col("digest").isNull())
        if n_long_docs:
            digest = F.unhex(F.sha2("text", 256)).alias("digest")
            is_long = (F.octet_length("text") > chunk_chars) & (
                F.length("text") > chunk_chars
            )
            full_span = F.array(
                F.struct(F.lit(0).alias("start"), F.length("text").alias("stop"))
            ).alias("spans")
            long_texts = texts.filter(is_long).select(digest, "text", full_span)
            partial_counts = _compute_partial_token_counts(
                long_texts, definition, chunk_chars, overlap, scratch
            )
            counts = partial_counts.groupBy("digest").agg(
                F.sum("tokens").alias("n_tokens")
            )
            long_docs = doc_sizes.filter(F.col("digest").isNotNull()).drop("n_tokens")
            result = result.unionByName(
                lookup_join(long_docs, counts, ["digest"], table_rows=n_long_docs)
            )
        return materialize_as_parquet(result.drop("digest"))

"""Corpus operators with their production settings, each applied to a full table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    pieces,
    token_counts,
    toxicity,
    url_filter,
)
from fwdlake.llm.corpus import read_table
from fwdlake.llm.neighbours import VectorIndex
from fwdlake.llm.url_filter import Rule
from fwdlake.llm.warc import WebArchive
from fwdlake.operators.lineage import new_scratch_path
from fwdlake.operators.skew import lookup_join, repartition_small_scan

TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 512
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Upsample curated sources and lower-resource languages; web crawl data makes up the rest.
MIX_CONFIG = mixing.MixConfig(
    domain_of_source={
        **dict.fromkeys(("src1", "src2", "src3", "src4"), "encyclopedias"),
        **dict.fromkeys(("src5", "src6", "src7", "src8"), "books"),
    },
    unlisted_domain="web",
    domain_weights={"web": 55, "encyclopedias": 25, "books": 20},
    lang_weights={"en": 52, "de": 16, "es": 16, "fr": 16},
    share_of_corpus=0.8,
    most_epochs=2,
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidInputError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return f"{tokenizer_dir}/{filename}"


def held_out() -> Column:
    """Flag the 25% of documents that are excluded from all model training and reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    ).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking texts that share 75% of their five-word shingles."""
    return near_dedup.near_duplicates(_read_repartitioned_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive in shared scratch storage, then read back each record's metadata."""
    archive = WebArchive(spark, new_scratch_path(spark))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.read().select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's rate of toxic and low-quality pages.

    Pages are joined to labels on the document id that ends the path, as in /en/123.html. Other pages are unlabelled.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = (
        F.regexp_extract("url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|\z)", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    is_bad = F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias("bad")
    labels = read_table(spark, data_dir, "labels")
    doc_labels = labels.groupBy("doc_id").agg(is_bad)
    url_labels = lookup_join(
        pages.select("url", doc_id).dropna(),
        doc_labels,
        ["doc_id"],
        table_rows=labels.count(),
    )
    return url_filter.classify_urls(pages, url_labels, URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix defined by `MIX_CONFIG`, with one row for each time a document is sampled."""
    docs = read_table(spark, data_dir, "documents").drop("domain", "epoch", "n_tokens")
    return mixing.mix_sources(docs, MIX_CONFIG).select(
        "doc.*", "domain", "epoch", "n_tokens"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and number of flagged passages."""
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(
        _read_repartitioned_documents(spark, data_dir),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", held_out(), "score", predicted, F.size("passages").alias("n_passages")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = _read_repartitioned_documents(spark, data_dir)
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    model = language.fit_languages(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )
    predictions = language.identify_languages(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "family")


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip to the original text."""
    return pieces.encode_pieces(
        _read_repartitioned_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )

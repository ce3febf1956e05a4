"""Convert raw documents to token IDs: filter toxic text, remove exact and near duplicates, mix sources, and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the last
preserve the input columns. See each stage's operator for how it handles nulls, empty or very long texts, duplicate
rows, empty tables and extra columns. Usage: `python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fwdlake.llm import exact_dedup, mixing, near_dedup, pieces, queries, toxicity
from fwdlake.llm.corpus import read_table
from fwdlake.operators.lineage import ScratchSpace, materialize_as_parquet
from fwdlake.operators.skew import repartition_small_scan
from fwdlake.session import get_spark_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in `sf_dir` and drop rows scoring at or above the threshold."""
    return toxicity.drop_toxic(
        repartition_small_scan(docs),
        queries.train_toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows by exact text match. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words are never treated as duplicates."""
    return near_dedup.drop_near_duplicates(repartition_small_scan(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents by source and language to match the configured mixture weights."""
    return mixing.mix_sources(docs, queries.MIX_CONFIG).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token IDs and validate them with a round-trip decode."""
    return pieces.encode_pieces(
        repartition_small_scan(docs),
        queries.resolve_tokenizer_path(queries.PIECE_MODEL),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(get_spark_session(), arguments.corpus).write.parquet(arguments.output)

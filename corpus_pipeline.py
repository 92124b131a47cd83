"""Preprocess raw documents into token IDs for model training.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor only recomputes the current stage.
All stages process full texts of any length and return empty output for empty input. They require
only ``doc_id`` and ``text``; all but the last pass through any other columns, regardless of name.

    spark-submit corpus_pipeline.py <data directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tabforge.llm.bpe import BytePairVocabulary, round_trip
from tabforge.llm.decontamination import Decontaminator
from tabforge.llm.quality_rules import QualityRules
from tabforge.llm.secret_scan import SecretScanCache
from tabforge.llm.simhash import SimHashGrouper
from tabforge.llm.tables import BENCHMARK, DOCUMENTS
from tabforge.runtime import new_scratch_dir
from tabforge.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty texts), repetitive or symbol-heavy."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return SimHashGrouper(shingle_words=3, max_distance=2).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return Decontaminator(BENCHMARK.read(spark, sf_dir)).clean(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` if present. All rows are kept, including duplicates.

    Null and empty texts are unchanged, as are bare hexadecimal strings, which are mostly digests and long numbers.
    """
    redacted_df = SecretScanCache(new_scratch_dir(spark, "ledger")).redact(
        docs, spared_kinds=["hex"]
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document.

    Returns ``doc_id``, ``token_ids`` (no tokens for a null text), ``n_tokens`` and a ``lossless`` round-trip flag.
    """
    encoded_df = docs.select(
        "doc_id",
        "text",
        round_trip("text", BytePairVocabulary.from_file()).alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "lossless"
        ),
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write each to ``<output_dir>/<stage>`` and return the last result."""
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and tokenize a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session("corpus"), options.data_dir, options.output_dir)

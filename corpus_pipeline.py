"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes a session, the previous stage's output, and the source directory. Its output is
checkpointed as Parquet in the shared directory and read back, so losing an executor recomputes at
most one stage. All stages except the last preserve their input columns, regardless of column
names, and every stage returns an empty DataFrame for empty input.

This script accompanies ``holdfast.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import jaccard_join, mixing, pii, quality, queries
from holdfast.llm.frames import ScratchTables, store, unique_column_name


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping each cluster's smallest id and rows with no words or no id."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that reveal it, updating ``n_chars`` where the text length changes."""
    original_length_col = unique_column_name(docs, "length_before")
    masked_df = pii.redact_personal_data(
        docs.withColumn(original_length_col, F.length("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.length("text") != F.col(original_length_col), F.length("text")
        )
        masked_df = masked_df.withColumn("n_chars", n_chars.otherwise(F.col("n_chars")))
    return masked_df.drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to per-source targets. Duplicates keep their id."""
    return mixing.apply_mixture(docs, queries.build_mixture_plan(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip check; null texts get no ids."""
    return queries.encode_with_round_trip_check(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a source directory.

    Each stage's output is deleted once the next is written, so at most two are on disk at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchTables(spark) as scratch:
        for stage in intermediate_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return store(final_stage(spark, docs, sf_dir))

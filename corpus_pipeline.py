"""From raw documents to training data: rules, duplicates, secrets, mixture, pieces.

Each stage takes the documents that the stage before it kept.  All but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import near_duplicates, pieces, quality_rules, secret_scan, source_mixing
from staffline.llm.frames import measured
from staffline.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and furniture lines from the others."""
    return measured(quality_rules.clean(docs))


def deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_one(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and random strings; every document stays."""
    model = secret_scan.train(secret_scan.labelled_samples(docs.select("text")))
    return measured(secret_scan.redact(docs, model))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that small sources gain weight, in random order."""
    return source_mixing.mixed_corpus(docs).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text that they decode to."""
    return pieces.encoded_corpus(docs)


STAGES = [
    ("quality", quality),
    ("deduplication", deduplication),
    ("secrets", secrets),
    ("mixture", mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

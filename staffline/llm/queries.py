"""The corpus operators over a directory of stored tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import (
    language_model,
    license_scan,
    near_duplicates,
    neighbours,
    page_text,
    pieces,
    quality_rules,
    secret_scan,
    source_mixing,
    token_files,
    token_links,
    whitening,
)
from staffline.session import run_dir


def _vocabulary(name: str) -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in random order."""
    return source_mixing.mixed_corpus(_table(spark, tables_dir, "documents"))


def page_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license of every page, from its own notice or from a directory above it."""
    return license_scan.scan(_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encoded_corpus(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.quality_report(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract(_table(spark, tables_dir, "pages"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds every document."""
    return language_model.score_corpus(_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding."""
    return neighbours.nearest_embeddings(_table(spark, tables_dir, "embeddings"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.classes(_table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def token_files_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the tokens of all documents to sequence files and reads back where each document stands, with a checksum."""
    folder = run_dir(spark, "token_files")
    token_files.write(_table(spark, tables_dir, "documents"), folder, _vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.checksums(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common these links are."""
    return token_links.linked(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the leading principal components of all, scaled to variance one."""
    vectors = whitening.on_grid(_table(spark, tables_dir, "embeddings"), steps=64, offset=1_000_000)
    return whitening.whiten(vectors, whitening.fit(vectors))

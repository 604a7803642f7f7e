"""The corpus jobs by name: each takes (spark, folder of input tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldcast.llm.benchmarks import overlap_digests
from fieldcast.llm.credentials import find_secrets
from fieldcast.llm.licenses import scan_licenses
from fieldcast.llm.lines import drop_repeated_lines
from fieldcast.llm.minhash import near_duplicates
from fieldcast.llm.pieces import piece_digests
from fieldcast.llm.quality import score_quality
from fieldcast.llm.spelling import spelling_variants
from fieldcast.llm.toxicity import score_toxicity
from fieldcast.llm.vectors import near_vectors
from fieldcast.llm.warc import archive_pages
from fieldcast.llm.whitening import whiten
from fieldcast.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def warc_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Web pages written to ZIP-packaged archives and read back by record."""
    return archive_pages(read_table(spark, tables, "pages"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in documents; each source is an owner and each document a repository."""
    return find_secrets(read_table(spark, tables, "documents"))


def near_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_duplicates(read_table(spark, tables, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of nearly parallel embeddings."""
    return near_vectors(read_table(spark, tables, "embeddings"))


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Documents encoded to SentencePiece ids and decoded again."""
    return piece_digests(read_table(spark, tables, "documents"), piece_model())


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in documents."""
    return overlap_digests(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in documents."""
    return scan_licenses(read_table(spark, tables, "documents"))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return drop_repeated_lines(read_table(spark, tables, "documents")).select("doc_id", "text", "cut_lines")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings along their 32 leading principal components, at unit variance."""
    return whiten(read_table(spark, tables, "embeddings"))


def spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent words of all documents and the more frequent words they are variants of."""
    return spelling_variants(read_table(spark, tables, "documents"))

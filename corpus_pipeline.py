"""From raw documents to token ids: the corpus pipeline as a list of named stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.benchmarks import benchmark_overlap
from fieldcast.llm.jobs import piece_model
from fieldcast.llm.lines import drop_repeated_lines
from fieldcast.llm.minhash import near_duplicates
from fieldcast.llm.pieces import encode_texts
from fieldcast.llm.tables import stored
from fieldcast.llm.toxicity import score_toxicity
from fieldcast.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't rejected; those without an id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("rejected")), F.col("doc_id") == F.col("rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without(docs, score_toxicity(docs, read_table(spark, tables, "labels")).where("predicted = 1"))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those with nothing else left go."""
    cut = drop_repeated_lines(docs)
    changed = F.col(cut.columns[-1]) > 0
    left = cut.where(~changed | F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of nearly equal ones."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_leaked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that share no passage with a benchmark."""
    return without(docs, benchmark_overlap(docs, read_table(spark, tables, "benchmark")).where("size(hits) > 0"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, ids) of every document, ready for training."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_deduplication", drop_copied_lines),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_leaked),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)

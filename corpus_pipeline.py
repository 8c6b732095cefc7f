"""From raw documents to sampled subword pieces for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written to shared storage
and read again as the next stage's documents. All stages but the last return the columns of the
documents table. ``folder`` holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from replika.llm import benchmark_overlap, language, line_templates, piece_sampling, simhash_links
from replika.llm.jobs import PIECE_MODEL, table
from replika.llm.tables import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tell each document's language, which corrects or fills in its label; documents without a letter have none and go."""
    return language.settle_language(docs)


def no_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines whose template recurs across documents."""
    return line_templates.without_recurring_lines(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return simhash_links.drop_near_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Segment each text into subword pieces in two different random ways."""
    found = piece_sampling.sample_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    return found.select("row.*", "sample", "ids", "log_prob", "log_inclusion")


STAGES = [
    ("language", known_language),
    ("line templates", no_boilerplate),
    ("near copies", no_near_copies),
    ("benchmark passages", no_benchmarks),
    ("pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one makes."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs

"""Jobs that apply each operator to the tables of a folder.

Each takes a session and the folder holding ``<table>.parquet`` and returns a DataFrame. Files and
intermediate tables go below the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replika.llm import (
    benchmark_overlap,
    embedding_links,
    language,
    lexical_search,
    line_templates,
    merkle_log,
    page_text,
    piece_sampling,
    repeated_passages,
    retrieval_packing,
    shard_tree,
    simhash_links,
    token_files,
)
from replika.session import work_root

SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files, read them back and return each document's place."""
    path = work_root(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path,
                                  f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn(docs.where(~held_out))
    found = language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    placed = shard_tree.place(table(spark, root, "documents"), shard_tree.even_tree(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and a digest of the rest."""
    found = repeated_passages.remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        repeated_passages.text_sha256(F.col("kept")).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words those cover."""
    found = benchmark_overlap.find_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = benchmark_overlap.n_hit(F.col("hits"))
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash_links.simhash_groups(table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = page_text.extract_text(table(spark, root, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near copies of every vector, compared within its label."""
    return embedding_links.near_vectors(table(spark, root, "embeddings"))


def recurring_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate lines that recur across documents."""
    found = line_templates.drop_recurring_lines(table(spark, root, "documents"))
    return found.select("row.doc_id", "n_dropped", "text")


def piece_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct random segmentations of every document into subword pieces, their scores and a checksum of what they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    found = piece_sampling.sample_pieces(docs, model, decoded=True)
    return found.select("row.doc_id", "sample", "ids", "log_prob", "log_inclusion", F.crc32("text").alias("text_crc32"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether it still proves a copy in which some texts lost their capitals."""
    docs = table(spark, root, "documents")
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = merkle_log.record_digest(*fields, F.col("text"))
    claim = F.when(altered, merkle_log.record_digest(*fields, lowered)).otherwise(digest)
    proofs = merkle_log.prove_rows(docs.select("doc_id", F.col("lang").alias("grp"), digest.alias("digest"), claim.alias("claim")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    pieces = retrieval_packing.pack_documents(table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

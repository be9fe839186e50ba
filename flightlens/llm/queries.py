"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    alignment, collocations, decontamination, extraction, near_duplicates, packing, personal_data, quality, repeated_spans, secrets, shards, word_pieces,
)
from flightlens.llm.components import stored
from flightlens.sources.tables import read_table

SHARDS = [f"shard-{n:04d}" for n in range(256)]


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes that a 100-byte string repeats from earlier in the corpus."""
    return repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's output shard."""
    return shards.place(read_table(spark, tables_dir, "documents"), "doc_id", SHARDS)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials, by their places."""
    documents = read_table(spark, tables_dir, "documents")
    candidates = stored(secrets.find_candidates(documents), "candidates")
    return secrets.secrets_by_document(documents, secrets.find_secrets(candidates))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that also stand in a benchmark, and a digest of the items they come from."""
    hits = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts per kind, a digest of the fixed patterns' spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
                        F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"), personal_data.span_text(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers, matched: numbers of groups and links, and a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (alignment.BYTE_TOKENS, alignment.PIECE_TOKENS)]
    rows = alignment.align(read_table(spark, tables_dir, "documents"), *paths, digest=True)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def word_pieces_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens of the lower-case word vocabulary: their number, and digests of the ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.TOKENIZER)
    rows = word_pieces.decode(word_pieces.encode(read_table(spark, tables_dir, "documents"), path), path)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))

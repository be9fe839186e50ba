"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. Between stages the documents are written as Parquet to the shared
working folder, so a lost executor never costs more than the stage at hand.

    from corpus_pipeline import run
    packed = run(spark, "/data/corpus")  # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm import decontamination, near_duplicates, packing, quality, secrets
from flightlens.llm.components import stored
from flightlens.llm.queries import tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what a quality rule rejects."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a marker; every document stays."""
    candidates = stored(secrets.find_candidates(docs), "candidates")
    return secrets.redact(docs, secrets.find_secrets(candidates))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scan", redacted_documents),
    ("best-fit packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. Its result is written and read again, so a stage that fails
starts from its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm import byte_bpe, decontamination, near_duplicates, quality, secret_scan
from socialpulse.llm.queries import rank_file
from socialpulse.llm.spans import replace_spans
from socialpulse.llm.staging import staged


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _only(docs, quality.judge_quality(docs).where("kept"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("kept"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _only(docs, decontamination.judge_contamination(docs, benchmark).where("not contaminated"))


def secret_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by their kind; every document stays."""
    found = secret_scan.find_secrets(docs).where(F.size("spans") > 0).select("doc_id", "spans")
    joined = docs.join(found, "doc_id", "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(replace_spans(F.col("text"), F.col("spans")))
    size = F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    changed = joined.withColumn("text", clean).withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document: doc_id, ids and the byte offset of each token."""
    return byte_bpe.encode_texts(docs, rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret removal", secret_removal),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs

"""The corpus jobs over a folder of tables, each returned as digests and counts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    language_model,
    near_duplicates,
    privacy,
    quality,
    repeated_passages,
    secret_scan,
    token_alignment,
    token_records,
    web_archive,
)
from socialpulse.llm.spans import spans_text
from socialpulse.llm.staging import new_folder, staged


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def secret_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[secret_scan.count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        secret_scan.spans_digest(F.col("base")).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def chat_round_trip(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the result."""
    read = chat_format.read_conversations(chat_format.format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat_format.masked_text(F.col("formatted"), F.col("loss_spans"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        _sha256(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    judged = decontamination.judge_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def rank_file(folder: str | None = None) -> str:
    """The default vocabulary, in a folder that TOKENIZER_DIR names if not given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), rank_file())
    return byte_bpe.decode_ids(encoded.drop("starts"), rank_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    found = privacy.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[secret_scan.count_kind(F.col("base"), k).alias(f"n_{k}") for k in privacy.KINDS],
        secret_scan.spans_digest(F.col("base")).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=4)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model that never saw a seventh of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and look every page's URL up in them."""
    archives, index = new_folder(spark, "archives"), new_folder(spark, "capture-index")
    pages = _table(spark, tables_dir, "pages")
    web_archive.write_archives(pages, archives)
    web_archive.build_index(spark, archives, index)
    return web_archive.find_captures(spark, index, pages.select(web_archive.target_url().alias("url"))).withColumns(
        {c: F.col(c).cast("long") for c in ("page_id", "refers_to")}
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_record_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents into record files, and describe what is read back."""
    records, index = new_folder(spark, "records"), new_folder(spark, "record-index")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_records.write_records(_table(spark, tables_dir, "documents"), vocabulary, records, index, end_id=2)
    read = token_records.read_records(spark, records, index)
    described = read.select("doc_id", "part", "before", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    placed = token_records.with_starts(described, spark.read.parquet(index))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def token_alignments(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' ids correspond in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align_texts(_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = staged(token_alignment.pair_counts(aligned, token_alignment.same_bytes(*files)), "pair-counts")
    return token_alignment.link_counts(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )

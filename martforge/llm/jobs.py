"""Corpus jobs by name: each takes (spark, source_dir), a folder of ``<table>.parquet``.

They apply one operator with production settings to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontamination import contamination
from martforge.llm.html_text import extract_text
from martforge.llm.jaccard import near_duplicates
from martforge.llm.languages import fit, identify
from martforge.llm.licences import scan_licences
from martforge.llm.mixing import mix_sources
from martforge.llm.quality import clean_lines
from martforge.llm.secrets import scan_secrets
from martforge.llm.token_counts import count_tokens, vocabulary
from martforge.llm.token_files import read_tokens, write_tokens
from martforge.llm.warc import archive_pages
from martforge.session import new_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC and list the records read back from the archives."""
    records = archive_pages(_table(spark, source_dir, "pages"), new_run_dir(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, starting from an empty cache."""
    return count_tokens(_table(spark, source_dir, "documents"), vocabulary(WORD_TOKENIZER), new_run_dir(spark, "token-counts"))


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets and linked credentials of every document."""
    return scan_secrets(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, source_dir, "pages"))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return clean_lines(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share")


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licences(_table(spark, source_dir, "documents"))


def token_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    folder = new_run_dir(spark, "tokens")
    write_tokens(_table(spark, source_dir, "documents"), folder, vocabulary(BYTE_TOKENIZER), END_ID)
    return read_tokens(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates every document belongs to."""
    return near_duplicates(_table(spark, source_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in random order."""
    return mix_sources(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest (held_out) measure it."""
    docs = _table(spark, source_dir, "documents")
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = docs.select("doc_id", "text", F.col("lang").alias("language"), (key % 5 == 0).alias("held_out"))
    return identify(docs, fit(docs.where("not held_out")), ("doc_id", "held_out"))

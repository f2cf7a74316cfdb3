"""Operators as pipeline stages: documents in, the documents worth keeping out.

Every stage takes ``(spark, docs, source_dir)`` and returns the columns of ``docs``,
except the last, which lists the token files it wrote.  ``docs`` needs ``doc_id``,
``text`` and ``source``; any other column is carried along, whatever its name, and an
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontamination import contamination
from martforge.llm.jaccard import near_duplicates
from martforge.llm.jobs import BYTE_TOKENIZER, END_ID
from martforge.llm.mixing import mix_sources
from martforge.llm.quality import clean_lines
from martforge.llm.token_counts import vocabulary
from martforge.llm.token_files import read_tokens, write_tokens
from martforge.session import new_run_dir


def _with_content(docs: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``docs``, each as one column, with the hash of their text and some columns to join by."""
    return docs.select(*columns, F.xxhash64("text").alias("content"), F.struct("*").alias("row"))


def clean_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove failing lines, then the documents that are poor or lose too much text.

    Null and blank texts go; repeated rows are judged alike."""
    judged = clean_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id, once.

    Documents without words are near nothing and stay; of repeated rows one stays."""
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id", "content")
    return _with_content(docs, "doc_id").join(later, ["doc_id", "content"], "left_anti").dropDuplicates(["doc_id", "content"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a relevant share of benchmark text, every copy of them.  Null texts stay."""
    bad = (contamination(docs.withColumn("doc_id", F.xxhash64("text")), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
           .where("contaminated").select(F.col("doc_id").alias("content")).distinct())
    return _with_content(docs).join(bad, "content", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that each source has its weight in the mixture, in random order.

    Documents without a source are one source of their own."""
    return mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("row"))).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Store the documents as token files and list them as the files hold them.

    A null text is stored like an empty one, as its end mark alone."""
    folder = new_run_dir(spark, "tokens")
    write_tokens(docs, folder, vocabulary(BYTE_TOKENIZER), END_ID)
    return read_tokens(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")

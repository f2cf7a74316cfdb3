"""Token counts of whole documents, kept in a cache shared by all runs.

The cache is a Parquet folder of (tokenizer digest, content digest, count).  A run
joins its documents' digests to it, encodes each missing content once and appends
the new counts, so copies and documents of earlier runs cost no encoding.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.files import saved, small_batches
from martforge.llm.tokens import drops_blanks, piece_encoder

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the vocabulary file: another version never meets these counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts; a folder that was never written to holds none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(folder)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts equal the tokenizer library's, without begin, end or other added
    tokens.  Content is normalised before its digest is taken: null text is
    empty, and for a tokenizer that ignores white space every run of ASCII blanks
    is one space.  Repeated rows and null keys each keep their row; an empty table
    gives an empty result.  Other columns are ignored, whatever their names.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    small_batches(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    content = F.trim(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", " ")) if drops_blanks(tokenizer) else whole
    rows = docs.select(F.col(key).alias("key"), content.alias("text"), F.octet_length(whole).cast("long").alias("n_bytes"))
    rows = rows.withColumn("content", F.sha2("text", 256))
    digests = saved(rows.drop("text"), "digests")

    def known() -> DataFrame:
        return (read_cache(spark, cache).where(F.col("tokenizer") == version)
                .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))

    # One row stands for each missing content, picked by its key, so that only
    # keys and digests are grouped and each text moves once.
    misses = digests.groupBy("content").agg(F.min("key").alias("key")).join(known(), "content", "left_anti")
    chosen = rows.join(misses.select(F.struct("key").alias("k")).distinct(), F.struct("key") == F.col("k"), "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            counts = [len(encoder.encode(t.as_py())) // 4 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column(0), pa.array(counts, pa.int64())],
                ["tokenizer", "content", "n_tokens"])

    chosen.select("content", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return (digests.join(known(), "content", "left")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Token ids in binary files: one zstandard frame per document, one dictionary for all.

A store is a folder with ``shards/<name>.zst`` (frames end to end), ``dictionary``
(Parquet: digest and bytes) and ``index`` (Parquet: per document its shard, byte
offset, frame length, token count and the digest of the dictionary).  Where none
could be trained, the dictionary table is empty and the digests are null.  Documents
stand in ascending key order.  A short document is opened by one ranged read.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.files import new_file, open_file, small_batches
from martforge.llm.tokens import piece_encoder

INDEX = "key long, shard string, part int, before long, offset long, length long, n_tokens long, dictionary string"
SAMPLE_ROWS = 1000
SAMPLE_MAX_CHARS = 8000
DICTIONARY_BYTES = 64 * 1024


def train_dictionary(docs: DataFrame, tokenizer: str, rows: int = SAMPLE_ROWS) -> bytes:
    """A dictionary fitted on the serialized ids of at most ``rows`` documents.

    The sample holds short documents (``SAMPLE_MAX_CHARS``), the ones a dictionary
    helps: those different texts of the whole table whose hashes are smallest, so
    neither file order nor copies decide it.  Only compression depends on it, never
    what is stored.  Too few or too uniform documents give an empty dictionary.
    """
    short = docs.where(F.length("text").between(1, SAMPLE_MAX_CHARS)).select("text", F.xxhash64("text").alias("hash"))
    last = short.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    sample = short.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    samples = [piece_encoder(tokenizer).encode(r.text) for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and store it in ``folder``.

    Null and empty texts hold the end id alone.  Repeated keys are all stored,
    ordered by text; null keys come first.  An empty table gives an empty store.
    Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    raw = train_dictionary(rows, tokenizer)
    digest = hashlib.sha256(raw).hexdigest() if raw else None
    spark.createDataFrame([(digest, bytearray(raw))] if raw else [], "dictionary string, content binary").coalesce(1) \
        .write.parquet(f"{folder}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name, out, offset, before = piece_encoder(tokenizer), None, None, 0, 0
        end = end_id.to_bytes(4, "little")
        pack = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw)).compress
        try:
            for batch in batches:
                if out is None:
                    name, out = new_file(f"{folder}/shards", ".zst")
                entries = []
                for k, part, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    ids = encoder.encode(t.as_py())
                    out.write(frame := pack(ids + end))
                    n = len(ids) // 4 + 1
                    entries.append((k, name, part, before, offset, len(frame), n, digest))
                    offset, before = offset + len(frame), before + n
                if entries:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*entries), _TYPES)], _NAMES)
        finally:
            if out is not None:
                out.close()

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    (ordered.select("key", F.spark_partition_id().alias("part"), "text")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))


_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]] for c in INDEX.split(", ")]


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Open every stored document: ``key, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it in key order.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    raw = {r.dictionary: bytes(r.content) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    # One row per shard: few enough for one ordered pass.
    shards = index.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("first"))
    placed = index.join(shards, "part").withColumn("start", F.col("first") + F.col("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = {d: zstandard.ZstdDecompressor(dict_data=_dictionary(x)).decompress for d, x in {None: b"", **raw}.items()}
        shard, source = None, None
        for batch in batches:
            content = []
            for e in batch.to_pylist():
                if e["shard"] != shard:
                    if source is not None:
                        source.close()
                    shard, source = e["shard"], open_file(f"{folder}/shards", e["shard"])
                content.append(unpack[e["dictionary"]](source.read_at(e["length"], e["offset"])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("start"), pa.array([len(c) // 4 for c in content], pa.int64()),
                 pa.array([zlib.crc32(c) for c in content], pa.int64()), pa.array(content, pa.binary())],
                ["key", "start", "n_tokens", "ids_crc32", "ids"])

    # The index is small but its documents are not: one task per shard.
    return (placed.select("key", "start", "shard", "offset", "length", "dictionary")
            .repartition(max(shards.count(), 1), "shard")
            .mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long, ids binary"))

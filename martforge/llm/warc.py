"""WARC archives of web pages: written as whole gzip streams, then normalised.

Many crawlers deliver an archive as one long gzip stream, which can only be read
from its start.  The normaliser inflates such a stream once, rewrites every record
as a gzip member of its own and lists the members in an index, so that later jobs
open single records with one ranged read.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.files import new_file, open_file, small_batches

CRLF = "\r\n"
GAP = CRLF * 2  # between a record's head and its content, and after the content
MIN_REVISIT_BYTES = 100
# A response holds the page as a server would send it; a revisit says that its payload equals an earlier one.
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{GAP}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_type string, page_id long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def with_record_types(pages: DataFrame) -> DataFrame:
    """Mark each payload as ``response`` or as ``revisit`` of an equal earlier one.

    Takes ``page_id, uri, payload`` and adds ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and the ``refers_to_uri`` of that page.  Payloads below ``MIN_REVISIT_BYTES`` are all
    responses.  Rows that share the smallest page_id are all responses, and a row
    without page_id revisits the copy that has one.
    """
    own = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    first = (own.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.min_by("uri", "page_id").alias("first_uri"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (own.join(first, "payload_digest", "left")
            .withColumns({"record_type": F.when(again, "revisit").otherwise("response"),
                          "refers_to": F.when(again, F.col("first")), "refers_to_uri": F.when(again, F.col("first_uri"))})
            .drop("first", "first_uri"))


def write_streams(records: DataFrame, folder: str) -> None:
    """Write marked records as WARC files, each one gzip stream (a ``.gz`` per task).

    A revisit carries the digest and length of its payload, not the payload.  Every
    record has an identifier of its own, repeated rows too, and the time of writing.
    """
    revisit = F.col("record_type") == "revisit"
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    optional = lambda name, value: F.coalesce(field(name, value), F.lit(""))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    content_length = F.when(revisit, 0).otherwise(F.col("payload_bytes") + len(HTTP_HEAD)).cast("string")
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), field("WARC-Type", F.col("record_type")), field("WARC-Target-URI", F.col("uri")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))), field("WARC-Date", now),
        F.when(revisit, field("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(field("Content-Type", F.lit("application/http; msgtype=response"))),
        optional("WARC-Refers-To-Target-URI", F.col("refers_to_uri")), optional("X-Refers-To-Page", F.col("refers_to").cast("string")),
        optional("X-Page-ID", F.col("page_id").cast("string")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Length", content_length), F.lit(CRLF),
        F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload").cast("string"))))
    # The line separator of the text writer is the gap that ends a record.
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", GAP).text(folder)


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Cut the streams, given as pieces between gaps, into (header fields, head, content)."""
    gap = GAP.encode()
    for stream, group in groupby(pieces, key=lambda p: p[0]):
        chunks, rest = (piece + gap for _, piece in group), b""
        while True:
            while gap not in rest and (chunk := next(chunks, None)) is not None:
                rest += chunk
            head, _, rest = rest.partition(gap)
            if not head:
                if not rest:
                    break
                continue
            fields = _fields(head)
            # The content ends where its length says, however many gaps it holds.
            n, parts, have = int(fields["Content-Length"]), [rest], len(rest)
            while have < n + len(gap):
                if (chunk := next(chunks, None)) is None:
                    raise ValueError(f"{stream} ends inside a record")
                parts.append(chunk)
                have += len(chunk)
            body = b"".join(parts)
            rest = body[n + len(gap):]
            yield fields, head, body[:n]


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split(CRLF)[1:])


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def normalise_streams(spark: SparkSession, streams: str, folder: str) -> None:
    """Rewrite every record of the gzip streams as its own member, with an offset index.

    ``folder`` gets ``archives/<name>.warc.gz`` and ``index`` (Parquet).  Memory holds
    one record at a time.  A stream that ends inside a record raises an error.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        name, out, offset, entries = None, None, 0, []
        try:
            for fields, head, content in _records(pieces):
                if out is None:
                    name, out = new_file(f"{folder}/archives", ".warc.gz")
                out.write(member := gzip.compress(head + GAP.encode() + content + GAP.encode(), 6, mtime=0))
                entries.append((name, offset, len(member), fields["WARC-Type"], _number(fields, "X-Page-ID")))
                offset += len(member)
                if len(entries) == 1000:
                    yield _batch(entries, INDEX)
                    entries = []
        finally:
            if out is not None:
                out.close()
        if entries:
            yield _batch(entries, INDEX)

    pieces = spark.read.option("lineSep", GAP).text(streams)
    (pieces.select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
     .mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Open every indexed record and check its payload against its digest.

    Returns ``page_id, record_type, refers_to, payload_bytes, payload_digest,
    payload``; a revisit's payload is null.  A damaged payload raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, source = None, None
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if name != archive:
                    if source is not None:
                        source.close()
                    archive, source = name, open_file(f"{folder}/archives", name)
                head, _, rest = gzip.decompress(source.read_at(length, offset)).partition(GAP.encode())
                fields = _fields(head)
                content = rest[:int(fields["Content-Length"])]
                payload = content.partition(GAP.encode())[2] if fields["WARC-Type"] == "response" else None
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{name} at {offset}: the payload does not match its digest")
                rows.append((_number(fields, "X-Page-ID"), fields["WARC-Type"], _number(fields, "X-Refers-To-Page"),
                             int(fields["X-Payload-Length"]), digest, payload))
            if rows:
                yield _batch(rows, RECORD)

    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # The index is small but its records are not: one task per archive.
    archives = max(index.select("archive").distinct().count(), 1)
    return index.select("archive", "offset", "length").repartition(archives, "archive").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder`` and return the records read back.

    A null html has an empty payload, and a page without url is named by its id.  Every row gives one record, repeated rows and
    rows without page_id too; an empty table gives no record.  Other columns are
    ignored, whatever their names.
    """
    spark = pages.sparkSession
    small_batches(spark)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    # Header values are single lines; a url with line breaks is written without them.
    url = F.nullif(F.regexp_replace("url", r"[\r\n]+", ""), F.lit(""))
    uri = F.coalesce(url, F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")))).alias("uri")
    write_streams(with_record_types(pages.select(F.col("page_id").cast("long"), uri, payload)), f"{folder}/streams")
    normalise_streams(spark, f"{folder}/streams", folder)
    return read_archives(spark, folder)

"""Web archives: write pages as WARC records, and store equal payloads once.

Pages are first archived as they came, one response record each. Revisit resolution then reads
the headers, brings those of equal payloads together by digest, and picks the response that the
others refer to. The archives are rewritten with fresh headers: payloads that are stored
elsewhere leave only a revisit record. Reading resolves each revisit to its response again.

Each record is compressed by itself, as readers of WARC expect, and a file is closed once it has
``FILE_BYTES``. Spark writes the files, so they can lie in any store and a lost executor leaves no
half-written file.

Only headers are shuffled, never payloads. The rewriting goes over the files in as many passes as
keep the list of shared payloads small enough to broadcast; a pass reads its own files only.

A null payload counts as empty, a null page id as smaller than any other. Repeated rows are
records of their own with equal payloads.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table, stored
from pluvia.session import run_dir

#: Smaller payloads are always stored in full.
LEAST_SHARED_BYTES = 1000
#: Compressed bytes after which an archive file is closed.
FILE_BYTES = 64_000_000
#: Compression level of the records; higher ones take much longer for files 1% smaller.
LEVEL = 4
#: Records with shared payloads that one pass of the rewriting may list.
PASS_RECORDS = 500_000
#: Bytes of payload handed on at a time when reading.
BATCH_BYTES = 16_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([("file", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("bytes", pa.int64()),
                    ("payload", pa.string())])


def _record(record_id: str, page_id: int | None, url: str | None, refers_to: str | None, digest: str, payload: str, date: str) -> bytes:
    """One record, compressed; a revisit has the headers of the response but no payload."""
    body = payload.encode()
    content = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    if refers_to is None:
        content += body
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"), "WARC-Page-ID": page_id, "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and SAME_PAYLOAD, "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(content)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + content + b"\r\n\r\n", LEVEL)


def write_archives(records: DataFrame, path: str) -> None:
    """Add records to the WARC files of a folder; those with ``refers_to`` as revisits.

    ``records`` has the columns record_id, page_id, url, refers_to, digest and payload.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date, file = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), bytearray()
        for batch in batches:
            for row in zip(*batch.columns):
                file += _record(*(value.as_py() for value in row), date)
                if len(file) >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": [bytes(file)]})
                    file.clear()
        if file:
            yield pa.RecordBatch.from_pydict({"file": [bytes(file)]})

    # The text writer ends each file with its separator: a zero byte, which gzip allows as padding.
    (records.select("record_id", "page_id", "url", "refers_to", "digest", "payload").mapInArrow(pack, "file binary")
     .select(F.col("file").cast("string")).write.mode("append").option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _records(file: bytes, payloads: bool) -> Iterator[dict]:
    archive = gzip.GzipFile(fileobj=BytesIO(file))
    while archive.readline():
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            fields[name.lower()] = value.decode()
        payload = archive.read(int(fields[b"content-length"])).partition(b"\r\n\r\n")[2]
        archive.read(4)
        digest, kind = b32decode(fields[b"warc-payload-digest"].removeprefix("sha1:")).hex(), fields[b"warc-type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields[b'warc-record-id']}")
        yield {"record_id": fields[b"warc-record-id"], "page_id": int(fields[b"warc-page-id"]) if b"warc-page-id" in fields else None,
               "url": fields.get(b"warc-target-uri"), "record_type": kind, "refers_to": fields.get(b"warc-refers-to"), "digest": digest,
               "bytes": len(payload), "payload": payload.decode() if payloads else None}


def _part(file: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(file), F.lit(parts))


def read_archives(spark: SparkSession, path: str, payloads: bool = False, part: int = 0, parts: int = 1) -> DataFrame:
    """The records of WARC files in the columns of ``RECORD``; ``payload`` only where asked for.

    Of ``parts`` parts of the files, only those of ``part`` are opened.
    """

    def parse(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in files:
            for name, file in zip(*batch.columns):
                for record in _records(file.as_buffer(), payloads):
                    rows.append(record | {"file": name.as_py()})
                    size += 200 + payloads * record["bytes"]
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in RECORD)
    name = F.col("_metadata.file_name")
    return (spark.read.format("binaryFile").load(path).where(_part(name, parts) == part)
            .select(name, "content").mapInArrow(parse, kinds))


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write every page as a response record."""
    payload = F.coalesce(F.col(html), F.lit(""))
    write_archives(pages.select(
        F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id"), F.col(key).alias("page_id"), F.col(url).alias("url"),
        payload.alias("payload"), F.lit(None).cast("string").alias("refers_to"), F.sha1(payload.cast("binary")).alias("digest")), path)


def deduplicate_archives(spark: SparkSession, path: str, to: str) -> None:
    """Rewrite archives so that each payload of some size is stored once, with the largest page id."""
    headers = stored(read_archives(spark, path).where(F.col("bytes") >= LEAST_SHARED_BYTES)
                     .select("file", "record_id", "page_id", "digest"), "warc-headers")
    shared = stored(headers.groupBy("digest").agg(F.max(F.struct("page_id", "record_id")).alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select("digest", F.col("first.record_id").alias("original"), "copies"), "warc-shared")
    passes = 1 + (shared.agg(F.sum("copies")).first()[0] or 0) // PASS_RECORDS
    listed = stored(headers.select(_part(F.col("file"), passes).alias("pass"), "digest").distinct().join(shared, "digest"), "warc-listed")
    for i in range(passes):
        originals = listed.where(F.col("pass") == i).select("digest", "original")
        records = read_archives(spark, path, True, i, passes).drop("refers_to").join(F.broadcast(originals), "digest", "left")
        write_archives(records.withColumn("refers_to", F.when(F.col("original") != F.col("record_id"), F.col("original"))), to)


def resolved_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with size and digest of its full payload, for a revisit those of its response."""
    records = stored(read_archives(spark, path).drop("payload"), "warc-headers")
    revisits = records.where("record_type = 'revisit'")
    wanted = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(wanted, "record_id").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("bytes").alias("full"), F.col("digest").alias("stored"))
    columns = ["page_id", "url", "record_type"]
    return records.where("record_type = 'response'").select(
        *columns, F.lit(None).cast("long").alias("refers_to"), "bytes", "digest").unionByName(
        revisits.join(originals, "refers_to", "left").select(
            *columns, F.col("original").alias("refers_to"), F.col("full").alias("bytes"), F.col("stored").alias("digest")))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, store equal payloads once, and list what the archives hold."""
    raw, final = run_dir(spark, "warc-raw"), run_dir(spark, "warc")
    archive_pages(read_table(spark, tables_dir, "pages"), raw)
    deduplicate_archives(spark, raw, final)
    return resolved_records(spark, final).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")

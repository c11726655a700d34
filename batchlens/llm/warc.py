"""WARC archives of web pages, written by Spark and read back by byte ranges.

Pages with equal payloads are stored once: the page with the smallest id as a
``response``, the others as ``revisit`` records that refer to it.  An index table is made
first, with each record's archive, offset, length, url and digest.  Readers select rows
of the index, and neighbouring records are then fetched in one read.
"""

from __future__ import annotations

import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.scratch import saved
from batchlens.session import shuffle_partitions

# Revisits are joined by broadcast up to this many, 20 bytes each, and by a shuffle beyond.
BROADCAST_REVISITS = 1_000_000

# Records are read together while the gap between them and the whole range stay below these sizes.
GAP_BYTES = 64 << 10
RANGE_BYTES = 8 << 20

INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string, record_type string"
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32."""
    # ten hexadecimal digits are eight digits in base 32
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def _record(page_id: Column, url: Column, payload: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """A whole record but for its last line feed."""
    size = F.octet_length(payload).cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(refers_to.isNull(), payload).otherwise(""))
    kind = F.when(refers_to.isNull(), F.lit("response")).otherwise(F.concat(F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <"), record_name(refers_to), F.lit(">")))
    target = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]+", "%20")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), record_name(page_id), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target, F.lit("\r\nWARC-Payload-Digest: sha1:"), digest, F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Writes one record per page into new WARC files in the folder ``path``, which must not exist yet.

    Payloads of under ``least_bytes`` are always stored.  A null payload counts as
    empty.  Rows that repeat the smallest id of their payload are all responses.
    ``date`` is the time of capture.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    digests = saved(pages.select("page_id", F.octet_length("payload").alias("size"), sha1_base32(F.col("payload").cast("binary")).alias("digest")), "payload-digests")
    first = digests.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(first, ["digest", "size"]).where("page_id > refers_to").select("page_id", "refers_to").distinct()
    revisits = saved(revisits, "revisits")
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    record = _record(F.col("page_id"), F.col("url"), F.col("payload"), sha1_base32(F.col("payload").cast("binary")), F.col("refers_to"), date)
    # the text writer ends every row with the record's last line feed
    pages.join(revisits, "page_id", "left").select(record.alias("value")).write.text(path, lineSep="\n")


def _open(uri: str) -> pa.NativeFile:
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri.removeprefix("file:/")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty line, after the first line (the version or status)."""
    stream.readline()
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in the folder: archive, offset, length, url, digest, record_type.

    Each archive is walked by one task from header to header, without keeping payloads.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows, offset = [], 0
                with _open(uri) as file:
                    size, stream = file.size(), io.BufferedReader(file, 1 << 20)
                    while offset < size:
                        head = _headers(stream)
                        end = stream.tell() + int(head["content-length"]) + 4
                        rows.append((uri, offset, end - offset, head["warc-target-uri"], head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]))
                        offset = stream.seek(end)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["archive", "offset", "length", "url", "digest", "record_type"])

    archives = spark.read.format("binaryFile").load(path).select("path")
    return saved(archives.repartition(shuffle_partitions(spark)).mapInArrow(walk, INDEX_SCHEMA), "warc-index")


def _parsed(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    head = _headers(stream)
    http = _headers(stream)
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    payload = None
    if head["warc-type"] == "response":
        payload = record[stream.tell() : -4]
        if b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['warc-record-id']} doesn't have its digest")
    return head["warc-record-id"][1:-1], head["warc-type"], head.get("warc-refers-to", "")[1:-1] or None, head["warc-target-uri"], int(http["content-length"]), digest, payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` selects, with their payloads; a revisit's payload is null.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for both kinds.
    A payload that doesn't have its digest stops the job.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archives, offsets, lengths = (batch.column(i).to_pylist() for i in range(3))
            start = 0
            while start < len(offsets):
                stop, end = start + 1, offsets[start] + lengths[start]
                while stop < len(offsets) and archives[stop] == archives[start] and offsets[stop] - end <= GAP_BYTES and offsets[stop] + lengths[stop] - offsets[start] <= RANGE_BYTES:
                    end = max(end, offsets[stop] + lengths[stop])
                    stop += 1
                with _open(archives[start]) as file:
                    data = file.read_at(end - offsets[start], offsets[start])
                rows = [_parsed(data[o - offsets[start] : o - offsets[start] + n]) for o, n in zip(offsets[start:stop], lengths[start:stop], strict=True)]
                types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"])
                start = stop

    order = ["archive", "offset"]
    ranged = index.select("archive", "offset", "length").repartitionByRange(shuffle_partitions(index.sparkSession), *order).sortWithinPartitions(*order)
    return ranged.mapInArrow(fetch, RECORD_SCHEMA)

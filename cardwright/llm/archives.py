"""Converts ARC web archives, versions 1 and 2, to WARC files, and reads WARC files.

An ARC file starts with a version block that says which fields each record's
header line has; a record's length is the last of them.  The WARC records get
identifiers derived from archive name and offset, so a repeated conversion gives
the same ones, dates in ISO form, a payload digest, and a type: of equal
payloads only the first is stored, the others refer to it.  Payloads are bytes
of any kind.  Records that hold no HTTP response, such as name lookups, become
resources.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.session import stored

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
# Shorter payloads are stored each time: a reference would save nothing.
REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
FILE_BYTES = 16 << 20
RECORD_SCHEMA = ("record_id string, url string, ip string, date string, content_type string, is_http boolean, "
                 "head binary, payload binary, digest string, key bigint")


def _text(raw: bytes) -> str:
    """Old header lines are not always UTF-8; any byte has a meaning in Latin-1."""
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file, plain or gzip, without its version block.

    Raises ValueError where a header line does not fit the declared version or
    a declared length runs past the end of the file.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        stop = content.find(b"\n", at)
        values = _text(content[at : stop if stop >= 0 else len(content)]).rstrip("\r").split(" ")
        version_block = values[0].startswith("filedesc://")
        expected = ARC_FIELDS[1] if version_block and len(values) == 5 else ARC_FIELDS[2] if version_block else fields
        if stop < 0 or len(values) != len(expected) or not values[-1].isdigit():
            raise ValueError(f"{name}: no ARC record header at byte {at}")
        header, body = dict(zip(expected, values)), content[stop + 1 : stop + 1 + int(values[-1])]
        if len(body) < int(values[-1]):
            raise ValueError(f"{name}: record at byte {at} is cut off")
        if version_block:
            fields = ARC_FIELDS[int(body.split(b" ", 1)[0])]
        else:
            yield header | {"at": at, "body": body}
        at = stop + 1 + int(values[-1])


def _key(head: bytes, field: str | None) -> int | None:
    """The number in an HTTP header field; None without the field or a number in it."""
    found = re.search(rf"(?im)^{re.escape(field)}:[ \t]*(-?[0-9]+)[ \t]*\r?$", head.decode("latin-1")) if field else None
    return int(found[1]) if found else None


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response."""
    head, _, payload = body.partition(b"\r\n\r\n")
    return head, payload


def arc_records(archives: DataFrame, key_field: str | None = None) -> DataFrame:
    """Records of ARC files given as (``name``, ``content``).

    ``key`` is the number in the HTTP header field ``key_field``, null without
    one.  A null ``content`` has no records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for r in parse_arc(name, content.as_py() or b""):
                    is_http, d = r["body"].startswith(b"HTTP/"), r["date"].ljust(14, "0")
                    head, payload = _split_http(r["body"]) if is_http else (b"", r["body"])
                    rows.append((
                        str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{r['at']}")), r["url"], r["ip"],
                        f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", r["content_type"], is_http, head, payload,
                        hashlib.sha256(payload).hexdigest(), _key(head, key_field)))
                columns = zip(*rows) if rows else [[]] * 10
                kinds = [pa.string()] * 5 + [pa.bool_(), pa.binary(), pa.binary(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 [c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    return archives.select("name", "content").mapInArrow(parse, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzip-compressed WARC 1.1 files of about 16 MB of text into the new folder ``path``.

    Of HTTP responses with equal payloads of 100 bytes or more the one of least
    ``key``, or the earliest without keys, is kept; the others become revisits of it.
    """
    records = stored(records.withColumn("size", F.octet_length("payload").cast("bigint")))
    total = records.agg(F.sum(F.col("size") + 1000)).first()[0] or 0
    files = max(1, -(-total // FILE_BYTES))
    # Digests are compared without the payloads, which then move once, to their file.
    repeatable = records.where(F.col("is_http") & (F.col("size") >= REVISIT_BYTES)).select("digest", "key", "record_id", "url", "date")
    first = repeatable.groupBy("digest").agg(
        F.min(F.struct(F.col("key").isNull().alias("unkeyed"), "key", "date", "record_id", "url")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = repeatable.join(first, "digest").where(F.col("record_id") != F.col("first.record_id")).select("record_id", "first")
    joined = records.repartition(files, "record_id").join(
        revisits.repartition(files, "record_id").hint("shuffle_hash"), "record_id", "left").withColumn("revisit", F.col("first").isNotNull())
    # As text, bytes stay as they are; the writer asks for text.
    head, payload = F.col("head").cast("string"), F.when(F.col("revisit"), "").otherwise(F.col("payload").cast("string"))
    block = F.when(F.col("is_http"), F.concat(head, F.lit(RECORD_END), payload)).otherwise(payload)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").when(F.col("is_http"), "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "first.record_id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("first.url")), line("WARC-Refers-To-Date", F.col("first.date")))).otherwise(""),
        line("Content-Type", F.when(F.col("is_http"), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    # The line separator is the pair of line ends that closes a WARC record.
    joined.select(record.alias("value")).write.options(lineSep=RECORD_END, compression="gzip").text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a plain or gzip file; blocks are cut by their declared length."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        stop = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:stop].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        end = stop + 4 + int(fields["Content-Length"])
        yield fields, content[stop + 4 : end]
        at = end + 4


def read_warc(spark: SparkSession, path: str, key_field: str | None = None) -> DataFrame:
    """Per record of the WARC files below ``path``: ``key``, ``record_id``, ``record_type``, ``refers_to_id``,
    ``payload_digest`` and ``payload_bytes``.

    Digest and size of responses are taken from the stored payload; revisits
    have those of the record that they refer to.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_warc(content.as_py()):
                    head, payload = (b"", block) if fields["WARC-Type"] == "resource" else _split_http(block)
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((
                        _key(head, key_field), fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"),
                        None if revisit else hashlib.sha256(payload).hexdigest(), None if revisit else len(payload)))
                columns = zip(*rows) if rows else [[]] * 6
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["key", "record_id", "record_type", "refers_to_id", "payload_digest", "payload_bytes"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "key bigint, record_id string, record_type string, refers_to_id string, payload_digest string, payload_bytes bigint")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Adds ``refers_to``, the key of the stored response, and fills digest and size of revisits from it."""
    records = stored(records)
    responses = records.where("refers_to_id is null").select(
        F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to"),
        F.col("payload_digest").alias("stored_digest"), F.col("payload_bytes").alias("stored_bytes"))
    return records.join(responses, "refers_to_id", "left").select(
        "key", "record_type", "refers_to", F.coalesce("payload_digest", "stored_digest").alias("payload_digest"),
        F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"))

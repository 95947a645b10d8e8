"""Web archives: WARC files with one gzip member per record, and their sequential reader.

Pages with the same payload are stored once; the others become revisit records
that name the stored one. Archives are written and read by Spark, so they may
lie in any store it knows. Spark's text writer ends every file with one more
byte; a zero byte is chosen, which gzip readers skip as padding. It also names
the files ``.txt``.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.sources.tables import new_run_dir, read_table

ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 16
GZIP_LEVEL = 4
SHARED_PAYLOAD_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVED_AT = "2026-01-01T00:00:00Z"

RECORD = "record_id string, record_type string, target_uri string, payload binary, payload_bytes bigint, payload_digest string, refers_to string, intact boolean"


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _uri(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id or '', safe='')}>"


def _record_id(uri: str | None) -> str | None:
    return unquote(uri.removeprefix("<urn:record:").removesuffix(">")) or None if uri else None


def write_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member: a revisit if ``refers_to`` is given, else a response.

    A revisit keeps the HTTP head, which states the payload's length, without the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _uri(record_id),
        "WARC-Date": ARCHIVED_AT,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": _base32(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": _uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(GZIP_LEVEL, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


class Member:
    """Bytes of one gzip member, decompressed only as far as they are asked for."""

    def __init__(self, archive: memoryview, start: int):
        self.archive, self.at = archive, start
        self.unpack, self.ready = zlib.decompressobj(wbits=31), bytearray()

    def _more(self) -> bool:
        if self.unpack.eof:
            return False
        piece = self.archive[self.at : self.at + READ_BYTES]
        if not piece:
            raise ValueError("the archive ends within a record")
        self.ready += self.unpack.decompress(piece)
        self.at += len(piece) - len(self.unpack.unused_data)
        return True

    def head(self) -> tuple[str, dict[str, str]]:
        """First line and fields up to the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record has no complete header")
        first, *lines = self.ready[:end].decode().split("\r\n")
        del self.ready[: end + 4]
        return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("a record is shorter than its content length")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken

    def end(self) -> int:
        """Where the next member may begin."""
        while self._more():
            pass
        return self.at


def _stated(digest: str | None) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest such as ``sha1:`` with base 32 or hexadecimal digits; None if it can't be checked."""
    name, _, value = (digest or "").partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in hashlib.algorithms_guaranteed or name.startswith("shake"):
        return None
    try:
        is_hex = len(value) == 2 * hashlib.new(name).digest_size
        return name, bytes.fromhex(value) if is_hex else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    except ValueError:
        return None


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive in order, each framed by its content length.

    Archives of other writers are read too. Only HTTP messages have a head apart
    from their payload; the payload of other records is the whole block. What a
    record does not state is None. ``intact`` tells whether the block, and the
    payload where it is stored, have the digests that the record states; it is
    None where neither can be checked.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        member = Member(view, at)
        _, fields = member.head()
        block = member.take(int(fields["content-length"]))
        at = member.end()
        http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
        revisit = fields["warc-type"] == "revisit"
        length = next((int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:") and line[15:].strip().isdigit()), None)
        digest, whole = _stated(fields.get("warc-payload-digest")), _stated(fields.get("warc-block-digest"))
        told = [(block, whole)] if revisit else [(block, whole), (payload, digest)]
        checks = [hashlib.new(stated[0], data).digest() == stated[1] for data, stated in told if stated]
        yield {
            "record_id": _record_id(fields.get("warc-record-id")),
            "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "payload": None if revisit else payload,
            "payload_bytes": length if revisit else len(payload),
            "payload_digest": digest[1].hex() if digest else None,
            "refers_to": _record_id(fields.get("warc-refers-to")),
            "intact": all(checks) if checks else None,
        }


def write_archives(pages: DataFrame, path: str, shared_bytes: int = SHARED_PAYLOAD_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives of about ``ARCHIVE_BYTES`` under ``path``.

    Of pages with equal payloads of ``shared_bytes`` or more, the one with the
    largest page_id is stored, and so are rows that repeat it. NULL html is an
    empty payload. A page without an id is always stored itself.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digest = F.when(F.length("payload") >= shared_bytes, F.sha1("payload"))
    stored = (
        pages.select("page_id", digest.alias("digest")).where("digest is not null")
        .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "stored")
    )
    records = pages.withColumn("digest", digest).join(stored, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.when(F.col("page_id") < F.col("stored"), F.col("stored").cast("string")),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                members.append(write_record(*(value.as_py() for value in row)))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])

    archives = records.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, with the columns of ``RECORD``."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_()]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], k) for n, k in zip(names, kinds, strict=True)], names)

        for batch in batches:
            for archive in batch.column(0):
                records, size = [], 0
                for record in read_records(archive.as_py()):
                    size += record["payload_bytes"] or 0
                    records.append(record if payloads else record | {"payload": None})
                    if size >= ARCHIVE_BYTES:
                        yield rows(records)
                        records, size = [], 0
                yield rows(records)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, RECORD)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then report each record as it is read back."""
    pages = read_table(spark, tables_dir, "pages")
    path = os.path.join(new_run_dir(spark, "archives"), "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "intact",
    )

"""Web archives: WARC files written and read by Spark tasks.

Each record is a gzip member of its own. The writer stores a payload once and lets
equal payloads refer to it (revisit records). The reader goes through a file in one
pass: it inflates piece by piece, cuts records by their content length and checks
each payload's digest, so memory is bounded by one record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 1 << 18
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def encode_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str = _DATE) -> bytes:
    """One record as a gzip member. A revisit keeps the payload's digest and size but not the payload."""
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload)}
    if record_id is not None:
        head["WARC-Record-ID"] = f"<urn:page:{record_id}>"
    if url is not None:
        head["WARC-Target-URI"] = _line(url)
    if revisit:
        head["WARC-Profile"] = _REVISIT
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    block = b"" if revisit else payload
    text = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{text}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a file object, one at a time."""
    data = stream.read(_CHUNK)
    while data:
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(data))
            data = inflater.unused_data if inflater.eof else stream.read(_CHUNK)
        yield b"".join(parts)
        data = data or stream.read(_CHUNK)


def decode_record(member: bytes) -> dict:
    """The fields of ``RECORD``; fails if the length or the digest does not hold."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
    size = int(fields["content-length"])
    payload = rest[:size]
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's content length does not match its block")
    revisit, digest = fields["warc-type"] == "revisit", fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its digest")
    number = lambda key: int(fields[key].strip("<>").rpartition(":")[2]) if fields.get(key, "<urn:page:None>") != "<urn:page:None>" else None
    return {
        "record_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
        "payload_bytes": int(fields["x-payload-length"]), "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` under ``folder`` and return the written files (path, records).

    Of equal payloads with at least ``min_bytes`` bytes, the row with the largest
    page_id holds the payload and the others refer to it; rows that repeat that id
    all hold it, as do rows without any id to refer to. A null page is empty. Every
    task attempt writes a file of its own name and only files of finished tasks are
    returned, so a task that is run again neither loses nor doubles records.
    ``folder`` must be one that all executors reach, as a path or URI.
    """
    rows = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload"))
    holders = keyed.where(F.length("payload") >= min_bytes).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder")
    told = keyed.join(holders, "digest", "left").select("id", "url", "holder", F.expr("holder IS NOT NULL AND NOT (id <=> holder)").alias("revisit"), "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, path, n = None, f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                record_id, address, holder, revisit, payload = row
                out.write(encode_record(record_id, address, payload, holder, revisit))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return told.mapInArrow(write, "path string, records bigint").checkpoint()


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records (``RECORD``) of the archives in column ``path``, checked while they are read."""
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(path, compression=None) as stream:
                    held, size = [], 0
                    for member in members(stream):
                        held.append(decode_record(member))
                        size += len(member)
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORD)

"""Web archives: writing pages as WARC files and reading them back.

Each record is a gzip member of its own. The reader walks a file from start to end in small
chunks, decompresses one member at a time, frames its block by the stated length and checks
the digests. Pages whose payload an earlier record holds become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.common import utf8
from watchlake.session import fresh_dir, stage
from watchlake.sources.tables import read_table

CHUNK = 1 << 16
#: Payloads below this many bytes are stored again each time.
REVISIT_BYTES = 1000
PAGE_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def _lines(first: str, fields: dict[str, str]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit record without the payload."""
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{PAGE_ID}{page_id}>" if page_id is not None else f"<{uuid4().urn}>",
              "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
              "WARC-Payload-Digest": _digest(payload)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    return gzip.compress(_lines("WARC/1.1", fields) + block + b"\r\n\r\n", 6, mtime=0)


def gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """The members of a gzip file, one after the other, read and decompressed in chunks."""
    pending = stream.read(CHUNK)
    while pending:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not pending:
                raise ValueError("the file ends within a record")
            parts.append(member.decompress(pending))
            pending = member.unused_data or stream.read(CHUNK)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of a file in order; ValueError where length or digest do not fit."""
    for member in gzip_members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = _fields(head)
        length = int(headers["content-length"])
        block, end = rest[:length], rest[length:]
        if len(block) != length or end != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')}: the block does not have the stated length")
        http, _, payload = block.partition(b"\r\n\r\n")
        wrong = headers["warc-block-digest"] != _digest(block)
        if wrong or headers["warc-type"] == "response" and headers["warc-payload-digest"] != _digest(payload):
            raise ValueError(f"{headers.get('warc-record-id')}: the digest does not fit")
        yield Record(headers, _fields(http), payload)


def mark_revisits(pages: DataFrame, key: str = "page_id", html: str = "html",
                  least: int = REVISIT_BYTES) -> DataFrame:
    """(key, url, payload, refers_to): of equal payloads of ``least`` bytes or more, the largest
    key keeps its payload and the others refer to it. NULL html is an empty payload."""
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    marked = pages.select(F.col(key), "url", payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= least, F.sha1("payload"))
    repeated = (marked.select(key, digest.alias("digest")).where(f"digest IS NOT NULL AND `{key}` IS NOT NULL")
                .groupBy("digest").agg(F.max(key).alias("first"), F.count("*").alias("n")).where("n > 1"))
    return marked.withColumn("digest", digest).join(repeated.drop("n").hint("merge"), "digest", "left").select(
        key, "url", "payload", F.when(F.col("first") != F.col(key), F.col("first")).alias("refers_to"))


def write_archive(marked: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """Write rows of ``mark_revisits`` as ``.warc.gz`` files below ``folder``, one for each task.

    Returns the list of files, which alone says what belongs to the archive: a task that is
    repeated after a loss writes a new file, and what its first attempt left is not listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, records = f"{uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(encode_record(page, url, payload, refers_to, date))
                    records += 1
        if records:
            yield pa.RecordBatch.from_arrays([[f"{folder}/{name}"], [records]], names=["file", "records"])

    return stage(marked.select(key, "url", "payload", "refers_to").mapInArrow(run, "file string, records bigint"),
                 "archive")


def read_archive(files: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record.

    ``files`` (column file) is read one file at a time; the rows of a revisit have no payload,
    but state the length and digest of the payload they refer to.
    """
    def page(value: str | None) -> int | None:
        value = (value or "").strip("<>")
        return int(value.removeprefix(PAGE_ID)) if value.startswith(PAGE_ID) else None

    def row(record: Record) -> dict:
        head = record.headers
        return {"page_id": page(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                "record_type": head["warc-type"], "refers_to": page(head.get("warc-refers-to")),
                "payload_bytes": int(record.http["content-length"]),
                "payload_digest": base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex(),
                "payload": record.payload if head["warc-type"] == "response" else None}

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in utf8(batch.column(0)):
                store, name = FileSystem.from_uri(path.decode())
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        rows.append(row(record))
                        size += len(record.payload)
                        if size > 1 << 24 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "page_id bigint, url string, record_type string, refers_to bigint, "
                                  "payload_bytes bigint, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``pages`` table as an archive and list what its files hold."""
    pages = mark_revisits(read_table(spark, sf_dir, "pages"))
    files = write_archive(pages, fresh_dir(spark, "warc"))
    return read_archive(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

"""Write pages to WARC archives and read the archives back.

Each record is a gzip member of its own. The reader goes through an archive once:
it decompresses member by member in small steps, frames each record by its
content length and checks its payload against the recorded digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.operators.ranking import materialize
from areatally.session import scratch_path

ARCHIVE_BYTES = 64 << 20
REVISIT_FROM_BYTES = 1000  # shorter payloads are stored again: a revisit would save little
STEP_BYTES = 1 << 16
# Record ids are UUIDs with this first half; the second half is the page's id.
ID_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "page-archive").int >> 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string")


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=ID_SPACE << 64 | page_id % 2**64)}>"


def page_of(record: str | None) -> int | None:
    """The page id in a record id."""
    if record is None:
        return None
    low = uuid.UUID(record[len("<urn:uuid:"):-1]).int % 2**64
    return low - 2**64 if low >= 2**63 else low


def record_member(page_id: int, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """A response or revisit record as one gzip member. ``digest``: hex SHA-1."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or "about:blank"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(wbits=31)
    return (packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
            + packer.flush())


def members(archive: bytes) -> Iterator[bytes]:
    """The decompressed gzip members of an archive, one at a time."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpacker, out = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            step = view[at:at + STEP_BYTES]
            if not len(step):
                raise ValueError("the archive ends inside a record")
            out.append(unpacker.decompress(step))
            at += len(step)
        at -= len(unpacker.unused_data)
        yield b"".join(out)


def parse_headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows the blank line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, rest


def read_records(archive: bytes) -> Iterator[tuple[dict, bytes]]:
    """Fields and payload of each record; raises ``ValueError`` on a damaged one."""
    for member in members(archive):
        head, rest = parse_headers(member)
        size = int(head["content-length"])
        if rest[size:] != b"\r\n\r\n":
            raise ValueError(f"{head['warc-record-id']}: the content length is wrong")
        http, payload = parse_headers(rest[:size])
        algorithm, _, code = head["warc-payload-digest"].partition(":")
        digest = base64.b32decode(code).hex()
        is_revisit = head["warc-type"] == "revisit"
        if not is_revisit and hashlib.new(algorithm, payload).hexdigest() != digest:
            raise ValueError(f"{head['warc-record-id']}: the payload does not match its digest")
        yield {"page_id": page_of(head["warc-record-id"]), "url": head["warc-target-uri"],
               "record_type": head["warc-type"], "refers_to": page_of(head.get("warc-refers-to")),
               "payload_bytes": int(http["content-length"]), "payload_digest": digest}, payload


def write_archives(pages: DataFrame, folder: str, url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` to ``*.warc.gz`` files in ``folder``.

    Null payloads are empty, null URLs ``about:blank``; rows without ``page_id`` are left out. Of pages with equal payloads of
    at least ``REVISIT_FROM_BYTES`` the one with the largest ``page_id`` is stored, the
    others refer to it; a repeated row of that page is stored again. ``folder`` must be
    reachable from every executor by pyarrow's file systems. Returns the files that
    belong to the finished write (``file``, ``records``): tasks that failed or ran
    twice may leave others.
    """
    payload = F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b""))
    rows = pages.where(F.col("page_id").isNotNull()).select(
        "page_id", F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_FROM_BYTES
    copied = (rows.where(large).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("_least"))
              .where("stored > _least").select(F.col("digest").alias("_digest"), "stored"))
    rows = rows.join(copied, large & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        out, name, records, size = None, "", 0, 0
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = record_member(*row, date)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield _written(name, records)
        if out is not None:
            out.close()
            yield _written(name, records)

    return materialize(rows.mapInArrow(write, "file string, records long"), "archive-files")


def _written(name: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file": [name], "records": [records]})


def read_archives(spark: SparkSession, folder: str, files: DataFrame | None = None,
                  payloads: bool = True) -> DataFrame:
    """The records of the archives in ``folder``, or of those in ``files`` only.

    One row a record: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (hex) and with ``payloads`` also ``payload``
    (null in revisits). A damaged archive ends the job with an error.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    if files is not None:
        name = F.element_at(F.split("path", "/"), -1)
        found = found.join(files.select("file"), name == F.col("file"), "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive in b.column(0):
                rows, size = [], 0
                for row, payload in read_records(archive.as_py()):
                    kept = payload if payloads and row["record_type"] == "response" else None
                    rows.append(row | ({"payload": kept} if payloads else {}))
                    size += 500 + len(kept or b"")
                    if size > STEP_BYTES * 64:
                        yield from pa.Table.from_pylist(rows, schema).to_batches()
                        rows, size = [], 0
                if rows:
                    yield from pa.Table.from_pylist(rows, schema).to_batches()

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = RECORD_FIELDS + ", payload binary" * payloads
    schema = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in fields.split(", "))])
    return found.select("content").mapInArrow(read, fields)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a fresh folder under the checkpoint folder and list
    the records that the archives hold."""
    spark = pages.sparkSession
    folder = scratch_path(spark, "archives")
    files = write_archives(pages, folder)
    if files.isEmpty():
        return spark.createDataFrame([], RECORD_FIELDS)
    return read_archives(spark, folder, files, payloads=False)

"""Web archives: pages to WARC files and back, large payloads as numbered chunks.

Files are read and written with pyarrow, so the folder may lie in any store that
pyarrow reaches from every executor.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stage_table

#: Most payload bytes in one row of the chunk table, and about the most bytes in one archive file.
CHUNK_BYTES, FILE_BYTES = 1 << 20, 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text or binary column in upper-case base32, as archives write it."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def mark_revisits(pages: DataFrame, id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest``, and ``refers_to`` for pages that repeat the payload of another one.

    Of the pages with one payload of ``least_bytes`` or more, the one with the
    greatest id is archived in full and the others refer to it.  Rows without id
    are always archived in full.
    """
    value = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.withColumn(payload, value).withColumn("payload_digest", payload_digest(value))
    # Only payloads that occur twice matter, and only their digests travel.
    copies = pages.where((F.octet_length(payload) >= least_bytes) & F.col(id).isNotNull()).groupBy("payload_digest").agg(
        F.max(id).alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.drop("refers_to").join(stage_table(copies, "repeated_payloads"), "payload_digest", "left")
    return pages.withColumn("refers_to", F.when(F.col(id) != F.col("refers_to"), F.col("refers_to")))


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _urn(id: object) -> str:
    return f"<urn:page:{id}>" if id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _header(id: object, url: str | None, size: int, digest: str, refers_to: object, date: str) -> bytes:
    """The record's header and the HTTP header that starts its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = refers_to is not None
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else size)}
    if revisit:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write each page as a record of gzip-compressed WARC files in ``folder``; returns the ``path`` and ``records`` of each file.

    Repeated payloads become revisit records, see :func:`mark_revisits`.  A NULL
    payload is empty.  Each attempt of a task writes files of its own, so only
    the returned files count; a lost attempt may leave others in the folder.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(folder)
        out, path, records = None, "", 0
        for batch in batches:
            ids, urls, digests, targets = (batch.column(i).to_pylist() for i in range(4))
            for i, (key, address, digest, target) in enumerate(zip(ids, urls, digests, targets)):
                if out is None:
                    path, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{path}", compression=None)
                data = memoryview(batch.column(4)[i].as_buffer())
                packed = zlib.compressobj(3, wbits=31)  # each record is a gzip member of its own
                out.write(packed.compress(_header(key, address, len(data), digest, target, date)))
                for start in range(0, len(data) if target is None else 0, chunk_bytes):
                    out.write(packed.compress(data[start:start + chunk_bytes]))
                out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                records += 1
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    files, base = _open(folder)
    files.create_dir(base)
    marked = mark_revisits(pages.select(id, url, payload), id, payload, least_bytes)
    rows = marked.select(id, url, "payload_digest", "refers_to", F.col(payload).cast("binary"))
    return stage_table(rows.mapInArrow(write, "path string, records bigint"), "archive_files").withColumn(
        "path", F.concat(F.lit(f"{folder}/"), "path"))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of each response or revisit record in an uncompressed archive, read one chunk at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = _fields(stream)
        left = int(fields["content-length"])
        kind = fields["warc-type"]
        if kind not in ("response", "revisit"):
            while left:
                left -= len(stream.read(min(left, chunk_bytes)))
            continue
        declared = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        row = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
        before = stream.tell()
        http = _fields(stream)
        left -= stream.tell() - before
        if kind == "revisit":
            stream.read(left)
            yield row | {"chunk": 0, "last": True, "payload": b"", "payload_bytes": int(http["content-length"]), "payload_digest": declared, "intact": True}
            continue
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"{row['record_id']} ends early")
            left -= len(data)
            size += len(data)
            digest.update(data)
            so_far = base64.b32encode(digest.digest()).decode()
            yield row | {"chunk": chunk, "last": not left, "payload": data, "payload_bytes": size, "payload_digest": so_far,
                         "intact": None if left else so_far == declared}
            if not left:
                break
            chunk += 1


_CHUNK = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()),
                    ("last", pa.bool_()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("intact", pa.bool_())])


def read_archives(files: DataFrame, with_payload: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archive files, given by their ``path``: one row per record and ``chunk_bytes`` of payload.

    ``chunk`` counts from 0.  ``payload_bytes`` and ``payload_digest`` cover the
    payload up to the end of the chunk; in the ``last`` one, ``intact`` tells whether
    the whole payload has the digest that its record declares.  A revisit record has one row with the
    size and digest of the payload that it ``refers_to``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _open(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                for row in read_records(stream, chunk_bytes):
                    size += len(row["payload"]) + 500
                    rows.append(row if with_payload else row | {"payload": None})
                    if size > 8 * chunk_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema=_CHUNK)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_CHUNK)

    spread = files.select("path").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, "record_id string, record_type string, refers_to string, chunk int, last boolean, "
                                   "payload binary, payload_bytes bigint, payload_digest string, intact boolean")

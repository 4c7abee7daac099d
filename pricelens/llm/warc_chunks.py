"""Write pages to web archives and read them back as tables of chunks.

A payload travels as rows of (record, chunk number, bytes), so neither the writer nor the reader
ever holds a whole record. The reader's rows carry the digest of everything up to and including
their chunk; on a record's last row that is the digest of the payload. Equal payloads are stored
once: one record is the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared_folder import written

CHUNK_BYTES = 256 << 10
LEAST_SHARED_BYTES = 1000
CHUNKS = ("page_id long, record_type string, refers_to long, chunk_no int, data binary, "
          "is_last boolean, payload_bytes long, payload_digest string")


def chunk_table(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows of at most ``chunk_bytes`` of payload, a page's chunks in order and next to each other.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the page with the largest id is the
    response and the others are revisits without data. Null payloads count as empty and have one
    empty chunk; a null id is smaller than others; repeated rows give repeated records; other
    columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})
    shared = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    rows = rows.join(shared, "digest", "left")
    again = F.coalesce(F.col("first_id") != F.coalesce("page_id", F.lit(-2**63)), F.lit(False))
    rows = rows.withColumn("refers_to", F.when(again, F.col("first_id")))
    rows = rows.withColumn("data", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("data") / chunk_bytes) - 1).cast("int")
    rows = rows.select("page_id", "url", "digest", "bytes", "refers_to", "data", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    return rows.withColumn("data", F.substring("data", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)))


def write(pages: DataFrame, folder: str, date: datetime.datetime | None = None, **columns: str) -> DataFrame:
    """Write gzipped archives, one per task, to ``folder``, which all executors must share.

    Returns the table of archives: path and records. Only archives in this table are complete; a
    task that was repeated leaves another file, which nobody refers to.
    """
    when = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        name, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:  # every record is a gzip member, so that readers can begin at any
                    if out is None:
                        store.create_dir(root, recursive=True)
                        raw = store.open_output_stream(f"{root}/{name}", compression=None)
                    else:
                        _end(out)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1)
                    out.write(_header(row, when))
                    records += 1
                out.write(row["data"])
        if out is not None:
            _end(out)
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return written(chunk_table(pages, **columns).mapInArrow(save, "path string, records long"), "archive-list")


def _end(record: gzip.GzipFile) -> None:
    record.write(b"\r\n\r\n")
    record.close()


def _header(row: dict, date: str) -> bytes:
    """Record header and the HTTP header that precedes the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    again = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": _name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", row["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if again else row["bytes"]),
    }
    if again:
        fields |= {"WARC-Refers-To": _name(row["refers_to"]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def read(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of the pages in the archives in column ``path``.

    payload_digest is the digest up to and including the row's chunk. A revisit has one row
    without data, with size and digest of the payload it refers to. A payload that does not match
    its record's digest raises an error. Archives of other writers can be read too: pages whose
    record id this module did not give have a null page_id, and records of other kinds are skipped.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = pa.fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as data:
                    yield from _batches(_records(data, chunk_bytes))

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(load, CHUNKS)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some megabytes."""
    names = [field.split(" ")[0] for field in CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[4]) + 100
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def _fields(data: BinaryIO) -> tuple[dict[str, str], int]:
    """Header lines up to an empty one, and their number of bytes."""
    out, size = {}, 0
    while True:
        line = data.readline()
        size += len(line)
        if not line.strip():
            return out, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()


def _parts(data: BinaryIO, size: int, chunk_bytes: int) -> Iterator[bytes]:
    """The next ``size`` bytes in chunks; one empty chunk when there are none."""
    while True:
        part = data.read(min(chunk_bytes, size))
        if size and not part:
            raise ValueError("the archive ends within a record")
        size -= len(part)
        yield part
        if not size:
            return


def _records(data: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := data.readline():
        if not line.strip():
            continue
        head, _ = _fields(data)
        block, kind = int(head["content-length"]), head.get("warc-type")
        if kind not in ("response", "revisit") or not head.get("content-type", "").startswith("application/http"):
            for _ in _parts(data, block, chunk_bytes):
                pass
            continue
        status = len(data.readline())
        http, header = _fields(data)
        size = block - status - header
        page_id, refers_to = (_number(head.get(k)) for k in ("warc-record-id", "warc-refers-to"))
        algorithm, _, expected = head.get("warc-payload-digest", "").partition(":")
        if kind == "revisit":
            for _ in _parts(data, size, chunk_bytes):
                pass
            yield page_id, kind, refers_to, 0, b"", True, int(http.get("content-length", 0)), expected
            continue
        digest, left = hashlib.sha1(), size
        for chunk_no, part in enumerate(_parts(data, size, chunk_bytes)):
            digest.update(part)
            left -= len(part)
            yield page_id, kind, None, chunk_no, part, not left, size, digest.hexdigest()
        # Others may write the digest in base 32 or use another algorithm.
        if algorithm == "sha1" and expected not in (digest.hexdigest(), base64.b32encode(digest.digest()).decode()):
            raise ValueError(f"page {page_id}: the payload does not match its digest")


def _number(name: str | None) -> int | None:
    """The page id in a record id that :func:`write` gave."""
    given = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(given[1]) if given else None

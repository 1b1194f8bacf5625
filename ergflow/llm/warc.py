"""Derived records for web archives: linked metadata and plain text for every response.

For each ``response`` record two records are built:

- ``conversion``: the page's main text as ``text/plain``. Chunked and compressed bodies are decoded first. Bodies that
  are no text, or are packed in another way, give an empty conversion, and the metadata says why;
- ``metadata``: the source's HTTP status and headers, its payload digest, and the id and digest
  of the conversion record.

Both name the response in ``WARC-Refers-To`` and keep its address and date. Their ids follow
from the response's id, so a repeated run or a retried task writes the same records again.

Archive files are read record by record, one task per file, and written with one gzip member per
record, as crawlers do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergflow.llm.page_text import main_text

RECORD_DDL = "headers map<string,string>, block binary"
RECORD_TYPES = [pa.map_(pa.string(), pa.string()), pa.binary()]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if k.lower() != "content-length")
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an uncompressed stream; a cut-off last record is left out."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers, last = {}, None
        while (line := file.readline()) not in (b"\r\n", b"\n", b""):
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            if text[:1] in " \t" and last:  # a folded line continues the one before
                headers[last] += " " + text.strip()
            else:
                last, _, value = text.partition(":")
                headers[last] = value.strip()
        size = next((int(v) for k, v in headers.items() if k.lower() == "content-length" and v.isdigit()), 0)
        block = file.read(size)
        if len(block) == size:
            yield headers, block


def _batch(rows: list[tuple[dict[str, str], bytes]]) -> pa.RecordBatch:
    columns = [[list(h.items()) for h, _ in rows], [b for _, b in rows]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RECORD_TYPES, strict=True)], ["headers", "block"])


def read_records(files: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """Records of the archives that ``files(path)`` lists, plain or gzipped, as ``(headers, block)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = pyarrow.fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with system.open_input_stream(name, compression=None) as raw:
                for record in parse_records(gzip.open(raw) if name.endswith(".gz") else raw):
                    rows.append(record)
                    size += len(record[1])
                    if size >= batch_bytes:
                        yield _batch(rows)
                        rows, size = [], 0
            yield _batch(rows)

    return files.select("path").mapInArrow(run, RECORD_DDL)


def write_records(records: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write ``(headers, block)`` as one gzipped archive per task into ``folder``; returns ``(path, records)``.

    The folder is an address that all executors reach. A retried task replaces its own file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():05d}.warc.gz"
        draft, n = f"{root}/.{name}-{task.taskAttemptId()}", 0
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for headers, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    out.write(gzip.compress(record_bytes(dict(headers or ()), block or b""), level))
                    n += 1
        system.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], ["path", "records"])

    return records.select("headers", "block").mapInArrow(run, "path string, records bigint")


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order with names in lower case, and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], payload


def unchunked(body: bytes) -> bytes:
    """A chunked body put together; one that the crawler has stored put together stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return b"".join(parts) or body
        if size <= 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + size + 4
    return b"".join(parts) or body


def unpacked(body: bytes) -> bytes:
    """A gzip or deflate body decompressed as far as it goes; one stored decompressed stays as it is."""
    for window in (47, -15):  # with a gzip or zlib header, or without any
        try:
            return zlib.decompressobj(window).decompress(body)
        except zlib.error:
            continue
    return body


def page_of(http: dict[str, str], payload: bytes) -> tuple[str, str]:
    """``(page, reason)``: the decoded text of a response's payload, or why it has none."""
    kind, _, parameters = http.get("content-type", "text/html").lower().partition(";")
    if not re.match(r"\s*($|text/|application/(\w[\w.-]*\+)?(xml|xhtml|json)\b)", kind):
        return "", f"{kind.strip()} is not text"
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    for packing in reversed(re.findall(r"[\w-]+", http.get("content-encoding", "").lower())):
        if packing in ("gzip", "x-gzip", "deflate"):
            payload = unpacked(payload)
        elif packing != "identity":
            return "", f"content encoding {packing} is not supported"
    charset = parameters.partition("charset=")[2].split(";")[0].strip(" \"'") or "utf-8"
    try:
        return payload.decode(charset, "replace"), ""
    except LookupError:
        return payload.decode("utf-8", "replace"), ""


def _derived(headers: dict[str, str], block: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    source = headers.get("WARC-Record-ID", "")
    status, http, payload = http_parts(block)
    page, reason = page_of(dict(http), payload)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source)}>" for kind in ("conversion", "metadata")}
    text = main_text(page).encode()
    kept = {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID") if k in headers}
    fields = [
        ("http-status", status), *((f"http-{k}", v) for k, v in http),
        ("source-payload-digest", headers.get("WARC-Payload-Digest") or digest(payload)),
        ("conversion-id", ids["conversion"]), ("conversion-digest", digest(text)),
        *([("conversion-empty", reason)] if reason else []),
    ]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    for kind, content, data in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
        yield {
            "WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source, **kept,
            "Content-Type": content, "WARC-Block-Digest": digest(data), "Content-Length": str(len(data)),
        }, data


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for the responses among ``records(headers, block)``.

    Other record types and other columns are ignored. A response without an id, address or body
    still gives both records, with an empty reference or text. Repeated responses give repeated records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            yield _batch([new for headers, block in rows for new in _derived(dict(headers), block or b"")])

    responses = records.select("headers", "block").where("headers['WARC-Type'] = 'response'")
    return responses.mapInArrow(run, RECORD_DDL)


def record_table(records: DataFrame) -> DataFrame:
    """Records as a table: type, id, reference, address, date, digest, headers, and the block as text."""
    names = {
        "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
        "target_uri": "WARC-Target-URI", "date": "WARC-Date", "block_digest": "WARC-Block-Digest",
    }
    return records.select(*[F.col("headers")[v].alias(k) for k, v in names.items()], "headers", F.decode("block", "UTF-8").alias("content"))

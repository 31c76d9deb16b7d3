"""Web archives in which every payload is stored once.

Pages are written as WARC records, each its own gzip member. To remove repeated
payloads only the records' headers are shuffled, by payload digest: of the
responses with one payload the one with the largest page id stays, and the
others, like revisits that a crawler recorded, become revisit records that name
it. New archives are then copied from the old ones, each by one task, so that no
payload ever takes part in a shuffle.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.llm.files import read_file, write_file
from stickytop.llm.words import column_bytes
from stickytop.session import scratch_path

#: Shorter payloads are stored each time: a revisit record would save little.
LEAST_BYTES = 1000
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 64 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 16

RECORD_SCHEMA = (
    "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, "
    "record_id string, refers_to_record string, uri string, date string, path string, offset long, size long"
)


def _record(head: dict[str, object], block: bytes) -> bytes:
    """A record as a gzip member; fields without a value are left out."""
    fields = {**head, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(1, wbits=31)
    return b"".join([packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode()), packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()])


def _response(page_id: int | None, record_id: str, uri: str | None, date: str | None, digest: str, payload_bytes: int) -> dict[str, object]:
    return {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Payload-Length": payload_bytes,
    }


def _archives(folder: str, records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Write records to archives of limited size and list their paths."""
    waiting: list[bytes] = []
    size = 0
    for record in records:
        waiting.append(record)
        size += len(record)
        if size >= ARCHIVE_BYTES:
            yield pa.RecordBatch.from_pydict({"path": [write_file(folder, "pages.warc.gz", b"".join(waiting))]})
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pydict({"path": [write_file(folder, "pages.warc.gz", b"".join(waiting))]})


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a response record for every row of page_id, url and html; returns the archives' paths.

    A null html is an empty payload; a null page_id or url leaves its field out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for page_id, url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), column_bytes(batch, "html"), strict=True):
                    payload = html or b""
                    uri = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
                    head = _response(page_id, uuid.uuid4().urn, uri, date, hashlib.sha1(payload).hexdigest(), len(payload))
                    yield _record(head, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload)

        return _archives(folder, records())

    return _stored(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(write, "path string"), "archives")


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Place, size and unpacked bytes of each gzip member."""
    start = 0
    while start < len(content):
        unpacker, at, parts = zlib.decompressobj(wbits=31), start, []
        while not unpacker.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(content[at : at + _READ_BYTES]))
            at = min(at + _READ_BYTES, len(content))
        at -= len(unpacker.unused_data)
        yield start, at - start, b"".join(parts)
        start = at


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    return fields, rest[: int(fields["content-length"])]


def _header_row(fields: dict[str, str], block: bytes) -> dict[str, object]:
    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    row = {
        "page_id": number("page-id"),
        "record_type": fields["warc-type"],
        "payload_bytes": number("payload-length"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "refers_to": number("refers-to-page-id"),
        "record_id": fields["warc-record-id"].strip("<>"),
        "refers_to_record": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    if row["record_type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
    return row


def read_headers(archives: DataFrame) -> DataFrame:
    """The header of every response and revisit record, with its place, from a table of archive paths.

    Length and digest of a response are taken from its payload, whatever its
    header says; those of a revisit can only come from its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            for offset, size, record in _members(memoryview(read_file(path))):
                row = _header_row(*_parse(record))
                if row["record_type"] in ("response", "revisit"):
                    rows.append(row | {"path": path, "offset": offset, "size": size})
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = {"record_type", "payload_digest", "record_id", "refers_to_record", "uri", "date", "path"}
    schema = pa.schema([(c.split()[0], pa.string() if c.split()[0] in texts else pa.int64()) for c in RECORD_SCHEMA.split(", ")])
    spread = archives.select("path").repartitionByRange(max(1, archives.count()), "path")  # an archive for each task
    return spread.mapInArrow(read, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Decide which records keep their payload: record_type, refers_to and refers_to_record anew.

    Of the responses with equal payloads of at least ``least_bytes``, the one with
    the largest page_id stays (of equal ids, that with the largest record_id).
    A revisit whose payload no response has keeps its reference.
    """
    is_response = F.col("record_type") == "response"
    originals = (
        records.groupBy("payload_digest")
        .agg(F.count("*").alias("records"), F.max(F.when(is_response, F.struct("page_id", "record_id"))).alias("original"))
        .filter("records > 1 and original is not null")
        .select("payload_digest", "original")
    )
    repeats = (F.col("record_id") != F.col("original.record_id")) & (~is_response | (F.col("payload_bytes") >= least_bytes))
    return records.join(originals, "payload_digest", "left").select(
        *(c for c in records.columns if c not in ("record_type", "refers_to", "refers_to_record")),
        F.when(repeats, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        F.when(repeats, F.col("original.page_id")).otherwise(F.col("refers_to")).alias("refers_to"),
        F.when(repeats, F.col("original.record_id")).otherwise(F.col("refers_to_record")).alias("refers_to_record"),
    )


def write_deduplicated(records: DataFrame, paths: int, folder: str) -> DataFrame:
    """Copy records from that many archives to new ones as their resolved headers say; returns the new paths.

    Revisits keep the HTTP header only. The old archives stay as they are.
    """
    names = ["path", "offset", "size", "page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "record_id", "refers_to_record", "uri", "date"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def copies():
            path = content = None
            for row in (r for batch in batches for r in batch.to_pylist()):
                if row["path"] != path:
                    path = row["path"]
                    content = memoryview(read_file(path))
                _, _, old = next(_members(content[row["offset"] : row["offset"] + row["size"]]))
                block = _parse(old)[1]
                head = _response(row["page_id"], row["record_id"], row["uri"], row["date"], row["payload_digest"], row["payload_bytes"])
                if row["record_type"] == "revisit":
                    block = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
                    head |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{row['refers_to_record']}>", "Refers-To-Page-ID": row["refers_to"]}
                yield _record(head, block)

        return _archives(folder, copies())

    dealt = records.select(*names).repartition(2 * max(1, paths), "path").sortWithinPartitions("path", "offset")
    return _stored(dealt.mapInArrow(write, "path string"), "deduplicated-archives")


def deduplicate(archives: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write archives anew with every payload stored once; returns the new archives' paths."""
    records = _stored(read_headers(archives), "record-headers")
    return write_deduplicated(resolve_revisits(records, least_bytes), archives.count(), folder)

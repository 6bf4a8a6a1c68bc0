"""WARC archives of web pages: a parallel writer and a splittable reader.

Every record is a gzip member of its own. The reader cuts files into byte ranges; a task looks for
the gzip magic in its range, takes a candidate only if it decodes to a WARC header, and owns every
record that starts inside its range, however far the record reaches beyond it.
"""

from __future__ import annotations

import hashlib
import zlib
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.stored import new_folder, stored
from .words import whole_texts

MAGIC = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
GZIP = 31
LEVEL = 2
READ_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 32 << 20
MOST_TASKS = 10_000
RECORDS = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record_bytes(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member: a response, or a revisit that keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items())
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    return packer.compress(head.encode() + END + block + END) + packer.flush()


def parse_record(data: bytes) -> dict:
    """The columns of RECORDS from one decompressed record."""
    head, _, rest = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(END)
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": fields["WARC-Type"],
        "uri": fields["WARC-Target-URI"],
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(length),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def payload_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, refers_to) of pages whose payload another page with a larger page_id also has."""

    def digest(batches):
        for batch in batches:
            digests = [hashlib.sha1(t.as_buffer()).digest() for t in whole_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["page_id", "digest"])

    large = pages.where(F.octet_length("html") >= least_bytes).select(F.col("page_id").cast("long"), F.col("html").cast("string"))
    digests = stored(large.mapInArrow(digest, "page_id long, digest binary"), "payloads")
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1 and refers_to is not null")
    return digests.join(groups, "digest").where("not page_id <=> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return the archives: path, bytes.

    Of equal payloads of at least `least_bytes`, the row with the largest page_id is a response and
    the others revisit it; rows that repeat that page_id are responses too. Null html is an empty
    payload. A task that is run again writes files of new names, and only those of the attempt that
    Spark accepts are in the returned table.
    """

    def write(batches):
        system, root = FileSystem.from_uri(folder)
        name, out, size = None, None, 0
        for batch in batches:
            texts = whole_texts(batch.column("html"))
            for page_id, url, refers_to, text in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to")), texts):
                if out is None:
                    system.create_dir(root, recursive=True)
                    name, size = f"{uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                payload = text.as_buffer().to_pybytes()
                record = record_bytes(page_urn(page_id), url or "", payload, hashlib.sha1(payload).hexdigest(), None if refers_to is None else page_urn(refers_to))
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    decided = rows.join(payload_revisits(pages, least_bytes), "page_id", "left")
    return stored(decided.mapInArrow(write, "path string, bytes long"), "archives")


def page_urn(page_id: int | None) -> str:
    """The record id of a page; a page without an id gets one that no other record has."""
    return f"urn:uuid:{uuid4()}" if page_id is None else f"urn:page:{page_id}"


def record_starts(source, start: int, end: int):
    """(offset, record) for every record of an open archive that starts in [start, end)."""
    source.seek(start)
    data, at = source.read(READ_BYTES), start
    while at < end and data:
        found = data.find(MAGIC)
        if found < 0:
            # The magic may lie across two reads.
            more = source.read(READ_BYTES)
            keep = data[-2:] if more else b""
            data, at = keep + more, at + len(data) - len(keep)
            continue
        data, at = data[found:], at + found
        if at >= end:
            return
        unpacker, parts, taken = zlib.decompressobj(GZIP), [], len(data)
        try:
            parts.append(unpacker.decompress(data))
            while not unpacker.eof and (more := source.read(READ_BYTES)):
                if len(parts) == 1 and len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    break
                data, taken = more, taken + len(more)
                parts.append(unpacker.decompress(more))
            record = b"".join(parts)
        except zlib.error:
            record = b""
        if unpacker.eof and record.startswith(b"WARC/"):
            yield at, record
            data, at = unpacker.unused_data, at + taken - len(unpacker.unused_data)
            data = data or source.read(READ_BYTES)
        else:
            at += 1
            source.seek(at)
            data = source.read(READ_BYTES)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives (path, bytes), read in ranges of `range_bytes`."""

    def read(batches):
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    rows, held = [], 0
                    for _, record in record_starts(source, start, end):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held >= RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "uri", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.where("bytes > 0").select("path", starts.alias("start")).withColumn("end", F.col("start") + range_bytes)
    # A stated number of tasks, since these short rows would otherwise be put together in one.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS), "path", "start").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write `pages` as archives in the shared folder and return the records read back from them."""
    return read_archives(write_archives(pages, new_folder(pages.sparkSession, "warc")))

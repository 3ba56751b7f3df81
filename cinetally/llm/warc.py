"""WARC archives of web pages, written by Spark tasks and read back in byte ranges.

Every record is a gzip member of its own, so an archive can be split anywhere.
A reading task scans its byte range for gzip's magic bytes, takes a place for a
record only if decompressing it yields a WARC header, and owns the records
that begin inside its range, reading past the range's end to finish the last.

Pages with equal contents are stored once: the page with the smallest id is a
``response`` record with its payload, the others are ``revisit`` records that
refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.sources.tables import stored_copy

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = b"WARC/1."
READ_BYTES = 1 << 20

RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, payload binary"
)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a revisit if ``refers_to`` is given, else a response with its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:  # characters that could end a header line are escaped
        header.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&' + chr(39) + '()*+,;=%~')}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_number(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """The values of :data:`RECORD_SCHEMA` in one decompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return (
        page_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
        page_number(fields["WARC-Refers-To"]) if revisit else None, None if revisit else payload,
    )


def first_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload a page with a smaller id has."""
    keys = stored_copy(
        pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest"),
        "page-digests",
    )
    repeated = stored_copy(
        keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"),
        "repeated-digests",
    )
    later = keys.join(repeated, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")
    return stored_copy(later.distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    The payload is the html in UTF-8; NULL counts as empty. Payloads of fewer
    than ``min_revisit_bytes`` bytes are always written in full, and so are pages
    without an id. Every row is written, also those that repeat an id.
    ``folder`` must be a new one that all executors reach, given as a URI or an
    absolute path. Every task writes under a temporary name and renames its
    archive when complete, so a task that runs twice leaves one whole archive.
    An empty table leaves an empty folder.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    pages = pages.join(first_pages(pages, min_revisit_bytes), ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        temporary, written = f"{name}.{uuid.uuid4().hex}.tmp", 0
        with store.open_output_stream(temporary, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    out.write(record(*[value.as_py() for value in row], date))
                    written += 1
        store.move(temporary, name)
        yield pa.RecordBatch.from_pydict({"records": [written]})

    pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "records long").agg(F.sum("records")).collect()


def begun_member(source: pa.NativeFile, buffer: bytes) -> tuple[zlib.decompressobj, bytes, bytes, bytes]:
    """Decompress what may be a gzip member at the start of ``buffer``, until it shows whether it is a record.

    Returns the decompressor, its output so far (empty if this is no gzip
    member), the input it has not used yet, and ``buffer`` with all that had to
    be read.
    """
    unpacker, data, packed = zlib.decompressobj(31), b"", buffer
    while len(data) < len(HEADER) and not unpacker.eof:
        if not packed:
            packed = source.read(READ_BYTES)
            buffer += packed
            if not packed:
                break
        try:
            data += unpacker.decompress(packed, 4096)
        except zlib.error:
            return unpacker, b"", b"", buffer
        packed = unpacker.unconsumed_tail
    return unpacker, data, packed, buffer


def records_in_range(source: pa.NativeFile, start: int, end: int) -> Iterator[tuple]:
    """The records of an archive that begin in ``[start, end)``.

    Where one record ends the next must begin. This is also checked for the
    first record after ``end``, so that damage on the border of two ranges shows.
    """
    source.seek(start)
    buffer, offset = b"", start  # the bytes from offset on
    certain = start == 0  # whether a record must begin here
    while certain or offset < end:
        if len(buffer) < len(MAGIC):
            buffer += source.read(READ_BYTES)
        if certain and not buffer:
            return
        if not certain:
            found = buffer.find(MAGIC)
            if found < 0:
                more = source.read(READ_BYTES)
                if not more:
                    return
                kept = buffer[-(len(MAGIC) - 1):]
                offset += len(buffer) - len(kept)
                buffer = kept + more
                continue
            buffer, offset = buffer[found:], offset + found
            if offset >= end:
                return
        unpacker, data, packed, buffer = begun_member(source, buffer)
        if not data.startswith(HEADER):
            if certain or data and not unpacker.eof and HEADER.startswith(data):
                raise ValueError(f"the archive is damaged at byte {offset}: no whole record begins there")
            buffer, offset = buffer[1:], offset + 1  # these three bytes stood inside compressed data
            continue
        if offset >= end:
            return
        pieces = [data, unpacker.decompress(packed)]
        while not unpacker.eof:
            packed = source.read(READ_BYTES)
            if not packed:
                raise EOFError(f"the archive ends inside the record at byte {offset}")
            buffer += packed
            pieces.append(unpacker.decompress(packed))
        yield parse_record(b"".join(pieces))
        offset += len(buffer) - len(unpacker.unused_data)
        buffer, certain = unpacker.unused_data, True


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 8 << 20) -> DataFrame:
    """All records of the archives in ``folder``, read in ranges of about ``range_bytes``.

    Returns the columns of :data:`RECORD_SCHEMA`: a revisit has the size and
    digest of the full payload but no ``payload``. A folder without archives
    gives an empty table; a damaged record fails the job.
    """
    store, root = fs.FileSystem.from_uri(folder)
    files = [(f.path, f.size) for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".warc.gz")]
    ranges = (
        spark.createDataFrame(files, "path string, size long").where("size > 0")
        .select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {range_bytes}L)")).alias("start"))
    )
    tasks = max(1, sum(-(-size // range_bytes) for _, size in files))
    ranges = ranges.select("path", "start", F.least("size", F.col("start") + range_bytes).alias("end")).repartition(tasks)
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                with store.open_input_file(row["path"]) as source:
                    for found in records_in_range(source, row["start"], row["end"]):
                        rows.append(found)
                        size += found[2]
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return ranges.mapInArrow(read, RECORD_SCHEMA)

"""Web archives as seekable Zstandard bundles, written and read by Spark.

A bundle is one WARC file: records are grouped into independent frames, and a seek table at the end
gives each frame's size, so a reader can fetch one record without unpacking the rest. Repeated
payloads are stored once; later records refer to it.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.llm.storage import stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000
# Seek table of the Zstandard seekable format: a skippable frame with two sizes per frame, then
# the frame count, a descriptor byte and this number.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_LAST_BYTE = "\x8f"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:record:%s>"


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers, whose length is the full payload's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD_ID % ('' if record_id is None else record_id)}",
        f"WARC-Date: {date}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_RECORD_ID % refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame, from the packed and plain size of each frame before it."""
    table = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(table)) + table


def read_frames(bundle: bytes | memoryview) -> Iterator[tuple[int, int]]:
    """Start and end of each frame, from the seek table."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    start = 0
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        yield start, start + packed
        start += packed


def read_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at an offset of an unpacked frame."""
    head = frame.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in frame[offset:head].decode().split("\r\n")[1:])
    end = head + 4 + int(headers["Content-Length"])
    return headers, frame[head + 4 : end], end + 4


def _bundles(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        plain, bundle, frames = bytearray(), bytearray(), []

        def close_frame() -> None:
            packed = packer.compress(bytes(plain))
            frames.append((len(packed), len(plain)))
            bundle.extend(packed)
            plain.clear()

        def close_bundle() -> pa.RecordBatch:
            # The writer ends each row with the last byte of the seek table.
            content = bytes(bundle) + seek_table(frames)[:-1]
            bundle.clear()
            frames.clear()
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            columns = [batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to")]
            for i in range(batch.num_rows):
                plain.extend(warc_record(*(c[i].as_py() for c in columns), date))
                if len(plain) >= FRAME_BYTES:
                    close_frame()
                    if len(bundle) >= BUNDLE_BYTES:
                        yield close_bundle()
        if plain:
            close_frame()
        if frames:
            yield close_bundle()

    return run


def write_archives(
    pages: DataFrame, folder: str, id_column: str, url_column: str, payload_column: str, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Writes one record per row of ``pages`` into WARC bundles in a new ``folder``.

    A null payload is empty; text is stored as UTF-8. Of the records whose payloads are equal and
    have at least REVISIT_BYTES bytes, the one with the largest id holds the payload, and the others
    refer to it. A null url has no header, and its control characters and spaces are escaped.

    The files are committed by Spark's text writer, on any file system it can write, hence their
    ``.txt`` ending: each row is a bundle and makes a file of its own. No task holds more than one
    bundle of about BUNDLE_BYTES.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("record_id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("same", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    groups = rows.where("same is not null").groupBy("same").agg(F.max("record_id").alias("holder"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").drop("n"), "repeated-payloads")
    records = rows.join(repeated, "same", "left").select(
        "record_id",
        "url",
        "payload",
        F.sha1("payload").alias("digest"),
        F.when(~F.col("record_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"),
    )
    bundles = records.mapInArrow(_bundles(date), "content binary").select(F.col("content").cast("string"))
    options = {"maxRecordsPerFile": 1, "lineSep": _LAST_BYTE, "encoding": "ISO-8859-1", "compression": "none"}
    bundles.write.options(**options).text(folder)


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


_RECORDS = "record_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary, file string, frame int, frame_offset long"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.int32(), pa.int64()]
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for i in range(batch.num_rows):
            path, bundle = batch.column("path")[i].as_py(), memoryview(batch.column("content")[i].as_buffer())
            for number, (start, end) in enumerate(read_frames(bundle)):
                frame, offset, rows = unpacker.decompress(bundle[start:end]), 0, []
                while offset < len(frame):
                    headers, block, following = read_record(frame, offset)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    response = headers["WARC-Type"] == "response"
                    rows.append(
                        (
                            _number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                            _number(headers.get("WARC-Refers-To")), digest, size, payload if response else None,
                            path, number, offset,
                        )
                    )
                    offset = following
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the bundles in ``folder``, with its place.

    Returns record_id, url, record_type, refers_to, digest (lower-case hex SHA-1 from the header),
    payload_bytes, payload (null for a revisit), and file, frame and frame_offset, which
    :func:`read_frames` and :func:`read_record` take to fetch the record alone.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(_records, _RECORDS)

"""Web archives: WARC records in Zstandard frames that share a dictionary.

A file starts with a skippable frame that holds the dictionary; then each record is one frame. Empty
skippable frames between records are padding, which every Zstandard reader steps over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.shared import write_bytes

DICTIONARY_FRAME = 0x184D2A5D
PADDING = "P*M\x18\0\0\0\0"  # the bytes of an empty skippable frame
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for a file, or none where there is too little text to learn one from."""
    if len(samples) < 32 or sum(map(len, samples)) < 16 * size:
        return None
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{page['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(page['uri'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        fields += [f"WARC-Refers-To: <{page['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000, archive_bytes: int = 32 << 20, dictionary_bytes: int = 64 << 10) -> None:
    """Write one record for each page into archives of about ``archive_bytes`` of text.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest key keeps the
    payload and the others are written as revisits of it. A null payload is empty, a missing address
    is ``about:blank``. Rows that repeat the largest key keep their payload too, a row without a key
    is a revisit where any equal page has one, and an empty table gives no records.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    groups = rows.where(F.length("payload") >= least_bytes).groupBy("digest")
    kept = groups.agg(F.max("key").alias("kept"), F.count("*").alias("number")).where("number > 1 and kept is not null")
    total = rows.agg(F.sum(F.length("payload"))).first()[0] or 0
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    joined = rows.join(kept.drop("number"), "digest", "left").select(
        name("key").alias("record_id"), "uri", "payload",
        F.when(~F.col("kept").eqNullSafe(F.col("key")) & F.col("kept").isNotNull(), name("kept")).alias("refers_to"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches):
        compressor = None
        for batch in batches:
            records = [_record(page, date) for page in batch.to_pylist()]
            if compressor is None:
                shared = _dictionary([r[:16384] for r in records[:: max(1, len(records) // 512)]], dictionary_bytes)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
                if shared:
                    raw = shared.as_bytes()
                    yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw])], ["frame"])
            yield pa.RecordBatch.from_arrays([pa.array([compressor.compress(r) for r in records], pa.binary())], ["frame"])

    archives = joined.repartition(max(1, -(-total // archive_bytes)), "record_id")
    write_bytes(archives.mapInArrow(frames, "frame binary"), "frame", path, PADDING)


def frames_of(content: memoryview, step: int = 1 << 15) -> Iterator[bytes]:
    """The decoded Zstandard frames of an archive, with the dictionary of its leading frame."""
    at, shared = 0, None
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at) if at + 8 <= len(content) else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at == 0 and magic == DICTIONARY_FRAME:
                raw = bytes(content[8 : 8 + size])
                if raw[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
                    raw = zstandard.ZstdDecompressor().decompress(raw)
                shared = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            if at > len(content):
                raise ValueError("an archive ends inside a skippable frame")
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("an archive ends inside a record")
            piece = content[at : at + step]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """One record as a row of :func:`read_archives`; a malformed one is an error."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not head.startswith(b"WARC/1.") or not gap or missing:
        raise ValueError(f"a record has no valid header; missing: {sorted(missing)}")
    if int(fields["content-length"]) + 4 != len(rest) or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']} is not as long as its header says")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(_fields(http).get("content-length", len(payload)))
    digest = base64.b32decode(fields.get("warc-payload-digest", "sha1:").removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (size != len(payload) or digest != hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its header")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, path: str, *, with_payload: bool = True, batch_records: int = 500) -> DataFrame:
    """A row for each record, checked against its own lengths and digest."""
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (f.split() for f in RECORDS.split(", "))])

    def parsed(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in frames_of(memoryview(content.as_buffer())):
                    rows.append(parse_record(record) | ({} if with_payload else {"payload": None}))
                    if len(rows) == batch_records:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInArrow(parsed, RECORDS)
    return rows if with_payload else rows.drop("payload")

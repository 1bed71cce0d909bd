"""Web archives (WARC 1.1) of Zstandard frames that share an embedded dictionary.

Every record is a frame of its own, so readers can start at any record. A
dictionary trained on the archive's own records leads each file in a
skippable frame (``DICTIONARY_FRAME``), which readers that know the
convention load and others skip.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import file_system, slices, staged
from eventide.sources.files import new_work_dir

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


def record_uri(page_id: int | None) -> str:
    """A record's URN: a version 8 UUID that carries the page id; without an id, a random one."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    bits = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=bits >> 16 << 80 | 8 << 76 | (bits >> 4 & 0xFFF) << 64 | 2 << 62 | bits & 0xF)}>"


def page_of(uri: str | None) -> int | None:
    """The page id in a record's URN."""
    value = uuid.UUID(uri.strip("<>").rpartition(":")[2]).int if uri else 0
    if value >> 76 & 0xF != 8:
        return None
    bits = value >> 80 << 16 | (value >> 64 & 0xFFF) << 4 | value & 0xF
    return bits - (1 << 64) if bits >> 63 else bits


def record(page_id, url, payload: bytes | None, size: int, digest: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit has no payload but keeps the response's HTTP head."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or "urn:unknown", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload or b""),
    }
    if payload is None:
        fields["WARC-Refers-To"] = record_uri(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return b"".join((head.encode(), http, payload or b"", b"\r\n\r\n"))


def train(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from these records, an eighth of their size at most; None if they are too few to train one."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 8), records, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 1 << 16,
    training_bytes: int = 1 << 23,
) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the table of files.

    The payload is ``html`` in UTF-8, null as empty. Among equal payloads of at
    least ``min_revisit_bytes``, the row with the largest page id is a response
    and the others revisit it (rows that repeat that id are responses too, and
    where no id is known all are). Other columns are ignored. Dictionaries are
    trained on the first ``training_bytes`` of each file, which only affects
    compression. A repeated task writes a file of its own; the returned table
    (``path``, ``n_records``) lists the finished ones.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.unhex(F.sha1(html)).alias("digest")
    )
    responses = (
        rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    )
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    planned = rows.join(responses, "digest", "left").select(
        "page_id", "url", F.when(~revisit, F.col("html")).alias("html"), "size", "digest", "refers_to"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.warc.zst"
        records = (
            record(page, url, None if text is None else text.encode("utf-8"), size, digest, target, date)
            for batch in slices(batches)
            for page, url, text, size, digest, target in zip(*batch.to_pydict().values(), strict=True)
        )
        held, size = [], 0
        for item in records:
            held.append(item)
            size += len(item)
            if size >= training_bytes:
                break
        if not held:
            return
        dictionary = train(held, dictionary_bytes)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        fs, path = file_system(name)
        count = 0
        with fs.open_output_stream(path, compression=None) as out:
            if dictionary:
                packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
            for part in (held, records):
                for item in part:
                    out.write(compressor.compress(item))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [name], "n_records": pa.array([count], pa.int64())})

    return staged(planned.mapInArrow(write, "path string, n_records long"), "warc-files")


def open_archive(stream) -> io.BufferedReader:
    """The uncompressed records of an archive, with its embedded dictionary applied."""
    head, dictionary = stream.read(8), None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        packed, head = stream.read(struct.unpack("<II", head)[1]), b""
        raw = zstandard.ZstdDecompressor().decompress(packed) if packed.startswith(ZSTD_MAGIC) else packed
        dictionary = zstandard.ZstdCompressionDict(raw)
    source = io.BufferedReader(_Joined(head, stream), 1 << 20)
    return io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20
    )


class _Joined(io.RawIOBase):
    """Bytes already read from a stream, then the rest of it."""

    def __init__(self, head: bytes, stream):
        self.head, self.stream = head, stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.head[: len(buffer)] if self.head else self.stream.read(len(buffer))
        self.head = self.head[len(data) :]
        buffer[: len(data)] = data
        return len(data)


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the blank line; empty at the end of the stream."""
    if not stream.readline():
        return {}
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines)


def parse(stream: io.BufferedReader) -> Iterator[dict]:
    """The records of an uncompressed archive; a payload that differs from its digest is an error."""
    while fields := _fields(stream):
        http = _fields(stream)
        revisit, size = fields["WARC-Type"] == "revisit", int(http["Content-Length"])
        payload = None if revisit else stream.read(size)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        stream.read(4)
        yield {
            "page_id": page_of(fields["WARC-Record-ID"]),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": page_of(fields.get("WARC-Refers-To")),
            "url": urllib.parse.unquote(fields["WARC-Target-URI"]),
            "payload": payload,
        }


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read archives back, a row per record; ``payloads=False`` leaves their bytes out of the result."""
    out = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in out.split(", ")] + ["payload"]
    schema = pa.schema(list(zip(names, kinds, strict=True))[: None if payloads else -1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                fs, path = file_system(name)
                rows, held = [], 0
                with fs.open_input_stream(path, compression=None) as stream:
                    for row in parse(open_archive(stream)):
                        rows.append(row)
                        held += 200 + payloads * row["payload_bytes"]
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    n = max(1, files.count())
    return files.select("path").repartition(n).mapInArrow(read, out + (", payload binary" if payloads else ""))

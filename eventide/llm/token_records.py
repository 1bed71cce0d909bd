"""Token ids as length-delimited binary records with a separate offset index.

Each record is framed as ``length (u64) | masked CRC-32C of the length (u32) |
payload | masked CRC-32C of the payload (u32)``, little-endian: the framing of
TFRecord files. A payload is one document: a flag byte, its id and its tokens
(``HEAD``). Files follow each other in ascending document id; beside each
lies an index with the byte offset of every record, so that a reader can fetch
documents in any order.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.common import SegmentCache, file_system, segments, slices, staged
from eventide.sources.files import new_work_dir

#: A payload starts with a flag byte and the document id.
HEAD = "<Bq"
#: Flags: the document has an id; tokens take 4 bytes instead of 2.
HAS_ID, WIDE = 1, 2
FILES = "part int, path string, index_path string, n_records long, n_tokens long"
_BLOCK = 1024


def _crc_tables() -> np.ndarray:
    """Row d: CRC-32C contribution of a byte that d bytes follow."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (0x82F63B78 * (table & 1))
    rows = [table]
    for _ in range(_BLOCK - 1):
        rows.append(table[rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    return np.array(rows, dtype=np.uint32)


_TABLES = _crc_tables()
_FLAT, _FIRST = _TABLES.ravel(), _TABLES[0].tolist()
_PLACES = np.arange(_BLOCK - 1, -1, -1) * 256


def masked_crc32c(data: bytes) -> int:
    """CRC-32C, rotated and offset as record files store it."""
    state, whole = 0xFFFFFFFF, len(data) // _BLOCK * _BLOCK
    if len(data) - whole >= 4:
        whole = len(data)
    # CRCs are linear: each byte contributes by its distance from the end, and
    # the state of the blocks before counts as part of the first four bytes.
    for start in range(0, whole, _BLOCK):
        block = np.frombuffer(data, np.uint8, min(_BLOCK, whole - start), start)
        places = _PLACES[-len(block) :] + block
        places[:4] = _PLACES[-len(block) :][:4] + (block[:4] ^ np.frombuffer(state.to_bytes(4, "little"), np.uint8))
        state = int(np.bitwise_xor.reduce(_FLAT.take(places)))
    for byte in data[whole:]:
        state = _FIRST[(state ^ byte) & 0xFF] ^ state >> 8
    crc = state ^ 0xFFFFFFFF
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc32c(length)), payload, struct.pack("<I", masked_crc32c(payload))))


def read_frame(stream) -> bytes | None:
    """The next record's payload, None at the end; a broken record is an error."""
    head = stream.read(12)
    if not head:
        return None
    length, check = struct.unpack("<QI", head)
    if masked_crc32c(head[:8]) != check:
        raise ValueError("record length is damaged")
    payload = stream.read(length)
    if struct.pack("<I", masked_crc32c(payload)) != stream.read(4):
        raise ValueError("record is damaged")
    return payload


def pack_document(key: int | None, ids: bytes, wide: bool) -> bytes:
    return struct.pack(HEAD, HAS_ID * (key is not None) + WIDE * wide, key or 0) + ids


def unpack_document(payload: bytes) -> tuple[int | None, np.ndarray]:
    flag, key = struct.unpack_from(HEAD, payload)
    ids = np.frombuffer(payload, "<u4" if flag & WIDE else "<u2", offset=struct.calcsize(HEAD))
    return key if flag & HAS_ID else None, ids


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE of the tokenizers library.

    Pre-tokens never cross a cut of :func:`segments`, so the library encodes
    each distinct segment, and each distinct pre-token in it, once per worker.
    Texts that contain one of the tokenizer's added tokens go to it whole.
    """

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_str(model.decode("utf-8"))
        byte_level = self.tokenizer.pre_tokenizer
        if type(byte_level).__name__ != "ByteLevel" or self.tokenizer.normalizer is not None:
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        self.split = byte_level.pre_tokenize_str
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = "I" if self.tokenizer.get_vocab_size() > 1 << 16 else "H"
        self.segments = SegmentCache(self._segment)
        self.tokens = SegmentCache(self._token, 40_000_000)

    def _token(self, token: str) -> bytes:
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(token)]).tobytes()

    def _segment(self, segment: str) -> bytes:
        word = segment.rstrip(".,;:!?")
        if word.isascii() and word[word[:1] == " " :].isalpha():  # a word and its punctuation: two pre-tokens
            return self.tokens[word.replace(" ", "Ġ")] + self.tokens[segment[len(word) :]]
        return b"".join(self.tokens[token] for token, _ in self.split(segment))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian integers of 2 bytes, or 4 for a vocabulary beyond 65,536."""
        if any(token in text for token in self.added):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.segments.__getitem__, segments(text)))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> ByteLevelEncoder:
    """One encoder, with its cache, for all tasks of a Python worker."""
    return ByteLevelEncoder(model)


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents into record files in ascending document id; returns the files' table.

    One row per file: ``part`` (files in this order hold ascending ids),
    ``path``, ``index_path``, ``n_records`` and ``n_tokens``. ``end_id`` closes
    each document. A null text counts as empty; null ids come first; repeated
    ids stay repeated, by text. Other columns of ``docs`` are ignored. Only
    files in the returned table count: a repeated task writes files of its own,
    and those of the lost attempt are not listed.
    """
    with open(tokenizer_path, "rb") as f:
        model = f.read()
    folder = new_work_dir(docs.sparkSession, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        end = array(own.code, [end_id]).tobytes()
        part = TaskContext.get().partitionId()
        name = f"{folder}/{part:08d}-{uuid.uuid4().hex}"
        fs, path = file_system(name + ".records")
        offsets, position, tokens = [], 0, 0
        with fs.open_output_stream(path) as out:
            for batch in slices(batches):
                for key, text in zip(*batch.to_pydict().values(), strict=True):
                    ids = own.encode(text or "") + end
                    record = frame(pack_document(key, ids, own.code == "I"))
                    out.write(record)
                    offsets.append(position)
                    position += len(record)
                    tokens += len(ids) // len(end)
        with fs.open_output_stream(path.removesuffix(".records") + ".index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        row = {"part": part, "path": name + ".records", "index_path": name + ".index", "n_records": len(offsets), "n_tokens": tokens}
        yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema(FILES))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(write, FILES), "token-files")


def _arrow_schema(fields: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def read_records(files: DataFrame) -> DataFrame:
    """Read record files back: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers. Every checksum
    is verified. Running totals run over the table of files only.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    out = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                fs, path = file_system(file["path"])
                start, rows, held = file["start"], [], 0
                with fs.open_input_stream(path, buffer_size=1 << 20) as stream:
                    while (payload := read_frame(stream)) is not None:
                        key, ids = unpack_document(payload)
                        rows.append((key, start, len(ids), ids.astype("<u4").tobytes()))
                        start += len(ids)
                        held += 4 * len(ids)
                        if held > 1 << 23:
                            yield _batch(rows, out)
                            rows, held = [], 0
                yield _batch(rows, out)

    n = max(1, files.count())
    return files.repartition(n).mapInArrow(read, out)


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    schema = _arrow_schema(fields)
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_at(files_row: dict, position: int) -> tuple[int | None, np.ndarray]:
    """One document of a file by its position, through the offset index."""
    fs, path = file_system(files_row["index_path"])
    with fs.open_input_file(path) as index:
        offset = int(np.frombuffer(index.read_at(8, 8 * position), "<u8")[0])
    fs, path = file_system(files_row["path"])
    with fs.open_input_file(path) as data:
        data.seek(offset)
        return unpack_document(read_frame(data))

"""Removing lines that many documents share, such as menus and notices.

Hashes of all lines are range-partitioned and sorted by hash, document (the
largest id first) and position. A task streams its range: of a line that
enough documents have, the first document keeps its copies and all others lose
theirs. A very common line can span several ranges; the rows of lines that
touch the edge of a range are settled afterwards, from a count per such line.

The result is not text but a compressed bitmap of the lines each document
keeps, for the documents that lose any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import slices, staged

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SORTED = ("high", "low", "doc", "version", "position")
_LINES = "high long, low long, doc long, version long, position long"


def _document(docs: DataFrame) -> list[Column]:
    """What tells documents apart: their id (none sorts lowest), then their text."""
    lowest = F.lit(-(2**63)).cast("long")
    return [F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc"), F.xxhash64("text").alias("version")]


def _line_hashes(min_chars: int):
    schema = pa.schema([(name, pa.int64()) for name in _SORTED])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            digests, owners, positions = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for position, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n") if text else ()):
                    key = line.strip()
                    # A code point takes at most four bytes.
                    if len(key) >= 4 * min_chars or len(key) >= min_chars <= len(key.decode("utf-8", "surrogatepass")):
                        digests.append(xxhash.xxh3_128_digest(key.translate(_LOWER)))
                        owners.append(row)
                        positions.append(position)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            found = [halves[:, 0], halves[:, 1], *(batch[c].to_numpy()[owners] for c in ("doc", "version")), positions]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], schema=schema)

    return hashed


def _later_documents(min_documents: int):
    """Stream sorted lines; pass on those that a document loses, and those at the range's edges with their hash."""
    schema = pa.schema([*((name, pa.int64()) for name in _SORTED), ("settled", pa.bool_())])

    def rows(table: np.ndarray, edge: bool, settled: np.ndarray | bool = False) -> pa.RecordBatch:
        hidden = np.full(len(table), not edge)
        arrays = [pa.array(table[:, i], mask=hidden if i < 2 else None) for i in range(5)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(np.broadcast_to(settled, len(table)))], schema=schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        # The run of equal lines that the next batch may continue, and which of its rows are passed on already.
        held, done = np.empty((0, 5), np.int64), np.empty(0, bool)
        for batch in batches:
            table = np.column_stack([batch[name].to_numpy() for name in _SORTED])
            if not len(table):
                continue
            first = table[0, :2] if first is None else first
            opening = (table[:, :2] == first).all(1)
            if opening.any():
                yield rows(table[opening], edge=True)
            table = np.concatenate([held, table[~opening]])
            done = np.concatenate([done, np.zeros(len(table) - len(held), bool)])
            if not len(table):
                continue
            changed = table[1:, :4] != table[:-1, :4]
            new_line = np.append(True, changed[:, :2].any(1))
            new_document = np.append(True, changed.any(1))
            starts = np.flatnonzero(new_line)
            line = np.cumsum(new_line) - 1
            nth = np.cumsum(new_document)
            nth -= nth[starts][line]
            common = np.append(nth[starts[1:] - 1], nth[-1]) + 1 >= min_documents
            lost = common[line] & (nth > 0)
            if (lost & ~done).any():
                yield rows(table[lost & ~done], edge=False)
            # Of a line known to be common, its first documents stand for the rest.
            tail = slice(starts[-1], None)
            keep = new_document[tail] & (nth[tail] < min_documents) if common[-1] else np.ones(len(table) - starts[-1], bool)
            held, done = table[tail][keep], np.full(keep.sum(), common[-1])
        if len(held):
            yield rows(held, edge=True, settled=done)

    return stream


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines the documents keep: ``doc, version, n_dropped, keep``, for documents that lose any.

    Lines are compared without blanks at their ends and without regard to the
    case of A to Z. A line of at least ``min_chars`` code points that at least
    ``min_documents`` documents hold stays only in that with the largest id.
    ``keep`` is a compressed bitmap, see :func:`apply_bitmap`. Rows with equal
    id and text are one document, rows without an id count as smaller than all
    others, and null or empty texts have nothing to lose.
    """
    lines = staged(docs.select(*_document(docs), "text").mapInArrow(_line_hashes(min_chars), _LINES), "line-hashes")
    order = ["high", "low", F.desc("doc"), F.desc("version")]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order, "position")
    found = staged(ordered.mapInArrow(_later_documents(min_documents), _LINES + ", settled boolean"), "later-lines")

    edges = found.where("high is not null")
    document = F.struct("doc", "version")
    common = edges.groupBy("high", "low").agg(
        F.count_distinct("doc", "version").alias("documents"), F.max(document).alias("keeper")
    )
    # At most two lines per range touch its edges.
    common = F.broadcast(common.where(F.col("documents") >= min_documents))
    at_edges = edges.where("not settled").join(common, ["high", "low"]).where(document != F.col("keeper"))
    lost = found.where("high is null").select("doc", "version", "position").unionByName(
        at_edges.select("doc", "version", "position")
    )
    per_document = lost.groupBy("doc", "version").agg(F.collect_set("position").alias("lost"))
    return per_document.select("doc", "version", F.size("lost").cast("long").alias("n_dropped"), _bitmap("lost").alias("keep"))


@F.arrow_udf(T.BinaryType())
def _bitmap(lost: pa.Array) -> pa.Array:
    return pa.array([pack_bitmap(positions) for positions in lost.to_pylist()], pa.binary())


def pack_bitmap(lost: list[int]) -> bytes:
    """A bit per line, 1 to keep it, up to the byte of the last lost one; later lines stay."""
    keep = np.ones((max(lost) // 8 + 1) * 8, bool)
    keep[lost] = False
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


def apply_bitmap(text: str, bitmap: bytes) -> str:
    """The lines of ``text`` that ``bitmap`` keeps."""
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")[: len(lines)]
    return "\n".join([line for line, kept in zip(lines, keep.tolist()) if kept] + lines[len(keep) :])


@F.arrow_udf(T.StringType())
def _kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    pairs = zip(text.to_pylist(), keep.to_pylist(), strict=True)
    return pa.array([None if bitmap is None else apply_bitmap(t, bitmap) for t, bitmap in pairs], pa.string())


def without_common_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``; null texts count as one empty line.

    Columns of these names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    bitmaps = keep_bitmaps(docs, min_chars, min_documents).select(
        F.struct("doc", "version").alias("_document"), F.col("n_dropped").alias("_n_dropped"), F.col("keep").alias("_keep")
    )
    joined = docs.withColumn("_document", F.struct(*_document(docs))).join(bitmaps, "_document", "left")
    text = F.coalesce("text", F.lit(""))
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    # Only texts that lose lines go through Python.
    changed = _kept_lines(F.when(F.col("_keep").isNotNull(), F.col("text")), F.col("_keep"))
    return joined.select(
        *docs.columns,
        (breaks + 1).cast("long").alias("n_lines"),
        F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(changed, text).alias("kept_text"),
    )

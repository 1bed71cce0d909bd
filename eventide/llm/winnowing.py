"""Document fingerprints by winnowing.

Every run of ``k`` code points is hashed; of each ``window`` consecutive
hashes the smallest is chosen, the rightmost among equals. Any passage of at
least ``window + k - 1`` code points that two texts share therefore yields a
common hash, and the kept positions tell where it lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import slices, staged

_STEP = 0x9E3779B97F4A7C15


def gram_hashes(text: str, k: int) -> np.ndarray:
    """32-bit hashes of all runs of ``k`` code points (a power of two); a shorter text is one run.

    A run's hash combines those of its halves, so all positions take
    ``log2(k)`` passes. Any other ``k`` is an error.
    """
    if k < 1 or k & (k - 1):
        raise ValueError(f"k must be a power of two, not {k}")
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if 0 < len(codes) < k:
        codes = np.pad(codes + np.uint64(1 << 32), (0, k - len(codes)))
    hashes, width, factor = codes + np.uint64(1), 1, _STEP
    while width < k and len(hashes):
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor = factor**2 % (1 << 64)
        width *= 2
    hashes ^= hashes >> np.uint64(29)
    return (hashes * np.uint64(_STEP)) >> np.uint64(32)


def winnow(text: str, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes and their positions, ascending by position; none for an empty text."""
    hashes = gram_hashes(text, k) if text else np.empty(0, np.uint64)
    n = len(hashes)
    # A smaller value wins; among equal hashes the one further right has the smaller low half.
    best = hashes << np.uint64(32) | np.arange(n, 0, -1, dtype=np.uint64)
    width, target = 1, min(window, max(n, 1))
    while 2 * width <= target:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < target:
        best = np.minimum(best[: width - target], best[target - width :])
    chosen = best[np.flatnonzero(np.diff(best, prepend=~best[:1]))]
    return (chosen >> np.uint64(32)).astype(np.uint32), n - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprints(docs: DataFrame, k: int, window: int, text: str = "text") -> DataFrame:
    """``docs`` with ``hashes`` (array<long>) and ``positions`` (array<long>) of each whole text.

    Null texts count as empty and get empty arrays. Columns of these names are replaced.
    """

    @F.arrow_udf("struct<hashes: array<long>, positions: array<long>>")
    def both(column: pa.Array) -> pa.Array:
        found = [winnow(t or "", k, window) for t in column.to_pylist()]
        arrays = [pa.array([f[i].astype(np.int64) for f in found], pa.list_(pa.int64())) for i in (0, 1)]
        return pa.StructArray.from_arrays(arrays, names=["hashes", "positions"])

    found = both(F.coalesce(F.col(text), F.lit("")))
    return docs.withColumn("hashes", found["hashes"]).withColumn("positions", found["positions"])


def edited_with_next(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of the text that follows."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


FIELDS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, n_hashes long"
)


def _digest(found: tuple[np.ndarray, np.ndarray]) -> str:
    return hashlib.md5(found[0].astype("<u4").tobytes() + found[1].astype("<i8").tobytes()).hexdigest()


def _compare(pairs: Iterator[tuple], k: int, window: int) -> Iterator[tuple]:
    """Result rows for (doc_id, text, next text); the next text's fingerprint is reused if it comes next."""
    known: tuple[str, tuple] | None = None
    for doc_id, text, following in pairs:
        own = known[1] if known and known[0] is text else winnow(text, k, window)
        edited = edited_with_next(text, following)
        changed, after = winnow(edited, k, window), winnow(following, k, window)
        known = (following, after)
        sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        near = likeness(own[0], changed[0]), likeness(own[0], after[0])
        yield doc_id, len(text), sha, _digest(own), _digest(changed), *near, len(own[0])


def edit_sensitivity(docs: DataFrame, k: int = 8, window: int = 16) -> DataFrame:
    """How fingerprints respond to an edit: each text against an edited copy and against its neighbour.

    The last third of each text is replaced by the start of the next document
    in descending id (after the last comes the first; null ids come last;
    repeated ids follow by text). Null texts count as empty. Returns a row per
    document with digests of both fingerprints and their likeness, 0 to 1.

    Texts are shuffled once, into ranges of ids. The last document of a range
    waits for the first of the next one; these few are joined by range number.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    ordered = rows.repartitionByRange(order[0]).sortWithinPartitions(*order)
    fields = [f.split() for f in FIELDS.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    result = pa.schema([(name, kinds[kind]) for name, kind in fields])
    edges = pa.schema([("part", pa.int64()), ("head", pa.string()), ("tail", pa.string())])

    def compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, head, last = TaskContext.get().partitionId(), None, None
        for batch in slices(batches, 500):
            rows = list(zip(*batch.to_pydict().values(), strict=True))
            head = rows[0][1] if head is None else head
            rows = [last, *rows] if last else rows
            last = rows[-1]
            done = list(_compare(((*a, b[1]) for a, b in zip(rows, rows[1:])), k, window))
            columns = list(zip(*done, strict=True)) or [()] * len(result)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, result, strict=True)]
            arrays += [pa.nulls(len(done), f.type) for f in edges]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([*result, *edges]))
        if last:
            row = {"doc_id": last[0], "part": part, "head": head, "tail": last[1]}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([*result, *edges]))

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            done = _compare(zip(*batch.to_pydict().values(), strict=True), k, window)
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, r, strict=True)) for r in done], schema=result)

    found = staged(ordered.mapInArrow(compare_range, FIELDS + ", part long, head string, tail string"), "fingerprints")
    ranges = found.where("part is not null")
    by_part = Window.orderBy("part")
    first = F.first("part").over(by_part)
    following = ranges.select("part", F.coalesce(F.lead("part").over(by_part), first).alias("next"))
    heads = ranges.select(F.col("part").alias("next"), "head")
    edge_rows = ranges.select("part", "doc_id", "tail").join(following, "part").join(heads, "next").select("doc_id", "tail", "head")
    return found.where("part is null").select(result.names).unionByName(edge_rows.mapInArrow(compare_edges, FIELDS))

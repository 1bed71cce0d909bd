"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers and cut into equal parts, each with a codebook
of its own that a few rounds of k-means refine. All arithmetic is exact, so
results do not depend on how the work is split.

After the first round most parts keep their entry. To see that without
comparing them with every entry, each part remembers its ``b`` closest other
entries with lower bounds on their distances, in order, and one bound for all
the rest (adaptive bounds after Drake and Hamerly). When entries move, bounds
shrink by the way they went. A part whose own entry stays closer than the first
bound is settled; otherwise exact integer distances decide, to the remembered
entries or, if the last bound fails, to all. ``b`` follows how many remembered
entries were needed in the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import staged

#: Largest distance that a stored bound can tell; greater ones are cut to it.
_FARTHEST = 2**16 - 1
#: Integers up to this size multiply and add up exactly in double precision.
_EXACT = 2**24


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]``: the integer codebook of every part."""

    entries: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def distances(self, parts: np.ndarray) -> np.ndarray:
        """Exact squared distances ``[row, part, entry]`` of ``parts[row, part, position]`` to all entries."""
        kind = np.float64 if max(np.abs(parts).max(initial=0), np.abs(self.entries).max(initial=0)) < _EXACT else np.int64
        x, c = parts.astype(kind), self.entries.astype(kind)
        cross = np.matmul(x.transpose(1, 0, 2), c.transpose(0, 2, 1)).transpose(1, 0, 2)
        return ((x * x).sum(2)[:, :, None] - 2 * cross + (c * c).sum(2)[None]).astype(np.int64)

    def distance_to(self, parts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact squared distances of each part to its ``chosen[row, part, ...]`` entries."""
        part = np.arange(parts.shape[1]).reshape(1, -1, *[1] * (chosen.ndim - 2))
        others = self.entries[part, chosen]
        away = parts.reshape(*parts.shape[:2], *[1] * (chosen.ndim - 2), -1) - others
        return (away * away).sum(-1)


@dataclass
class Assigned:
    """Each part's entry, its exact squared distance, and what is known of the other entries."""

    code: np.ndarray
    distance: np.ndarray
    near: np.ndarray  # the b closest others, nearest first
    bounds: np.ndarray  # lower bounds on their distances, then one for all the rest
    needed: int  # how many remembered entries it took to be certain


def _ordered(distances: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries by distance, then by number."""
    order = np.lexsort((ids, distances))
    return np.take_along_axis(distances, order, -1), np.take_along_axis(ids, order, -1)


def assign_fully(books: Codebooks, parts: np.ndarray, b: int) -> Assigned:
    """Compare every part with all entries of its codebook."""
    distances = books.distances(parts)
    distances, ids = _ordered(distances, np.broadcast_to(np.arange(distances.shape[2]), distances.shape))
    bounds = np.minimum(np.floor(np.sqrt(distances[:, :, 1 : b + 2])), _FARTHEST)
    if bounds.shape[2] <= b:  # no entries are left for the last bound
        bounds = np.pad(bounds, ((0, 0), (0, 0), (0, b + 1 - bounds.shape[2])), constant_values=_FARTHEST)
        ids = np.pad(ids, ((0, 0), (0, 0), (0, max(0, b + 1 - ids.shape[2]))), mode="edge")
    return Assigned(ids[:, :, 0], distances[:, :, 0], ids[:, :, 1 : b + 1], bounds, 0)


def assign_again(books: Codebooks, moved: np.ndarray, parts: np.ndarray, known: Assigned, b: int) -> Assigned:
    """As :func:`assign_fully`, after entries ``moved[part, entry]`` at most that far, using what is ``known``."""
    part = np.arange(parts.shape[1])[None, :, None]
    width = known.near.shape[2]
    shrunk = np.concatenate([moved[part, known.near], np.broadcast_to(moved.max(1)[None, :, None], (*known.code.shape, 1))], 2)
    # A cut bound stays right when it shrinks, and bounds of remembered entries need not stay in order.
    bounds = np.maximum(known.bounds - shrunk, 0)
    distance = books.distance_to(parts, known.code)
    own = np.sqrt(distance) + 1e-6 * (1 + np.sqrt(distance))
    reached = bounds <= own[:, :, None]
    near = known.near.copy()
    code = known.code.copy()
    some = reached[:, :, :width].any(2) & ~reached[:, :, width]
    if some.any():
        rows, places = np.nonzero(some)
        tried = np.concatenate([code[rows, places, None], near[rows, places]], 1)
        away = parts[rows, places][:, None, :] - books.entries[places[:, None], tried]
        found, ids = _ordered((away * away).sum(2), tried)
        code[rows, places], distance[rows, places], near[rows, places] = ids[:, 0], found[:, 0], ids[:, 1:]
        bounds[rows, places, :width] = np.minimum(np.floor(np.sqrt(found[:, 1:])), _FARTHEST)
    needed = int((np.arange(1, width + 1) * reached[:, :, :width]).max(initial=0))
    lost = reached[:, :, width].any(1)
    result = Assigned(code, distance, near[:, :, :b], bounds, needed)
    if b < width:  # what is no longer remembered counts among the rest
        result.bounds = np.concatenate([bounds[:, :, :b], bounds[:, :, b:].min(2, keepdims=True)], 2)
    if lost.any():
        again = assign_fully(books, parts[lost], result.near.shape[2])
        for name in ("code", "distance", "near", "bounds"):
            getattr(result, name)[lost] = getattr(again, name)
    return result


def _unpacked(batch: pa.RecordBatch, n_parts: int) -> tuple[np.ndarray, Assigned | None]:
    """Integer parts of a batch's vectors, and what an earlier round wrote about them."""
    if "vector" in batch.schema.names:
        flat = np.floor(batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256).astype(np.int64)
        return flat.reshape(batch.num_rows, n_parts, -1), None

    def array(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(batch.num_rows, n_parts, -1)

    parts = np.concatenate([np.frombuffer(p[1:], f"<i{p[0]}") for p in batch["parts"].to_pylist()]).astype(np.int64)
    known = Assigned(array("code", "u1")[:, :, 0].astype(np.int64), None, array("near", "u1").astype(np.int64), array("bounds", "<u2").astype(np.float64), 0)
    return parts.reshape(batch.num_rows, n_parts, -1), known


def _packed(rows: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows.astype(kind))], pa.binary())


def _round(books: Codebooks, moved: np.ndarray | None, b: int, last: bool):
    """A pass over all vectors; unless it is the ``last``, every task ends with the sums of each entry's parts."""
    n_parts, n_entries, width = books.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed, kept = np.zeros((n_parts, n_entries, width + 1), np.int64), 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, known = _unpacked(batch, n_parts)
            found = assign_fully(books, parts, b) if known is None else assign_again(books, moved, parts, known, b)
            kept = batch["row"]
            code = _packed(found.code, "u1")
            if last:
                yield pa.RecordBatch.from_arrays([kept, code, pa.array(found.distance.sum(1))], ["row", "code", "error"])
                continue
            needed = max(needed, found.needed)
            for part in range(n_parts):
                np.add.at(sums[part, :, :width], found.code[:, part], parts[:, part])
                sums[part, :, width] += np.bincount(found.code[:, part], minlength=n_entries)
            size = next(s for s in (1, 2, 4, 8) if np.abs(parts).max(initial=0) < 2 ** (8 * s - 1))
            whole = pa.array([bytes([size]) + row.tobytes() for row in parts.astype(f"<i{size}")], pa.binary())
            state = [whole, code, _packed(found.near, "u1"), _packed(np.floor(found.bounds), "<u2")]
            nothing = [pa.nulls(batch.num_rows, pa.list_(pa.int64())), pa.nulls(batch.num_rows, pa.int64())]
            yield pa.RecordBatch.from_arrays([kept, *state, *nothing], ["row", *_STATE])
        if kept is not None and not last:
            empty = [pa.nulls(1, kept.type), *[pa.nulls(1, pa.binary())] * 4]
            total = [pa.array([sums.ravel().tolist()], pa.list_(pa.int64())), pa.array([needed], pa.int64())]
            yield pa.RecordBatch.from_arrays([*empty, *total], ["row", *_STATE])

    return assign


_STATE = ("parts", "code", "near", "bounds", "sums", "needed")
_STATE_TYPES = "parts binary, code binary, near binary, bounds binary, sums array<long>, needed long"


def _moved(books: Codebooks, state: DataFrame) -> tuple[Codebooks, np.ndarray, int]:
    """Codebooks of the mean parts, how far each entry went at most, and the remembered entries needed."""
    summed = state.where("sums is not null").select("needed", F.posexplode("sums").alias("place", "value"))
    # One row per number in the codebooks.
    found = summed.groupBy("place").agg(F.sum("value"), F.max("needed")).orderBy("place").collect()
    n_parts, n_entries, width = books.entries.shape
    sums = np.array([r[1] for r in found], np.int64).reshape(n_parts, n_entries, width + 1)
    count = sums[:, :, width:]
    entries = np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books.entries)
    went = np.sqrt(((entries - books.entries).astype(np.float64) ** 2).sum(2)) * (1 + 1e-9)
    return Codebooks(entries), went, found[0][2]


def vector_codes(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", n_parts: int = 16, n_entries: int = 64, rounds: int = 2, near: int = 4
) -> tuple[DataFrame, Codebooks | None]:
    """``rows`` without their vectors but with ``code`` (a byte per part) and ``error``, and the codebooks.

    A component ``x`` counts as ``floor(256 * x)``. The parts of the vectors
    with the ``n_entries`` (at most 256) smallest keys are the first codebook
    entries; each round assigns all parts, then moves every entry to the mean
    of its parts, rounded down. ``error`` is the squared distance of a vector to
    its entries. Ties go to the lower entry. ``near`` is the number of other
    entries that a part remembers at first.

    Left out are rows whose vector is null, holds nulls or numbers that are not
    finite, or is not as long as that of the smallest key. Without any vector
    there are no codebooks. Columns named ``code`` and ``error`` are replaced.
    """
    rows = rows.drop("code", "error")
    others = [c for c in rows.columns if c != vector]
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & ~unusable)
    first = [r[0] for r in usable.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(n_entries).collect()]
    # The other columns travel as one, so that their names can't clash.
    row = F.struct(*others)
    row_type = "row " + usable.select(row.alias("row")).schema["row"].dataType.simpleString()
    result = f"{row_type}, code binary, error long"
    if not first:
        return rows.sparkSession.createDataFrame([], result).select("row.*", "code", "error"), None
    length = len(first[0])
    if length % n_parts:
        raise ValueError(f"vectors of {length} components can't be cut into {n_parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == length]) * 256).astype(np.int64)
    books = Codebooks(start.reshape(len(start), n_parts, -1).transpose(1, 0, 2))

    state = usable.where(F.size(vector) == length).select(row.alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    went, b = None, near
    for number in range(rounds):
        assigned = state.mapInArrow(_round(books, went, b, last=False), f"{row_type}, {_STATE_TYPES}")
        state = staged(assigned, "vector-codes")
        books, went, needed = _moved(books, state)
        b = max(1, min(b, needed)) if number else b
        state = state.where("parts is not null").drop("sums", "needed")
    coded = staged(state.mapInArrow(_round(books, went, b, last=True), result), "vector-codes")
    return coded.select("row.*", "code", "error"), books

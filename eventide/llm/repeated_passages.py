"""Removal of passages that an earlier document already has.

A window is a fixed number of consecutive words. Consecutive windows that
share a minimiser (the smallest hash of a few words inside the window) travel
together as one packed string to the bucket of that minimiser, so equal
windows always meet; sorting a bucket's windows tells exactly which are
repeated and in which document they come first. Only strings whose minimiser
occurs in several different texts travel at all, and of equal strings in one
input partition only that of the earliest document.

The bucket of a frequent minimiser is split by content: windows at about the
same place around the minimiser are told apart by the words that they share,
those of a very frequent one by all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import mixed, slices, sorted_groups, staged, word_hashes, words

#: Words per hash from which minimisers are chosen.
SEED = 8
#: Windows that one bucket sorts; the buckets of more frequent minimisers are split.
BUCKET_WINDOWS = 40_000
#: Windows that travel as one string at most, and in a split bucket.
STRING_WINDOWS, SPLIT_WINDOWS = 1024, 8
#: From so many splits on, windows travel alone, as digests.
SINGLE_SPLITS = 256
#: Bytes of strings that a task holds to find equal ones.
HELD_BYTES = 1 << 25
LAST = (1 << 63) - 1


def minimiser_runs(found: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser (first window, number of windows, minimiser), and its place in each window."""
    if len(found) < window:
        return (np.empty(0, np.int64),) * 4
    hashes = word_hashes.of(found)
    seed = min(SEED, window)
    seeds = np.zeros(len(found) - seed + 1, np.uint64)
    for i in range(seed):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(found) - seed + 1 + i]
    seeds = mixed(seeds)
    choices = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
    places = choices.argmin(axis=1) + np.arange(len(choices))
    chosen = seeds[places].view(np.int64)
    changes = np.diff(chosen, prepend=~chosen[:1]) != 0
    starts = np.flatnonzero(changes | (np.arange(len(chosen)) % STRING_WINDOWS == 0))
    return starts, np.diff(starts, append=len(chosen)), chosen[starts], places


def minimiser_windows(found: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct minimisers of a text, and how many windows have each."""
    _, counts, minimisers, _ = minimiser_runs(found, window)
    distinct, places = np.unique(minimisers, return_inverse=True)
    return distinct, np.bincount(places, counts, len(distinct)).astype(np.int64)


def with_removals(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Every word covered by a window whose word sequence also starts in a
    document with a smaller id is removed, judged on the input; ``kept_text``
    has the other words, joined by one blank. Null texts have no words. Null
    ids count as larger than all others, equal ids as the same document, and
    repeated rows get equal results. Columns of these names are replaced.
    """
    own = docs.drop("n_words", "n_removed", "kept_text").withColumns(
        {
            "_text": F.coalesce(F.col(text), F.lit("")),
            "_order": F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)),
        }
    )
    own = own.withColumn("_key", F.xxhash64("_text"))

    # Which minimisers occur in several different texts, and how many windows have them?
    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts = [words(t) for t in batch["_text"].to_pylist()]
            found = [minimiser_windows(t, window) for t in texts]
            minimiser, windows = (pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1))
            n_words = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["_key"], batch["_order"], n_words, minimiser, windows],
                names=["key", "order", "n_words", "minimiser", "windows"],
            )

    measured = own.select("_key", "_order", "_text").mapInArrow(
        minimisers, "key long, order long, n_words long, minimiser array<long>, windows array<long>"
    )
    measured = staged(measured, "minimisers")
    seeds = measured.select("key", F.inline(F.arrays_zip("minimiser", "windows")))
    shared = seeds.groupBy("minimiser").agg(F.sum("windows").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    shared = shared.where("low < high").select("minimiser", F.ceil(F.col("n") / BUCKET_WINDOWS).alias("splits"))
    asked = seeds.join(shared, "minimiser").groupBy("key").agg(F.collect_set(F.struct("minimiser", "splits")).alias("_asked"))
    firsts = measured.groupBy("key").agg(F.min("order").alias("_first"), F.max("n_words").alias("n_words"))
    plan = firsts.join(asked, "key", "left").withColumnRenamed("key", "_key")

    # A copy of an earlier document loses everything; its text is no longer needed.
    copy = (F.col("_order") > F.col("_first")) & (F.col("n_words") >= window)
    placed = own.join(plan, "_key").withColumn("_copy", copy)
    placed = placed.withColumn("_asked", F.when(~copy, F.col("_asked")))
    placed = staged(placed.withColumn("_text", F.when(~copy, F.col("_text"))).drop(text), "placed")

    pending = placed.where("_asked is not null")
    removed = _repeated(pending.dropDuplicates(["_key"]), window)
    spans = removed.groupBy("_key").agg(F.collect_list(F.struct("start", "count")).alias("_spans"))
    kept = pending.join(spans, "_key", "left").unionByName(placed.where("_asked is null").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType)))

    @F.arrow_udf("struct<kept: string, n: long>")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        results = [_without(words(t), s, window) for t, s in zip(texts.to_pylist(), found.to_pylist(), strict=True)]
        kept_texts = pa.array([" ".join(w.decode("utf-8", "surrogatepass") for w in r) for r in results], pa.string())
        return pa.StructArray.from_arrays([kept_texts, pa.array([len(r) for r in results], pa.int64())], names=["kept", "n"])

    columns = [F.col("_text").alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    return kept.withColumn("_kept", keep("_text", "_spans")).select(
        *columns, "n_words", (F.col("n_words") - F.col("_kept.n")).alias("n_removed"), F.col("_kept.kept").alias("kept_text")
    )


def _without(found: list[bytes], spans: list[dict] | None, window: int) -> list[bytes]:
    """The words outside all windows in ``spans``."""
    if not spans:
        return found
    covered = np.zeros(len(found), bool)
    for span in spans:
        covered[span["start"] : span["start"] + span["count"] + window - 1] = True
    return [found[i] for i in np.flatnonzero(~covered)]


class _String(NamedTuple):
    """Consecutive windows of one text on their way to a bucket; without ``packed``, windows known to be repeated."""

    minimiser: int
    split: int
    alone: bool
    key: int
    order: int
    start: int
    count: int
    packed: bytes | None


_STRINGS = pa.schema(
    [
        ("minimiser", pa.int64()), ("split", pa.int64()), ("alone", pa.bool_()), ("_key", pa.int64()),
        ("_order", pa.int64()), ("start", pa.int64()), ("count", pa.int64()), ("packed", pa.binary()),
    ]
)


def _strings(found: list[bytes], key: int, order: int, splits: dict[int, int], window: int) -> Iterator[_String]:
    """The strings of one text whose minimisers are in ``splits``, which tells into how many parts their buckets are split."""
    *runs, places = minimiser_runs(found, window)
    for start, count, minimiser in zip(*(c.tolist() for c in runs), strict=True):
        parts = splits.get(minimiser, 0)
        if parts == 1:
            yield _String(minimiser, 0, False, key, order, start, count, b" ".join(found[start : start + count + window - 1]))
        elif parts:
            alone = parts >= SINGLE_SPLITS
            width = 1 if alone else min(SPLIT_WINDOWS, window)
            # Windows whose minimiser lies equally far from their start, give or take, have these words in common.
            near = groupby(range(start, start + count), lambda s: (int(places[s]), (int(places[s]) - s) // width))
            for (place, step), members in near:
                first, *more = members
                last = place - step * width
                core = xxhash.xxh3_128_digest(b" ".join(found[last : last - width + 1 + window]))
                packed = core if alone else b" ".join(found[first : first + len(more) + window])
                split = int.from_bytes(core[:8], "little") % parts
                yield _String(minimiser, split, alone, key, order, first, len(more) + 1, packed)


def _without_copies(strings: Iterator[_String]) -> Iterator[_String]:
    """Of equal strings only that of the earliest document; the others' windows are known to be repeated."""
    held: dict[bytes, _String] = {}
    size = 0
    for string in strings:
        other = held.get(string.packed)
        if other is None:
            held[string.packed] = string
            size += len(string.packed) + 300
        elif other.order == string.order:
            yield string
        else:
            if string.order < other.order:
                held[string.packed], string = string, other
            yield string._replace(packed=None)
        if size > HELD_BYTES:
            yield from held.values()
            held, size = {}, 0
    yield from held.values()


def _repeated(texts: DataFrame, window: int) -> DataFrame:
    """Windows that start in an earlier document too: ``count`` windows from ``start`` on in text ``_key``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = (
            string
            for batch in slices(batches, 200)
            for key, order, text, asked in zip(*batch.to_pydict().values(), strict=True)
            for string in _strings(words(text), key, order, {a["minimiser"]: a["splits"] for a in asked}, window)
        )
        return _batches(_without_copies(strings), _STRINGS)

    packed = texts.select("_key", "_order", "_text", "_asked").mapInArrow(
        pack, "minimiser long, split long, alone boolean, _key long, _order long, start long, count long, packed binary"
    )
    packed = staged(packed, "strings")
    bucket = ["minimiser", "split"]
    counted = packed.where("packed is not null").repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(
        lambda batches: _batches(_later_windows(batches, bucket, window), _SPANS), "_key long, start long, count long"
    )
    return packed.where("packed is null").select("_key", "start", "count").unionByName(counted)


_SPANS = pa.schema([("_key", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])


def _later_windows(batches: Iterator[pa.RecordBatch], bucket: list[str], window: int) -> Iterator[tuple[int, int, int]]:
    """Sort each bucket's windows, and return those that an earlier document has too."""
    for group in sorted_groups(batches, bucket):
        windows = []
        columns = (group[c].to_pylist() for c in ("alone", "_key", "_order", "start", "packed"))
        for alone, key, order, start, packed in zip(*columns, strict=True):
            if alone:
                windows.append((packed, order, key, start))
                continue
            ends = list(accumulate(len(w) + 1 for w in packed.split(b" ")))
            begins = [0, *ends]
            windows += [
                (packed[begins[i] : ends[i + window - 1] - 1], order, key, start + i) for i in range(len(ends) - window + 1)
            ]
        windows.sort()
        later, content, first = [], None, 0
        for text, order, key, start in windows:
            if text != content:
                content, first = text, order
            elif order > first:
                later.append((key, start))
        yield from _spans(later)


def _spans(found: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Consecutive windows of one text as one row."""
    spans: list[tuple[int, int, int]] = []
    for key, start in sorted(found):
        if spans and spans[-1][0] == key and spans[-1][1] + spans[-1][2] == start:
            spans[-1] = (key, spans[-1][1], spans[-1][2] + 1)
        else:
            spans.append((key, start, 1))
    return spans


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few thousand rows each."""
    while some := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)

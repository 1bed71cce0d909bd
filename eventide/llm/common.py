"""Helpers shared by the corpus operators: words, written tables, shared files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.files import new_work_dir
from eventide.streaming.runner import session_conf

#: A word is a run of characters other than the ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"

_BLANK_PAIRS = ("  ", "\n\n", " \n", "\n ")
_BEFORE_BLANK = re.compile(r"(?<=\S)(?=[ \n])")


#: Bytes of rows that pass between Spark and a Python worker at a time; by default, 10,000 texts of any length do.
BATCH_BYTES = 4 << 20


def staged(df: DataFrame, label: str, texts: bool = False) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: later stages reread files that survive a lost executor
    instead of computing (or sampling) their input again. With ``texts``, for
    rows made in Python from whole texts, these pass in batches of
    :data:`BATCH_BYTES`; for many short rows, measuring batches costs more.
    """
    path = new_work_dir(df.sparkSession, label) + "/table"
    limits = {"spark__sql__execution__arrow__maxBytesPerBatch": BATCH_BYTES} if texts else {}
    with session_conf(df.sparkSession, **limits):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str):
    """Column: number of words in column ``text``; null counts as none."""
    parts = F.split(F.coalesce(F.col(text), F.lit("")), BLANKS)
    edge = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1
    ).otherwise(0)
    return (F.size(parts) - edge).cast("long")


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; ``bytes.split`` cuts at exactly the ASCII blanks."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def segments(text: str) -> list[str]:
    """Cut a text before blanks, so that subword merges never cross a cut.

    A run of blanks stays with what follows it. Most texts only have single
    blanks, which plain string methods cut several times faster; that may add
    empty segments.
    """
    if any(pair in text for pair in _BLANK_PAIRS) or not text.replace("\n", "").isprintable():
        return _BEFORE_BLANK.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


#: Memory that a Python worker may spend on encoded segments, and what one takes on average.
SEGMENT_CACHE_BYTES, SEGMENT_BYTES = 200_000_000, 220


class SegmentCache(dict):
    """Encoded segments of a Python worker, filled by ``encode`` on first use.

    Holds as many as fit into ``memory`` bytes, in two generations: a full one
    becomes the old one, from which segments still in use are taken over.
    """

    def __init__(self, encode: Callable[[str], bytes], memory: int = SEGMENT_CACHE_BYTES):
        super().__init__({"": b""})
        self.encode, self.limit, self.old = encode, memory // SEGMENT_BYTES // 2, {}

    def __missing__(self, segment: str) -> bytes:
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        found = self.old.get(segment)
        self[segment] = found = self.encode(segment) if found is None else found
        return found


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``rows`` rows, so that Python objects of few texts exist at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow file system and path for a Hadoop-style path, usable in any task."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if path.startswith("/"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


class WordHashes(dict):
    """64-bit hash per word, remembered per Python worker up to ``limit`` words."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


word_hashes = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of rows with equal ``keys`` from batches sorted by them, one group in memory at a time."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        columns = [table[key].to_numpy() for key in keys]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and any(held[-1][k][-1].as_py() != c[0] for k, c in zip(keys, columns, strict=True)):
            yield pa.concat_tables(held)
            held = []
        for start, end in pairwise([0, *starts.tolist(), len(table)]):
            if start:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)

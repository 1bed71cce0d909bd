"""Byte-pair encoding with SentencePiece vocabularies, and decoding.

Symbols start as single characters; an agenda holds every adjacent pair that
forms a piece, best score first and leftmost first among equals, and merges
until it is empty. No piece of such a vocabulary continues across a blank, so
texts are cut there and every distinct segment is merged once per worker. In
each Arrow batch the segments merged for the first time are also encoded by
the sentencepiece library, and a difference is an error.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import SegmentCache, segments, slices

BLANK = "▁"
#: A ligature, double blanks, a full-width letter and a line break: what normalizers change.
PROBE = "ﬁ  Ａ\n"
#: A literal BLANK forms pieces with the blank after it.
_APART = re.compile(f"(?<=[^\\s{BLANK}])(?=[ \\n])")

#: Segments up to this length have their agenda scanned, longer ones keep it in a heap.
SHORT = 48
#: Rank of a pair that forms no piece.
NONE = 1 << 30

#: Memory for encoded segments in a worker; the vocabulary takes much of the rest.
CACHE_BYTES = 80_000_000


def uncrossed(text: str) -> list[str]:
    """Cut a text where no piece continues across the cut."""
    return _APART.split(text) if BLANK in text else segments(text)


def pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceMerger:
    """Encodes texts with the merge-type vocabulary of a serialized model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        if any(lib.is_unused(i) for i in range(size)):
            raise ValueError("vocabularies with unused pieces are not supported")
        if lib.normalize(PROBE) != BLANK + PROBE.replace(" ", BLANK):
            raise ValueError("only models that leave texts as they are and add a leading blank are supported")
        own = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in own}
        if any(re.search(f"[^{BLANK}]{BLANK}", p) or ("\n" in p and len(p) > 1) for p in self.ids):
            raise ValueError("pieces that continue across a blank are not supported")
        order = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in own}, reverse=True))}
        self.rank = {p: order[lib.get_score(i)] for p, i in self.ids.items() if len(p) > 1}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = lib.is_byte(self.byte_ids[0])
        self.cache = SegmentCache(self._segment, CACHE_BYTES)
        self.new: list[str] = []

    def merge(self, segment: str) -> list[str]:
        """The pieces of one segment, best-scored merges first, leftmost first among equals."""
        if len(segment) > SHORT:
            return self._merge_long(segment)
        symbols, rank = list(segment), self.rank
        agenda = [rank.get(pair, NONE) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NONE:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            agenda.pop(i)
            if i < len(agenda):
                agenda[i] = rank.get(symbols[i] + symbols[i + 1], NONE)
            if i:
                agenda[i - 1] = rank.get(symbols[i - 1] + symbols[i], NONE)
        return symbols

    def _merge_long(self, segment: str) -> list[str]:
        """The same with a heap, where scanning the agenda for its best pair would be quadratic."""
        symbols, n, rank = list(segment), len(segment), self.rank
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry packs rank, position and length; the smallest comes first.
        agenda = [(rank[p] * n + i) * (n + 1) + 2 for i, p in enumerate(map(add, symbols, symbols[1:])) if p in rank]
        heapify(agenda)
        while agenda:
            entry, length = divmod(heappop(agenda), n + 1)
            left = entry % n
            right = following[left]
            if right >= n or not symbols[left] or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has merged with another neighbour since
            symbols[left] += symbols[right]
            symbols[right] = ""
            after = following[left] = following[right]
            if after < n:
                preceding[after] = left
            for first, second in ((preceding[left], left), (left, after)):
                if first >= 0 and second < n:
                    pair = symbols[first] + symbols[second]
                    if pair in rank:
                        heappush(agenda, (rank[pair] * n + first) * (n + 1) + len(pair))
        return [s for s in symbols if s]

    def segment_ids(self, segment: str) -> list[int]:
        """Ids of one segment; characters without a piece become bytes, or one unknown id."""
        pieces = self.merge(segment)
        try:
            return [self.ids[p] for p in pieces]
        except KeyError:
            out: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.has_bytes:
                out.extend(self.byte_ids[b] for b in piece.encode("utf-8"))
            elif not out or out[-1] != self.library.unk_id():
                out.append(self.library.unk_id())
        return out

    def _segment(self, segment: str) -> bytes:
        self.new.append(segment)
        return pack(self.segment_ids(segment.replace(" ", BLANK)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, with begin and end ids."""
        begin, end = pack([self.library.bos_id()]), pack([self.library.eos_id()])
        ids = [begin + b"".join(map(self.cache.__getitem__, uncrossed(" " + t if t else ""))) + end for t in texts]
        self.check()
        return ids

    def check(self) -> None:
        """Compare the segments merged since the last check with the library's encoding of them."""
        new, self.new = self.new, []
        line_break = pack(self.segment_ids("\n"))
        merged = pack(self.segment_ids(BLANK)) + b"".join(line_break + self.cache[s] for s in new)
        if new and pack(self.library.encode("".join("\n" + s for s in new))) != merged:
            raise ValueError("merged pieces differ from the sentencepiece library's")


@lru_cache(maxsize=1)
def merger(model: bytes) -> PieceMerger:
    """One merger, with its cache, for all tasks of a Python worker."""
    return PieceMerger(model)


def encode_decode(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode column ``text`` and decode the ids again.

    Returns the columns in ``keep`` and ``ids`` (binary: little-endian unsigned
    32-bit integers, begin and end ids included), ``n_tokens`` and ``decoded``.
    A null text counts as empty; repeated rows stay repeated; other columns of
    ``docs`` are ignored, whatever their names. Rows are independent, so no
    data is shuffled.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = merger(model)
        for batch in slices(batches):
            ids = codec.encode([t or "" for t in batch.column("_text").to_pylist()])
            decoded = codec.library.decode([np.frombuffer(i, dtype="<u4").tolist() for i in ids])
            columns = [batch.column(c) for c in keep]
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(ids, pa.binary()), counts, pa.array(decoded, pa.string())],
                names=[*keep, "ids", "n_tokens", "decoded"],
            )

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = rows.select(*keep).schema.add("ids", "binary").add("n_tokens", "long").add("decoded", "string")
    return rows.mapInArrow(encode, schema)

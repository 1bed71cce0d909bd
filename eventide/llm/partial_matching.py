"""Text likelihood by prediction by partial matching (PPM).

A trie of byte contexts, up to ``ORDER`` bytes long, counts which byte follows
each. A byte is predicted from the longest context that has seen it; each
shorter context first pays the escape of the longer one, whose bytes are
excluded from it. Contexts run across blanks, so the first bytes of a word
depend on the word before it. They are scored once for each distinct joint (the
last bytes of a word and the first of the next), the later bytes once for each
distinct word; a text's code length is the sum over its words, joints and end.

One trie is trained per label (such as the language) of the training texts.
A text's probability is the mean over the tries, each with equal weight, so
the label of a scored text need not be known.

Texts are taken in chunks. A chunk keeps each distinct word and each distinct
run of bytes once; the counts of all chunks are summed by Spark, and every
chunk gets back the slice of words and trie nodes that it needs. Nothing that
grows with the corpus is broadcast or held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import slices, staged, words

#: Longest context in bytes, 5 at most: a joint then fits a 64-bit code.
ORDER = 4
#: First bytes of a word whose contexts reach into the word before.
SIDE = ORDER - 1
#: Words or joints whose byte runs are in memory at a time.
PART = 50_000
#: Tokens whose joints are numbered at a time, and byte runs that wait to be summed.
PENDING = 500_000
#: Taken off each byte's count in a context, to pay for the escape.
DISCOUNT = 0.5
#: The token that ends a text. No word contains it.
END = b"\n"


class _Numbers(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _runs(text: np.ndarray, depth: np.ndarray) -> list[np.ndarray]:
    """For each context length, codes of all bytes with that context; 0 where fewer than so many bytes precede (``depth``)."""
    code, codes = text.astype(np.uint64), []
    for k in range(ORDER + 1):
        if k:
            code[k:] |= text[:-k].astype(np.uint64) << np.uint64(8 * k)
        codes.append(np.where(depth >= k, code | np.uint64((k + 1) << 56), np.uint64(0)).astype(np.int64))
    return codes


class Runs(NamedTuple):
    """Byte runs of some words or joints."""

    #: Number of the word or joint that each byte belongs to.
    owner: np.ndarray
    #: For each context length, the code of every byte with its context.
    codes: list[np.ndarray]
    #: Bytes that are predicted here.
    counted: np.ndarray
    #: These and the bytes before them, whose runs are their contexts.
    needed: np.ndarray


def word_runs(vocabulary: list[bytes]) -> Runs:
    """Runs of the words' later bytes, and of the blank after each: their contexts lie inside the word."""
    text = np.frombuffer(b" " + b" ".join(vocabulary) + b" ", np.uint8)
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 1
    owner = np.append(0, np.repeat(np.arange(len(vocabulary)), lengths))
    depth = np.append(0, np.arange(1, len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths))
    return Runs(owner, _runs(text, depth), depth > SIDE, depth >= SIDE)


def sides(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``SIDE`` bytes of each word and its first, with the blank after a shorter one, as numbers."""
    lasts, firsts = np.empty(len(vocabulary), np.uint64), np.empty(len(vocabulary), np.uint64)
    for start in range(0, len(vocabulary), PART):
        part = vocabulary[start : start + PART]
        last = b"".join((b" " * SIDE + w)[-SIDE:].rjust(4, b"\0") for w in part)
        first = b"".join((w if w == END else w + b" ")[:SIDE].ljust(4, b"\0") for w in part)
        lasts[start : start + PART], firsts[start : start + PART] = np.frombuffer(last, ">u4"), np.frombuffer(first, ">u4")
    return lasts, firsts


def joints(tokens: np.ndarray, vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each token meets the one before it: a number per token, and the distinct joints.

    ``tokens`` are whole texts, each closed by its end, which also stands before the first word.
    """
    lasts, firsts = sides(vocabulary)
    numbers, before, found = np.empty(len(tokens), np.uint32), np.roll(tokens, 1), []
    parts = [slice(start, start + PENDING) for start in range(0, len(tokens), PENDING)]
    for part in parts:
        numbers[part], distinct = pd.factorize(lasts[before[part]] << np.uint64(32) | firsts[tokens[part]])
        found.append(distinct)
    # A joint has a number in each part; they become one.
    common, distinct = pd.factorize(np.concatenate(found))
    for part, own in zip(parts, np.split(common, np.cumsum([len(f) for f in found])[:-1]), strict=True):
        numbers[part] = own[numbers[part]]
    return numbers, distinct


def joint_runs(distinct: np.ndarray) -> Runs:
    """Runs of the first bytes of a word, whose contexts reach across the blank into the word before."""
    both = distinct.astype(">u8").view(np.uint8).reshape(-1, 8)
    text = np.insert(both, 4, ord(" "), axis=1)
    column = np.tile(np.arange(9), len(text))
    closed = np.isin(both[:, 4:], (ord(" "), ord(END)))
    counted = np.zeros(text.shape, bool)
    counted[:, 5 : 5 + SIDE] = (np.cumsum(closed, axis=1) - closed == 0)[:, :SIDE]
    counted = counted.ravel()
    return Runs(np.repeat(np.arange(len(text)), 9), _runs(text.ravel(), column - (4 - SIDE)), counted, counted | (column == 4))


def distinct_runs(parts: Iterator[tuple[Runs, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte runs, and how often each is predicted if its words or joints occur as often as given (items x labels)."""
    found, sums, pending = [], [], 0
    for runs, counts in parts:
        for code in runs.codes:
            used = runs.needed & (code != 0)
            totals = _totals(code[used], counts[runs.owner[used]] * runs.counted[used, None])
            found.append(totals[0])
            sums.append(totals[1])
            pending += len(totals[0])
        if pending > PENDING:
            totals = _totals(np.concatenate(found), np.concatenate(sums))
            found, sums, pending = [totals[0]], [totals[1]], 0
    return _totals(np.concatenate(found), np.concatenate(sums))


def in_parts(make: Callable[..., Runs], items: Sequence) -> Iterator[tuple[Runs, slice]]:
    """Runs of ``PART`` words or joints at a time."""
    for start in range(0, len(items), PART):
        part = slice(start, start + PART)
        yield make(items[part]), part


def _totals(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their rows in ``counts``."""
    numbers, distinct = pd.factorize(codes)
    sums = [np.bincount(numbers, column, len(distinct)) for column in counts.T]
    return distinct, np.stack(sums, axis=1).astype(np.int64)


def trie(runs: DataFrame) -> DataFrame:
    """Trie nodes from counted byte runs (``label``, ``run``, ``n``): ``label``, ``run``, ``log_p``, ``log_back``.

    A context that saw n bytes, d of them distinct, predicts a byte with count
    m by (m - DISCOUNT) / n and escapes by DISCOUNT x d / n. ``log_back`` is
    what a byte pays that the run, as a context, has not seen: the escape, over
    the share of the next shorter context that exclusion leaves.
    """
    nodes = runs.groupBy("label", "run").agg(F.sum("n").alias("n")).selectExpr(
        "label",
        "run",
        "n",
        # The length byte drops by one; the context loses the last byte, the suffix the first.
        "shiftleft(shiftright(run, 56) - 1, 56) | shiftright(run & (shiftleft(1L, 56) - 1), 8) AS context",
        "shiftleft(shiftright(run, 56) - 1, 56)"
        " | (run & (shiftleft(1L, cast(8 * (shiftright(run, 56) - 1) AS int)) - 1)) AS suffix",
    )
    # Update exclusion: a byte counts in a shorter context once per longer one that saw it.
    longer = nodes.groupBy("label", F.col("suffix").alias("run")).agg(F.count("*").alias("longer"))
    nodes = nodes.join(longer, ["label", "run"], "left").withColumn("n", F.coalesce("longer", "n"))
    context = Window.partitionBy("label", "context")  # at most 256 nodes, one per byte
    total = F.sum("n").over(context)
    escape = DISCOUNT * F.count("*").over(context) / total
    seen = nodes.select("label", "run", "context", "suffix", ((F.col("n") - DISCOUNT) / total).alias("p"), escape.alias("escape"))
    seen = staged(seen, "trie")
    shorter = seen.select("label", F.col("run").alias("suffix"), F.col("p").alias("p_below"))
    # Below the shortest context, all bytes are equal.
    excluded = F.sum(F.coalesce("p_below", F.lit(1 / 256)))
    back = seen.join(shorter, ["label", "suffix"], "left").groupBy("label", F.col("context").alias("run")).agg(
        F.log10(F.first("escape") / F.greatest(1 - excluded, F.lit(1e-12))).alias("log_back")
    )
    nodes = seen.select("label", "run", F.log10("p").cast("float").alias("log_p")).join(back, ["label", "run"], "full")
    return nodes.withColumn("log_back", F.col("log_back").cast("float"))


def item_scores(
    make: Callable[..., Runs], items: Sequence, nodes: pd.Index, log_p: np.ndarray, log_back: np.ndarray
) -> np.ndarray:
    """log10 probability that each trie gives to the predicted bytes of each word or joint.

    ``nodes`` holds the runs they touch; the matrices have a row per run, then
    one for runs that no trie has, and a column per trie. NaN marks a run that
    a trie lacks.
    """
    scores = np.zeros((len(items), log_p.shape[1]))
    for runs, part in in_parts(make, items):
        own, places = np.flatnonzero(runs.counted), []
        for code in runs.codes:
            used = runs.needed & (code != 0)
            place = np.full(len(code), -1)
            place[used] = nodes.get_indexer(code[used])
            places.append(place)
        # The context of a byte is the run that ended one byte earlier.
        contexts = [np.full(len(own), nodes.get_indexer([0])[0]), *(place[own - 1] for place in places[:-1])]
        for label in range(log_p.shape[1]):
            back = np.nan_to_num(log_back[:, label])
            score = np.full(len(own), -np.log10(256))
            for place, context in zip(places, contexts, strict=True):
                known = log_p[place[own], label]
                score = np.where(np.isnan(known), score + back[context], known)
            scores[part, label] = np.bincount(runs.owner[own], score, len(items[part]))
    return scores


CHUNKS = (
    "chunk long, doc_id long, held_out boolean, tokens binary, words array<binary>, "
    "label string, runs array<long>, counts array<long>"
)
_CHUNKS = pa.schema(
    [
        ("chunk", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("tokens", pa.binary()),
        ("words", pa.list_(pa.binary())),
        ("label", pa.string()), ("runs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ]
)


def _rows(**columns) -> pa.RecordBatch:
    """Rows of a chunk table with only these columns filled."""
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _CHUNKS]
    return pa.RecordBatch.from_arrays(arrays, schema=_CHUNKS)


def _counted(vocabulary: list[bytes], docs: list[tuple], labels: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each label's training texts have each word; the distinct joints, and the same of them."""
    tokens = np.concatenate([d[1] for d in docs])
    numbers, distinct = joints(tokens, vocabulary)
    label_of = np.repeat(np.array([-1 if d[2] else labels.index(d[3]) for d in docs], np.int32), [len(d[1]) for d in docs])
    counts, met = (np.zeros((len(items), max(1, len(labels))), np.int64) for items in (vocabulary, distinct))
    for i in range(len(labels)):
        counts[:, i] = np.bincount(tokens[label_of == i], minlength=len(vocabulary))
        met[:, i] = np.bincount(numbers[label_of == i], minlength=len(distinct))
    return counts, distinct, met


def _chunk(chunk: int, vocabulary: list[bytes], docs: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of one chunk: its documents as word numbers, its words, and its byte runs (all, then counted per label).

    Empties ``docs`` once they are passed on.
    """
    labels = sorted({label for _, _, held_out, label in docs if not held_out})
    counts, distinct, met = _counted(vocabulary, docs, labels)
    same = [chunk] * len(docs)
    yield _rows(chunk=same, doc_id=[d[0] for d in docs], held_out=[d[2] for d in docs], tokens=[d[1].tobytes() for d in docs])
    docs.clear()
    yield _rows(chunk=[chunk], words=[vocabulary], counts=[counts.sum(axis=1)])
    found = chain(
        ((r, counts[part]) for r, part in in_parts(word_runs, vocabulary)), ((r, met[part]) for r, part in in_parts(joint_runs, distinct))
    )
    runs, sums = distinct_runs(found)
    yield _rows(chunk=[chunk], runs=[np.append(runs, 0)])
    for i, label in enumerate(labels):
        used = sums[:, i] > 0
        yield _rows(chunk=[chunk], label=[label], runs=[runs[used]], counts=[sums[used, i]])


def _score_chunk(own: pa.Table, model: pa.Table, train_tokens: int, distinct_words: int) -> pa.Table:
    """Scores of a chunk's documents from its slice of word counts and trie nodes."""
    chunk_words = own.filter(own["words"].is_valid()).combine_chunks()
    vocabulary = chunk_words["words"][0].as_py()
    counts = chunk_words["counts"][0].values.to_numpy().copy()
    docs = own.filter(own["tokens"].is_valid())
    elsewhere = model.filter(model["number"].is_valid())
    counts[elsewhere["number"].to_numpy()] = elsewhere["n"].to_numpy()

    nodes = model.filter(model["run"].is_valid())
    place, runs = pd.factorize(nodes["run"].to_numpy())
    label, labels = pd.factorize(nodes["label"].to_numpy())
    shape = (len(runs) + 1, max(len(labels), 1))
    log_p, log_back = np.full(shape, np.nan, np.float32), np.full(shape, np.nan, np.float32)
    log_p[place, label], log_back[place, label] = nodes["log_p"].to_numpy(), nodes["log_back"].to_numpy()
    index = pd.Index(runs, dtype="int64")
    texts = [np.frombuffer(packed.as_buffer(), np.uint32) for packed in docs["tokens"]]
    numbers, distinct = joints(np.concatenate(texts), vocabulary)
    scores = item_scores(word_runs, vocabulary, index, log_p, log_back)
    joint_scores = item_scores(joint_runs, distinct, index, log_p, log_back)
    base = np.log10((counts + 1) / (train_tokens + distinct_words + 1))

    out, start = [], 0
    for tokens in texts:
        by_trie = scores[tokens].sum(axis=0) + joint_scores[numbers[start : start + len(tokens)]].sum(axis=0)
        start += len(tokens)
        best = by_trie.max()
        score = best + np.log10(np.mean(10.0 ** (by_trie - best)))
        out.append((len(tokens), int(np.count_nonzero(counts[tokens])), train_tokens, base[tokens].sum(), score))
    columns = [pa.array(c) for c in zip(*out, strict=True)]
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return pa.Table.from_arrays([docs["doc_id"], docs["held_out"], *columns], names=names)


def text_scores(docs: DataFrame, label: str = "lang", chunk_bytes: int = 1 << 25) -> DataFrame:
    """log10 probabilities of all texts under a model trained on those not ``held_out``.

    ``docs`` has ``doc_id``, ``text``, ``held_out`` and the column ``label``.
    A-Z are lower-cased, and a text is its words and one end. Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (single words with
    add-one smoothing) and ``score``. Null texts count as empty, null labels as
    one label; repeated rows are separate texts; without training texts all
    bytes are equally likely.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col("doc_id").cast("long"), lowered, "held_out", F.coalesce(F.col(label), F.lit("")))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, numbers, held, size = TaskContext.get().partitionId() << 32, _Numbers(), [], 0
        for batch in slices(batches, 200):
            for doc_id, text, held_out, of in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = np.fromiter(map(numbers.__getitem__, [*words(text), END]), np.uint32)
                held.append((doc_id, tokens, held_out, of))
                size += len(text)
                if size >= chunk_bytes:
                    vocabulary, numbers = list(numbers), _Numbers()
                    yield from _chunk(number, vocabulary, held)
                    number, held, size = number + 1, [], 0
        if held:
            vocabulary, numbers = list(numbers), _Numbers()
            yield from _chunk(number, vocabulary, held)

    table = staged(rows.mapInArrow(chunks, CHUNKS), "text-chunks", texts=True)
    vocabulary = table.where("words is not null").select("chunk", F.posexplode(F.arrays_zip("words", "counts")))
    vocabulary = vocabulary.select("chunk", F.col("pos").alias("number"), F.xxhash64("col.words").alias("word"), "col.counts")
    counts = vocabulary.groupBy("word").agg(F.sum("counts").alias("n"), F.count("*").alias("chunks"))
    counts = staged(counts.where("n > 0"), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()  # one row
    # A chunk knows the counts of words that no other chunk has.
    common = vocabulary.drop("counts").join(counts.where("chunks > 1"), "word").select("chunk", "number", "n")
    counted = table.where("label is not null").select("label", F.explode(F.arrays_zip("runs", "counts")).alias("r"))
    nodes = trie(counted.select("label", F.col("r.runs").alias("run"), F.col("r.counts").alias("n")))
    asked = table.where("runs is not null and label is null").select("chunk", F.explode("runs").alias("run"))
    model = common.unionByName(asked.join(nodes, "run"), allowMissingColumns=True)
    # Both sides come from one table; new names for one of them keep Spark from mixing them up.
    own = table.where("tokens is not null or words is not null").select(
        *(F.col(c).alias(c) for c in ("chunk", "doc_id", "held_out", "tokens", "words", "counts"))
    )
    tokens, distinct = total["tokens"], total["words"]
    return own.groupBy("chunk").cogroup(model.groupBy("chunk")).applyInArrow(
        lambda left, right: _score_chunk(left, right, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )

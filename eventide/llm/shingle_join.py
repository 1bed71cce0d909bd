"""Similarity join of documents on their word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
limit. Sets of similar size (a band) are cut into more parts than they may
differ in elements, so linked sets agree in at least one whole part: only sets
that share a part are compared. Within a part, sets are first linked to one
leader; those that end in different components meet in tiles, where bit counts
of hashed signatures bound the overlap from above before sorted arrays are
intersected exactly. A tile joins components as it finds links and returns only
those that joined two: fewer than it has sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import mixed, slices, sorted_groups, staged, word_hashes, words
from eventide.llm.components import components

_ODD = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F]


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` lower-cased words; a shorter text is one run."""
    found = words(text.translate(_LOWER) if text else None)
    if not found:
        return np.empty(0, np.uint64)
    hashes = word_hashes.of(found)
    width = min(n, len(found))
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        runs += hashes[i : len(found) - width + 1 + i] * np.uint64(_ODD[i % len(_ODD)] + 2 * (i // len(_ODD)))
    return np.unique(mixed(runs))


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def band_limits(percent: int, largest: int) -> list[int]:
    """Largest set size of each band; sets that can link lie in the same or the next band."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return limits


def part_keys(elements: np.ndarray, percent: int, limits: list[int]) -> np.ndarray:
    """Keys of a set's parts, for its own band and the next one.

    Empty parts would join sets that have nothing in common. They are needed
    only by a set with no more filled parts than linked sets may differ in:
    any other has a filled part that it shares with every set it links to.
    """
    keys = []
    own = int(np.searchsorted(limits, len(elements)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(elements * np.uint64(_ODD[1])))))
    for band in (own, own + 1):
        # Two linked sets of at most this size differ in no more elements than that.
        differ = 2 * limits[band] * (100 - percent) // (100 + percent)
        parts = differ + 1 + (differ + 4) // 5 if differ else 1
        edges = np.searchsorted(elements, (np.arange(parts, dtype=object) * (1 << 64) // parts).astype(np.uint64))
        ends = np.append(edges[1:], len(elements))
        salt = np.arange(parts, dtype=np.uint64) * np.uint64(_ODD[2]) + np.uint64(band * _ODD[3] % (1 << 64))
        found = mixed((sums[ends] - sums[edges]) ^ salt)
        filled = ends > edges
        keys.append(found[filled] if np.count_nonzero(filled) > differ else found)
    return np.concatenate(keys)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap per set with the bit of every element's hash; about four bits per element of the largest."""
    n_bits = 1 << max(6, (4 * max(map(len, sets))).bit_length())
    packed_bits = np.empty((len(sets), n_bits // 64), np.uint64)
    for row, elements in zip(packed_bits, sets, strict=True):
        bits = np.zeros(n_bits, np.uint8)
        bits[(elements >> np.uint64(24)) % np.uint64(n_bits)] = 1
        row[:] = np.packbits(bits).view(np.uint64)
    return packed_bits


def overlap_bound(size_a, size_b, sig_a: np.ndarray, sig_b: np.ndarray) -> np.ndarray:
    """No fewer than the elements two sets share: each bit that only one set has stands for an element it doesn't share."""
    only_a = np.bitwise_count(sig_a & ~sig_b).sum(axis=-1, dtype=np.int64)
    only_b = np.bitwise_count(sig_b & ~sig_a).sum(axis=-1, dtype=np.int64)
    return np.minimum(size_a - only_a, size_b - only_b)


def links(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def linked_documents(
    docs: DataFrame, shingle: int = 3, percent: int = 90, tile: int = 1000, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    A-Z are lower-cased; two texts link when 100 x shared >= ``percent`` x
    union of their shingles. ``component_id`` is the smallest id reachable by
    links, the document's own included. A null or wordless text has no
    shingles and links with nothing; null ids are allowed and rank last;
    repeated rows link with each other. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = staged(rows.mapInArrow(_described(shingle), _DESCRIBED), "shingles", texts=True)

    parts = found.where("elements is not null").select("node", "elements").mapInArrow(_keys(percent), "key long, node long")
    ordered = parts.repartition("key").sortWithinPartitions("key", "node")
    shared = staged(ordered.mapInArrow(_shared_parts, "key long, node long, leader long"), "shared-parts")
    # Equal sets are one node; one of its tasks holds its elements.
    holders = shared.select("node").distinct().join(found.where("elements is not null").select("node", "holder"), "node")
    holders = staged(holders.groupBy("node").agg(F.min("holder").alias("holder")), "holders")
    # Nothing bounds the number of these nodes, so neither side is broadcast; later steps only move what is left here.
    held = found.where("elements is not null").select("node", "holder", "elements")
    sets = staged(held.join(holders.hint("merge"), ["node", "holder"]).drop("holder"), "sets")

    # Link every set to the leader it shares most parts with.
    votes = shared.where("node != leader").groupBy("node", "leader").count()
    pairs = votes.groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    edges = staged(_linked_to_leaders(staged(pairs, "leaders"), sets, tile, percent), "verified")
    label = components(edges)

    # Sets that share a part but lie in different components still have to be compared.
    labelled = shared.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = staged(labelled.join(split.select("key"), "key").select("node", "leader", "component").distinct(), "unsettled")
    # Bitmaps tell which of them may link; only what those connect is compared exactly.
    members = unsettled.withColumnRenamed("leader", "cluster")
    possible = staged(_in_tiles(members, sets.mapInArrow(_signed, "node long, content binary"), tile, _possible_links(percent)), "possible")
    if not possible.isEmpty():
        cluster = components(possible).withColumnRenamed("component", "cluster")
        members = unsettled.select("node", "component").distinct().join(cluster, "node")
        content = sets.withColumnRenamed("elements", "content")
        more = staged(_in_tiles(members, content, tile, _exact_links(percent)), "more-links")
        label = components(edges.unionByName(more))

    members = found.select("doc_id", "n_shingles", "node").join(label, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    smallest = members.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def node_of(elements: np.ndarray) -> int | None:
    """64-bit identity of a set."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63) if len(elements) else None


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From keys and nodes in order: the keys that several nodes have, each with its nodes and the first of them.

    A key's first node is passed on once a second one shows up.
    """
    last_key = last_node = leader = waits = None
    for batch in batches:
        keys, nodes = batch["key"].to_numpy(), batch["node"].to_numpy()
        if last_key is not None:
            keys, nodes = np.append(last_key, keys), np.append(last_node, nodes)
        new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))[: len(keys)]
        keys, nodes = keys[new], nodes[new]
        if len(keys) <= (last_key is not None):
            continue
        first = np.append(last_key is None or waits, keys[1:] != keys[:-1])
        place = np.maximum.accumulate(np.where(first, np.arange(len(keys)), -1))
        leaders = np.where(place < 0, 0 if leader is None else leader, nodes[place])
        keep = ~first | np.append(~first[1:], False)
        if last_key is not None and not waits:
            keep[0] = False
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (keys, nodes, leaders)], names=["key", "node", "leader"])
        last_key, last_node, leader, waits = keys[-1], nodes[-1], leaders[-1], bool(first[-1])


_DESCRIBED = "doc_id long, n_shingles long, node long, holder int, elements binary"


def packed(elements: np.ndarray) -> bytes:
    """The upper five bytes of each element, enough to compare two sets."""
    return elements.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    elements = np.zeros((len(data) // 5, 8), np.uint8)
    elements[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return elements.view(">u8").ravel().astype(np.uint64)


def _described(shingle: int):
    """Per document its set's size and identity; of equal sets in a task, the first has the elements."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), set()
        for batch in slices(batches, 500):
            sizes, nodes, elements = [], [], []
            for value in batch["text"].to_pylist():
                found = shingle_set(value, shingle)
                node = node_of(found)
                sizes.append(len(found))
                nodes.append(node)
                elements.append(None if node is None or node in seen else packed(found))
                seen.add(node)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            columns += [pa.array([task] * len(sizes), pa.int32()), pa.array(elements, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "holder", "elements"])

    return describe


def _keys(percent: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = band_limits(percent, 1 << 20)
        for batch in slices(batches, 500):
            found = []
            for data in batch["elements"].to_pylist():
                elements = unpacked(data)
                while len(elements) >= limits[-2]:
                    limits = band_limits(percent, 4 * len(elements))
                found.append(part_keys(elements, percent, limits).view(np.int64))
            nodes = np.repeat(batch["node"].to_numpy(), [len(k) for k in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(nodes)], names=["key", "node"])

    return keys


def _linked_to_leaders(pairs: DataFrame, sets: DataFrame, tile: int, percent: int) -> DataFrame:
    """The pairs (node, leader) that link, as edges (a, b), by exact intersection.

    A leader's set travels to each piece of its followers, ahead of them.
    """
    pieces = pairs.groupBy("leader").agg(F.ceil(F.count("*") / (10 * tile)).cast("int").alias("pieces"))
    followers = pairs.join(pieces, "leader").select("leader", F.pmod(F.xxhash64("node"), "pieces").cast("int").alias("piece"), "node")
    leaders = pieces.select("leader", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.col("leader").alias("node"))
    order = ["leader", "piece"]
    together = followers.unionByName(leaders).join(sets, "node").repartition(*order)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, first = None, np.empty(0, np.uint64)
        for batch in slices(batches, 500):
            found = []
            for node, of, data in zip(*(batch[c].to_pylist() for c in ("node", "leader", "elements")), strict=True):
                if node == of:
                    leader, first = node, unpacked(data)
                elif of == leader and links(unpacked(data), first, percent):
                    found.append((node, of))
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return together.sortWithinPartitions(*order, F.col("node") != F.col("leader")).mapInArrow(check, "a long, b long")


def _in_tiles(members: DataFrame, content: DataFrame, tile: int, links_of: Callable) -> DataFrame:
    """Links (a, b) that ``links_of`` finds between components in each cluster of ``members`` (cluster, node, component).

    ``content`` holds what it compares. Two sets of a cluster's largest
    component need no comparison, so only blocks of the others meet pieces of
    the whole cluster.
    """
    sizes = members.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil(F.sum("count") / tile).cast("int").alias("pieces"),
        F.ceil((F.sum("count") - F.max("count")) / tile).cast("int").alias("blocks"),
    )
    members = members.join(largest.where("blocks > 0"), "cluster")

    def all_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    columns = members.select("cluster", all_of("blocks").alias("block"), one_of("pieces").alias("piece"), "node", "component", F.lit(False).alias("minor"))
    minor = members.where("component != largest").select(
        "cluster", one_of("blocks").alias("block"), all_of("pieces").alias("piece"), "node", "component", F.lit(True).alias("minor")
    )
    key = ["cluster", "block", "piece"]
    tiles = columns.unionByName(minor).groupBy(*key, "node", "component").agg(F.max("minor").alias("minor"), F.min("minor").alias("only_minor"))
    tiles = tiles.join(content, "node").repartition(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, key):
            node, component = (group[c].to_numpy().copy() for c in ("node", "component"))
            rows, others = np.flatnonzero(group["minor"].to_numpy()), np.flatnonzero(~group["only_minor"].to_numpy())
            found = links_of(group["content"].to_pylist(), component, rows, others)
            if found:
                a, b = node[np.array(found).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return tiles.mapInArrow(compare, "a long, b long")


def _exact_links(percent: int) -> Callable:
    return lambda content, component, rows, columns: tile_links([unpacked(e) for e in content], component, rows, columns, percent)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size and bitmap."""
    for batch in slices(batches, 500):
        found = []
        for data in batch["elements"].to_pylist():
            elements = unpacked(data)
            found.append(np.append(np.uint64(len(elements)), signatures([elements])[0]).tobytes())
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.binary())], names=["node", "content"])


def _possible_links(percent: int) -> Callable:
    """As :func:`tile_links`, for pairs whose bitmaps allow a link, joined among themselves."""

    def possible(content: list[bytes], component: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
        signed = [np.frombuffer(c, np.uint64) for c in content]
        size = np.array([s[0] for s in signed]).astype(np.int64)
        # Halves of a longer bitmap are laid over each other until all are as short as the shortest.
        width = min(map(len, signed)) - 1
        bits = np.array([np.bitwise_or.reduce(s[1:].reshape(-1, width), axis=0) for s in signed])
        found, joined = [], np.arange(len(size))
        for i in rows:
            others = columns[(component[columns] != component[i]) & (joined[columns] != joined[i])]
            bound = overlap_bound(size[i], size[others], bits[i], bits[others])
            for j in others[(100 + percent) * bound >= percent * (size[i] + size[others])]:
                if joined[j] != joined[i]:
                    found.append((i, j))
                    joined[joined == joined[j]] = joined[i]
        return found

    return possible


def tile_links(
    sets: list[np.ndarray], component: np.ndarray, rows: np.ndarray, columns: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Pairs of a row's and a column's set that link and were not connected; ``component`` is updated."""
    if (component == component[0]).all():
        return []
    found, size = [], np.array([len(s) for s in sets])
    bits = signatures(sets)
    # Elements are numbered, so that a set can be marked in an array and looked up for many others at once.
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(size)
    marks = np.zeros(len(ids), np.int64)
    for i in rows:
        others = columns[component[columns] != component[i]]
        bound = overlap_bound(size[i], size[others], bits[i], bits[others])
        others = others[(100 + percent) * bound >= percent * (size[i] + size[others])]
        if not len(others):
            continue
        marks[ids[ends[i] - size[i] : ends[i]]] = 1
        for j in others:
            if component[j] != component[i]:
                shared = marks[ids[ends[j] - size[j] : ends[j]]].sum()
                if (100 + percent) * shared >= percent * (size[i] + size[j]):
                    found.append((i, j))
                    component[component == component[j]] = component[i]
        marks[ids[ends[i] - size[i] : ends[i]]] = 0
    return found

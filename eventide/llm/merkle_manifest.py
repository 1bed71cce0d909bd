"""A Merkle manifest of a corpus: one root digest, and a proof per document.

Documents are the leaves of one binary tree per language, and the languages'
roots those of a last one. Only every ``LEVELS``-th level of a tree is
written. Between two written levels lie subtrees of up to ``2**LEVELS`` nodes;
proofs are made from the top down, and each subtree's missing nodes are hashed
again from its written ones, read off as siblings, and forgotten.

A node is the SHA-256, in hex, of its children's digests as text; the last one
of a level may have a single child.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import staged

#: Tree levels from one written level to the next.
LEVELS = 10
#: The columns that make up a document's digest.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree string, index long, size long, node string"


def parent(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def climb(nodes: list[str], levels: int) -> list[list[str]]:
    """All levels of a subtree from ``nodes`` up, ``levels`` above them."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([parent(below[i : i + 2]) for i in range(0, len(below), 2)])
    return found


def siblings(levels: list[list[str]], index: int) -> str:
    """A node's way up through ``levels``, see :func:`fold`."""
    steps = []
    for level in levels[:-1]:
        other = index ^ 1
        steps.append(("<" if other < index else ">") + level[other] if other < len(level) else ".")
        index >>= 1
    return "".join(steps)


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and its path lead to.

    A path has a step per level: ``<`` or ``>`` and the digest of the sibling
    on that side, or ``.`` for a node that is alone.
    """
    at = 0
    while at < len(path):
        side, other = path[at], path[at + 1 : at + 65]
        at += 1 if side == "." else 65
        leaf = parent([leaf] if side == "." else [other, leaf] if side == "<" else [leaf, other])
    return leaf


def leaf_digest() -> Column:
    """Digest of a document: each column as its length in bytes and its value, ``-`` for null."""
    parts = []
    for name in COLUMNS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(nodes: DataFrame, order: list) -> DataFrame:
    """``nodes`` with their ``index`` in their tree, by ``order``, and the tree's ``size``.

    Rows are sorted in ranges, and a range's rows of one tree are counted on
    from those of the ranges before it: a tree of any size spreads over tasks.
    """
    order = ["tree", *order]
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    # The place is the number of the range and that of the row in it.
    placed = staged(placed.withColumn("_place", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("_place", 33)
    pieces = placed.groupBy("tree", part.alias("_part")).agg(F.min("_place").alias("_from"), F.count("*").alias("_n"))
    by_tree = Window.partitionBy("tree")
    before = by_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "tree", "_part", "_from", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(by_tree).alias("size")
    )
    index = F.col("_place") - F.col("_from") + F.col("_before")
    joined = placed.withColumn("_part", part).join(pieces, ["tree", "_part"])
    return joined.withColumn("index", index).drop("_part", "_place", "_from", "_before")


def _height(size: int) -> int:
    """Levels from ``size`` nodes up to the next written level, or to the root if that comes first."""
    return min(LEVELS, (size - 1).bit_length())


def _subtree_root(subtree: pa.Table) -> pa.Table:
    rows = subtree.sort_by("index")
    tree, index, size = (rows[name][0].as_py() for name in ("tree", "index", "size"))
    top = climb(rows["node"].to_pylist(), _height(size))[-1][0]
    above = {"tree": tree, "index": index >> LEVELS, "size": (size - 1 >> LEVELS) + 1, "node": top}
    return pa.Table.from_pylist([above])


def _subtree() -> Column:
    return F.shiftright("index", LEVELS).alias("subtree")


def written_levels(nodes: DataFrame) -> list[DataFrame]:
    """The written levels of all trees, from ``nodes`` up to one root per tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = [nodes]
    while largest > 1:
        below = levels[-1].select("tree", "index", "size", "node")
        levels.append(staged(below.groupBy("tree", _subtree()).applyInArrow(_subtree_root, _NODE), "tree-level"))
        largest = (largest - 1 >> LEVELS) + 1
    return levels


def _descend(columns: list[str]):
    """Give the nodes of a subtree their paths: their siblings in it, then the path of its root."""

    def descend(subtree: pa.Table, above: pa.Table) -> pa.Table:
        rows, rest = subtree.select(columns).sort_by("index"), above["path"][0].as_py()
        inner = climb(rows["node"].to_pylist(), _height(rows["size"][0].as_py()))
        return rows.append_column("path", pa.array([siblings(inner, i) + rest for i in range(len(rows))], pa.string()))

    return descend


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with each node's ``path``; ``roots`` holds that of each tree's root."""

    paths = levels[-1].join(roots, "tree")
    for number in range(len(levels) - 2, -1, -1):
        level = levels[number]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema) + ", path string"
        above = paths.select("tree", F.col("index").alias("subtree"), "path").groupBy("tree", "subtree")
        below = level.withColumn("subtree", _subtree()).groupBy("tree", "subtree")
        paths = below.cogroup(above).applyInArrow(_descend(level.columns), schema)
    return paths


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` for every document; :func:`fold` leads from leaf and path to root.

    Leaves of a language ascend by ``doc_id`` (null first; equal ids by
    digest), and languages by their name (null first). Repeated rows are
    leaves of their own; other columns of ``docs`` play no part.
    """
    # Names sort behind the mark of a missing one.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree")
    leaves = staged(docs.select("doc_id", tree, leaf_digest().alias("node")), "leaves")
    levels = written_levels(staged(_numbered(leaves, ["doc_id", "node"]), "numbered-leaves"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    top = written_levels(staged(_numbered(subroots, ["name"]), "languages"))
    ways = _paths(top, top[-1].select("tree", F.lit("").alias("path")))
    above = staged(ways.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "path"), "subroots")
    root = top[-1].select("node").first()
    found = _paths(levels, above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    return found.select("doc_id", F.col("node").alias("leaf"), "subroot", F.lit(root and root["node"]).alias("root"), "path")


@F.arrow_udf(T.StringType())
def _folded(leaf: pa.Array, path: pa.Array) -> pa.Array:
    pairs = zip(leaf.to_pylist(), path.to_pylist(), strict=True)
    return pa.array([None if leaf is None else fold(leaf, path) for leaf, path in pairs], pa.string())


def verify(recorded: DataFrame, docs: DataFrame) -> DataFrame:
    """``recorded``, a manifest, with ``folded_root`` and ``verified``: whether ``docs`` still has each document as it was.

    Documents are found by id. One that is missing has no folded root and is
    not verified; of several with one id, that with the smallest digest counts.
    """
    now = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.min(leaf_digest()).alias("_now"))
    joined = recorded.join(now, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    folded = joined.withColumn("folded_root", _folded("_now", "path")).drop("_id", "_now")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))

"""The Merkle manifest against trees built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, path string, root string, node string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def expected_root(rows: list[tuple]) -> str:
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    return root_of([root_of([node for _, node in sorted(trees[name])]) for name in names])


def documents(n: int) -> list[tuple]:
    langs = ["en", "en", "en", "", None, "日", "de"]
    rows = [(i * 3, f"s{i % 4}", langs[i % 7], i, f"text {i}", "p", "r", "n") for i in range(n)]
    return [*rows, rows[1], (None, None, None, None, None, "p", "r", "n"), (6, None, "en", 5, "same id", "p", "r", "n"), (4, "s", "zz", 1, "x" * 200_000, "p", "r", "n")]


def test_roots_paths_and_changed_documents(spark):
    rows = documents(6000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    manifest = M.manifest(docs)
    found = manifest.collect()
    assert len(found) == len(rows)
    assert {r.root for r in found} == {expected_root(rows)}
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    assert all(M.fold(r.leaf, r.path) == r.root for r in found)

    changed = docs.where("doc_id is null or doc_id != 9").withColumn("text", F.when(F.col("doc_id") == 12, "new").otherwise(F.col("text")))
    broken = {r.doc_id: r.folded_root for r in M.verify(manifest, changed).where("not verified").collect()}
    # Of the two documents numbered 6, only one is found again.
    assert broken.keys() == {6, 9, 12} and broken[9] is None and broken[12]


def test_small_manifests(spark):
    for n in (0, 1, 2, 3):
        rows = [(i, "s", "en", 1, "t", "p", "r", "n") for i in range(n)]
        found = M.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [M.fold(r.leaf, r.path) for r in found] == [expected_root(rows)] * n if n else not found

"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``edges`` (a, b: long).

    Each round links all larger neighbours of a node to its smallest one, then
    does the same from the other side, which halves distances; it ends when
    every node hangs on its component's smallest. Each round's edges are
    written to shared storage. A node with many links only takes part in
    combinable minima and joins, so no task gathers its neighbours.
    """
    state, before = staged(_down(edges), "links"), None
    while True:
        large = _down(_to_smallest(state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b"))), True))
        state = staged(_down(_to_smallest(large, False)), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()  # one row
        if now == before:
            break
        before = now
    members = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or all and itself) to its smallest neighbour."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = edges.join(smallest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select("a", F.col("m").alias("b"))
    )

"""Starting, sizing and finishing streaming queries.

Finite runs use ``trigger(availableNow=True)``: the query reads everything
present at start, in as many micro-batches as its sources' rate limits
dictate, runs a closing batch if the watermark moved, and stops by itself.
"""

from __future__ import annotations

import collections
import contextlib
import math
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sources import files

#: Stored input bytes per state partition: about a million rows at four bytes each.
BYTES_PER_STATE_PARTITION = 4 * 1024 * 1024


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Set SQL confs for the block (e.g. while a query starts) and restore them.

    A streaming query copies the session's settings when it starts, and a
    stateful query records its shuffle partitions in its checkpoint, so the
    previous values can be restored right after ``start``.
    """
    keys = {k.replace("__", "."): str(v) for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def state_partitions(bytes_held: float) -> int:
    """State partitions for a stateful stream, by the stored size of the input whose keys it holds.

    An append-mode count holds the rows of all windows that the watermark
    leaves open, a complete-mode count those of the whole input. Every
    partition loads and commits a state version per micro-batch, so small
    streams want few, but their number grows with the keys held.
    """
    return max(1, math.ceil(bytes_held / BYTES_PER_STATE_PARTITION))


#: Event time between two arrival ticks.
TICK_SECONDS = 5


def open_state_partitions(input_bytes: float, n_ticks: int, ticks_per_batch: int, open_seconds: float) -> int:
    """State partitions for an append-mode count over ``n_ticks`` ticks that store ``input_bytes``.

    It holds one micro-batch and the windows that the watermark leaves open,
    ``open_seconds`` of events, however long the history is.
    """
    held = ticks_per_batch + open_seconds / TICK_SECONDS
    return state_partitions(input_bytes * min(1, held / max(1, n_ticks)))


#: Cheaper checkpoints on local disks and mounted shares, where Spark's default starts processes for every file it writes. Hadoop's
#: local file system keeps checksums of its own.
LOCAL_CHECKPOINTS = {
    "spark__sql__streaming__checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark__sql__streaming__checkpoint__fileChecksum__enabled": "false",
}


#: State versions that executors keep in memory: the next micro-batch needs only the last.
STATE_IN_MEMORY = {"spark__sql__streaming__maxBatchesToRetainInMemory": "1"}


def start_with_partitions(writer: DataStreamWriter, spark: SparkSession, n_partitions: int, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with ``n_partitions`` shuffle/state partitions."""
    checkpoints = LOCAL_CHECKPOINTS if files.on_local_disk(spark, files.work_root(spark)) else {}
    with session_conf(spark, spark__sql__shuffle__partitions=str(n_partitions), **STATE_IN_MEMORY, **checkpoints):
        return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float = 7200) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; stop it and fail on timeout or error."""
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def run_all(
    starts: list[Callable[[], StreamingQuery]],
    at_once: int,
    stop_after: int | None = None,
    timeout_s: float = 4 * 3600,
    poll_s: float = 0.05,
) -> None:
    """Run many ``availableNow`` queries to their end, ``at_once`` at a time.

    Each of ``starts`` starts its query. With ``stop_after``, a query is
    stopped once that many of its micro-batches are done, and started again to
    go on from its checkpoint.
    """
    waiting = collections.deque((start, stop_after) for start in starts)
    running = []
    deadline = time.monotonic() + timeout_s
    try:
        while waiting or running:
            while waiting and len(running) < at_once:
                start, stop = waiting.popleft()
                running.append((start, stop, start()))
            for entry in list(running):
                start, stop, query = entry
                if query.isActive and stop is None:
                    continue
                progress = query.lastProgress
                if query.isActive and (progress is None or progress["batchId"] + 1 < stop):
                    continue
                query.stop()
                run_to_end(query)
                running.remove(entry)
                if stop is not None:
                    waiting.appendleft((start, None))
            if time.monotonic() > deadline:
                raise TimeoutError(f"{len(waiting) + len(running)} streaming queries did not finish in {timeout_s}s")
            time.sleep(poll_s)
    finally:
        for *_, query in running:
            query.stop()


def drain(query: StreamingQuery, timeout_s: float = 7200) -> StreamingQuery:
    """Process everything available now, then stop a query on any trigger."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query

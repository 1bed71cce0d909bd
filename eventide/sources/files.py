"""File-system helpers over Hadoop's FileSystem API.

Paths may be local, HDFS or any other Hadoop file system the cluster knows;
the calls go through the session's Hadoop configuration.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is reached as a local folder, be it a disk or a mounted share."""
    fs, _ = _fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def set_modification_times(
    spark: SparkSession, paths: list[str], start_ms: int, step_ms: int = 1000, threads: int = 32
) -> None:
    """Give ``paths`` strictly rising modification times, in list order.

    File stream sources hand out files oldest first; this fixes the order in
    which a replay reads its staged ticks. The calls are metadata operations
    on the file system's name node, issued from a pool of threads. The file
    system must support setting times (HDFS and local disks do; object
    stores generally do not).
    """
    if not paths:
        return
    from concurrent.futures import ThreadPoolExecutor

    fs, _ = _fs_and_path(spark, paths[0])
    jvm = spark.sparkContext._jvm

    def touch(item):
        i, p = item
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(p), start_ms + i * step_ms, -1)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(touch, enumerate(paths)))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``. When it is unset and Spark
    runs in local mode, a fresh folder under its warehouse is registered as the
    checkpoint directory; on a cluster an unset directory is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    root = work_root(spark).rstrip("/")
    path = f"{root}/eventide/{label}-{uuid.uuid4().hex[:12]}"
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
    return path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a summary once and read it back.

    Later stages reread its files, and Spark knows their size, so it
    broadcasts the summary in joins only while it is small.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under ``path`` (0 if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())

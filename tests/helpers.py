"""Small helpers for building test inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from eventide.sources.tables import DECLARED_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC datetime from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write small tables into a fresh folder as ``<name>.parquet`` folders; return the folder."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, DECLARED_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def subset_folder(spark: SparkSession, src: str, where: str, names) -> str:
    """Copy the rows of ``names`` matching ``where`` into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in names:
        spark.read.schema(DECLARED_SCHEMAS[name]).parquet(os.path.join(src, f"{name}.parquet")).where(where).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder

"""The demo's tables: declared schemas and readers.

Tables live in one folder, one Parquet dataset per table named
``<table>.parquet`` (a single file or a folder of part files). Readers take
the folder as an argument and always apply the declared schema, so a column
that drifted in type fails loudly instead of being inferred differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.sources import files

#: The base table the producer grows from itself.
INPUT_TABLE = "input_table"
#: The four event feeds, on-time and late, per event type.
LOGIN_EVENTS = "login_events"
ERROR_EVENTS = "error_events"
LATE_LOGIN_EVENTS = "late_login_events"
LATE_ERROR_EVENTS = "late_error_events"
#: Raw streaming progress events, one JSON object per line.
PROGRESS_LOG = "progress_log"

EVENT_FEEDS = (LOGIN_EVENTS, ERROR_EVENTS, LATE_LOGIN_EVENTS, LATE_ERROR_EVENTS)
DEMO_TABLES = (INPUT_TABLE,) + EVENT_FEEDS

#: Canonical event type of each feed.
FEED_EVENT_TYPE = {
    LOGIN_EVENTS: "login",
    LATE_LOGIN_EVENTS: "login",
    ERROR_EVENTS: "error",
    LATE_ERROR_EVENTS: "error",
}

INPUT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
)

PROGRESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

#: The shared replay input: generic click-stream events.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)

DECLARED_SCHEMAS = {
    INPUT_TABLE: INPUT_SCHEMA,
    PROGRESS_LOG: PROGRESS_LOG_SCHEMA,
    "events": EVENTS_SCHEMA,
    **{name: EVENT_SCHEMA for name in EVENT_FEEDS},
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema (if it has one)."""
    reader = spark.read
    schema = DECLARED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: its existing rows, then every later file.

    A stream source must be a folder. A table stored as a folder of part
    files is streamed directly; a table stored as one file is streamed from
    its parent folder with a glob that matches only that file.
    """
    schema = schema or DECLARED_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_feeds(spark: SparkSession, folder: str, names=EVENT_FEEDS) -> DataFrame:
    """All rows of several event feeds in one DataFrame, tagged with ``table_name``.

    Repeats are kept (``UNION ALL``); each table is read with the event schema.
    """
    from pyspark.sql import functions as F

    out = None
    for name in names:
        df = read_table(spark, folder, name).withColumn("table_name", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out

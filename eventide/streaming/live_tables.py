"""Catalog tables that grow while streams read them.

A live table is partitioned by the number of the append that wrote a row.
Spark moves the finished folder of a new partition into the table with a
single rename, so that a running stream sees an append whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.tables import EVENT_SCHEMA
from eventide.streaming.runner import session_conf

APPEND_COL = "append_no"


def create_live_table(spark: SparkSession, table: str, schema: T.StructType = EVENT_SCHEMA, source: str = "parquet") -> None:
    """Create an empty table with the columns of ``schema`` and :data:`APPEND_COL`; fails if it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, {APPEND_COL} int) USING {source} PARTITIONED BY ({APPEND_COL})")


def append_at_once(spark: SparkSession, rows: DataFrame, table: str, number: int) -> None:
    """Add ``rows`` to a live table as its append ``number``; repeating an append replaces it."""
    numbered = rows.withColumn(APPEND_COL, F.lit(number))
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        numbered.write.mode("overwrite").insertInto(table)


def append_and_settle(
    spark: SparkSession, rows: DataFrame, table: str, number: int, queries: list[StreamingQuery]
) -> None:
    """Append, then wait until the watermark that the rows cause is in force in ``queries``.

    A watermark moves one micro-batch after the rows that raise it, in a
    micro-batch without input if need be. A query counts as caught up only
    once no such micro-batch is due, so rows appended next are judged by it.
    """
    append_at_once(spark, rows, table, number)
    for query in queries:
        query.processAllAvailable()

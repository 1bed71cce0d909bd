"""From raw documents to encoded training text, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes every stage's result and reads it back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import curriculum, host_rules, repeated_passages, sentencepiece_codec, shingle_join
from eventide.llm.common import staged
from eventide.llm.queries import SOURCE_SLOPES, SOURCE_WEIGHTS


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_id``: the document's id or, for one without, a large number made from its text.

    So documents without an id are told apart, and rank behind all others.
    """
    made = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    return docs.withColumn("_row_id", F.coalesce(F.col("doc_id").cast("long"), made))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose source does; null and empty texts fail them."""
    # The documents travel whole, so that their columns can't clash with the rules'.
    apart = docs.select(F.struct("*").alias("document"), F.col("source").alias("host"), "text")
    measured = staged(host_rules.with_rules(apart).drop("text"), "measured")
    return host_rules.judge(measured, "host").where("kept").select("document.*")


def unique(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Two documents link when they share 80% of their five-word shingles, so that
    a few changed words or an added paragraph don't hide a copy. Rows that
    repeat a document go too; null and empty texts link with nothing.
    """
    named = with_row_id(docs)
    groups = shingle_join.linked_documents(named, shingle=5, percent=80, doc_id="_row_id")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row_id")).distinct()
    return named.join(first, "_row_id", "left_semi").dropDuplicates(["_row_id", "text"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove 50-word passages that earlier documents have; a document with nothing left goes.

    Other texts stay as they are, null and empty ones included. A column
    ``n_chars`` follows the new text.
    """
    reduced = repeated_passages.with_removals(with_row_id(docs), doc_id="_row_id")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    left = reduced.where(~changed | (F.col("kept_text") != "")).withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents so that sources meet their weights along the run."""
    return curriculum.in_training_order(docs, SOURCE_WEIGHTS, SOURCE_SLOPES)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in training order, with its ``position``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    keep = ("doc_id", "lang", "source", "position")
    # Files are read again by size, not in the order they were written in.
    ordered = docs.repartitionByRange("position").sortWithinPartitions("position", "doc_id")
    return sentencepiece_codec.encode_decode(ordered, model, keep=keep).select(*keep, "ids", "n_tokens")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", unique),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; the result is in training order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs.orderBy("position", "doc_id")

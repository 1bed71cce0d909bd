"""The corpus operators applied to the tables of a folder.

Each query takes ``(spark, folder)``, where ``folder`` holds ``documents`` and
``pages`` as ``<name>.parquet``, and returns a row per document or page.
Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    curriculum,
    host_rules,
    line_dedup,
    partial_matching,
    repeated_passages,
    sentencepiece_codec,
    shingle_join,
    token_records,
    vector_codes,
    warc_archive,
    winnowing,
)
from eventide.llm.common import staged, word_count

#: Mixing weights of the sources in name order, and how each weight moves over the run.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SOURCE_SLOPES = [-0.5, 0.5, 0.0]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal payloads once, and report each record as read back."""
    files = warc_archive.write_archives(_read(spark, folder, "pages"))
    return warc_archive.read_archives(files, payloads=False)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them."""
    return winnowing.edit_sensitivity(_read(spark, folder, "documents"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule values of every document, and whether it and its source pass."""
    measured = host_rules.with_rules(_read(spark, folder, "documents"))
    narrow = staged(measured.select("doc_id", "source", *host_rules.RULE_COLUMNS, "base_failed"), "rules")
    judged = host_rules.judge(narrow, "source")
    return judged.select("doc_id", *host_rules.RULE_COLUMNS, "base_failed", "kept", "host_failure_rate")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and report each document as read back."""
    files = token_records.write_records(
        _read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2
    )
    records = token_records.read_records(files)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when; in training order."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    planned = curriculum.mix(staged(docs, "sizes"), SOURCE_WEIGHTS, SOURCE_SLOPES)
    return curriculum.by_first_position(planned.select("doc_id", "size", "source_size", "target", "taken", "positions"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into word pieces and decode it again."""
    coded = sentencepiece_codec.encode_decode(_read(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return shingle_join.linked_documents(_read(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 50-word passages of earlier documents."""
    reduced = repeated_passages.with_removals(_read(spark, folder, "documents").select("doc_id", "text"))
    return reduced.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model trained on six in seven of them."""
    docs = _read(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return partial_matching.text_scores(docs.withColumn("held_out", fold == 2))


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that at least three documents share."""
    kept = line_dedup.without_common_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, its error, and the error of all embeddings with its label."""
    coded, codebooks = vector_codes.vector_codes(_read(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks and codebooks.digest()).cast("string").alias("codebooks_sha256"),
    )

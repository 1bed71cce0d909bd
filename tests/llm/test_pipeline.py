"""The stages of the corpus pipeline on made-up documents."""

import os

import pytest

import corpus_pipeline
from eventide.llm import shingle_join
from eventide.llm.common import staged


def test_edited_copies_are_near_duplicates(spark):
    base = [f"w{i}" for i in range(200)]
    edited = [f"x{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(base)]
    longer = [*base, *(f"y{i}" for i in range(30))]
    rows = [(i, " ".join(w)) for i, w in enumerate((base, edited, longer, [f"z{i}" for i in range(200)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert shingle_join.linked_documents(docs).where("doc_id = component_id").count() == 4
    assert sorted(r.doc_id for r in corpus_pipeline.unique(spark, docs, "").collect()) == [0, 3]


def test_encoded_documents_are_in_training_order(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, "word " * (i % 50 + 1), "aa", f"s{i % 3}") for i in range(300)]
    mixed = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    order = [(r.position, r.doc_id) for r in mixed.collect()]
    # Files read again come in another order.
    reread = staged(mixed.repartition(5), "mixed")
    found = [(r.position, r.doc_id) for r in corpus_pipeline.encoded(spark, reread, "").collect()]
    assert found == order == sorted(order)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_symbols string"


def made_up(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(i, text, "aa", "s1", len(text or ""), "own") for i, text in texts]


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_documents_without_an_id_are_judged_too(spark):
    rows = made_up([(1, words(0, 90)), (None, words(0, 90)), (None, words(0, 90)), (None, words(500, 90)), (None, words(500, 90))])
    kept = corpus_pipeline.unique(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text[:4]) for r in kept) == [(0, "w500"), (1, "w0 w")]
    rows = made_up([(None, f"{words(0, 60)} {words(1000, 9)}"), (None, f"{words(2000, 9)} {words(0, 60)}")])
    left = corpus_pipeline.without_repeats(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(len(r.text.split()) for r in left) == [9, 69]


def test_whole_pipeline(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    shared = words(0, 60)
    texts = [(1, words(100, 80)), (2, words(100, 80)), (3, f"{shared} {words(300, 70)}"), (4, f"{words(500, 70)} {shared}")]
    texts += [(5, "too short"), (6, None), (7, ""), (None, words(700, 80)), (8, "again and again " * 30)]
    for name, rows in (("full", made_up(texts)), ("empty", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r.doc_id for r in found} == {1, 3, 4, None}
    assert [r.position for r in found] == sorted(r.position for r in found)
    lengths = {r.doc_id: r.n_tokens for r in found}
    assert lengths[4] < lengths[3]
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
